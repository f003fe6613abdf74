"""A quality score for documents, learned from labelled ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.tables import stored

FEATURES = 512
SEED = 7
FOLDS = 5
SYMBOLS = re.compile(rb"[^\w\s.,;:'\"()\x80-\xff-]")


def statistics(text: bytes | None) -> list[float]:
    """What the score is computed from: shares of kinds of characters, word lengths
    and repetition over the whole UTF-8 text.  Null and empty texts give zeros and ones alike."""
    text = text or b""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words = text.split()
    n = max(1, len(words))
    lines = text.split(b"\n")
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    symbols = SYMBOLS.findall(text)
    shares = [upper / max(1, upper + lower), counts[48:58].sum() / size, counts[128:].sum() / size, len(symbols) / n]
    marks = [counts[ord(c)] / n for c in "|!#.,"]
    repeats = [len(set(words)) / n, sum(map(eq, words, islice(words, 1, None))) / n, len(set(lines)) / len(lines)]
    return [np.log1p(len(words)), np.log1p(size / n), *shares, *marks, *repeats]


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on random Fourier features, and its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of ``statistics``."""
        return np.interp(fourier(self, rows) @ self.weights, self.raw, self.calibrated)


def fourier(model: QualityModel, rows: np.ndarray) -> np.ndarray:
    """Random Fourier features: their products approximate a Gaussian kernel."""
    scaled = np.clip((rows - model.mean) / model.scale, -5, 5)
    return np.sqrt(2 / len(model.phases)) * np.cos(scaled @ model.waves + model.phases)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the labels, as points to interpolate:
    neighbouring blocks are pooled while a later one has the lower mean."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of scores, sum of labels, rows
    for score, label in zip(scores[order], labels[order]):
        blocks.append([score, label, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def is_held_out(doc_id: Column) -> Column:
    """True for a fifth of all ids, and for null; labels of those are never learned from."""
    return F.coalesce(_fold(doc_id) == 0, F.lit(True))


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t.as_py()) for t in batch.column(0)]
        yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), batch.column(1), batch.column(2)], names=["row", "label", "part"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, width: float = 3.0, ridge: float = 1e-3) -> QualityModel:
    """Fit the score to ``labels`` (``doc_id`` and ``quality`` 0 or 1).

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their
    id, and none that is held out.  Each partition sums its part of the normal
    equations, the driver adds those up and solves them, and labels of a part of the
    documents that the regression has not seen calibrate the scores.  Without labels
    every score is 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    usable = usable.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").cast("double").alias("label"))
    share = max_rows / max(1, usable.count())
    draw = F.pmod(F.xxhash64("labelled_id", F.lit(SEED)), F.lit(1_000_000))
    chosen = usable.where(draw < F.lit(min(1.0, share) * 1_000_000)).withColumn("part", F.pmod(draw, F.lit(10)))
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("labelled_id"))
    joined = texts.join(F.broadcast(chosen), "labelled_id").select("text", "label", "part")
    rows = stored(joined.mapInArrow(_statistics_rows, "row array<double>, label double, part long"), "quality_rows").coalesce(16)

    size = len(statistics(b""))
    random = np.random.default_rng(SEED)
    columns = [F.get("row", F.lit(i)) for i in range(size)]
    moments = rows.agg(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    moments = np.array([x or 0.0 for x in moments], dtype=float)
    model = QualityModel(
        moments[:size],
        np.maximum(moments[size:], 1e-6),
        random.normal(size=(size, FEATURES)) / width,
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES),
        np.array([0.0]),
        np.array([0.5]),
    )

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            z = fourier(model, np.array(batch.column(0).to_pylist()))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    sums = rows.where("part < 8").mapInArrow(normal_equations, "sums binary").collect()
    total = sum((np.frombuffer(s["sums"]).reshape(FEATURES, FEATURES + 1) for s in sums), np.zeros((FEATURES, FEATURES + 1)))
    calibration = rows.where("part >= 8").select("row", "label").toPandas()
    if not total.any() or calibration.empty:
        return model
    weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(FEATURES), total[:, -1])
    fitted = QualityModel(**{**model.__dict__, "weights": weights})
    raw, calibrated = isotonic(fourier(model, np.array(calibration["row"].tolist())) @ weights, calibration["label"].to_numpy())
    return QualityModel(**{**fitted.__dict__, "raw": raw, "calibrated": calibrated})


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` up).  Null texts score as empty ones; rows come out as they came in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(2)])
            scores = model.score(rows) if len(rows) else np.zeros(0)
            yield pa.record_batch([*batch.columns[:2], pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"])

    columns = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary"))
    scored = columns.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.  Null texts
    score as empty ones; repeated rows and null ids come out as they came in."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            rows = np.array([statistics(t.as_py()) for t in texts])
            if len(rows):
                yield batch.filter(pa.array(model.score(rows) >= threshold))

    return docs.mapInArrow(run, docs.schema)
