"""The language of texts, from how likely their word pieces are in each language.

The pieces come from a fixed vocabulary, and each language has its own probability for
every piece.  A word can be cut into pieces in many ways; its probability is the sum over
all of them, which a forward algorithm adds up letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ripplet.llm.quality import is_held_out
from ripplet.llm.tables import stored

WORD_START = "▁"
LETTERS = regex.compile(r"\p{L}+")
SPACE = regex.compile(r"\s")
NO_LANGUAGE = "und"
LONGEST_PIECE = 6
SMOOTHING = 0.1
CHARS_AT_ONCE = 1 << 21
CACHED_NUMBERS = 3_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def spelled(text: str) -> str:
    """The runs of letters in ``text`` in lower case, each after a mark for its start."""
    low = text.lower()
    return WORD_START + low if low.isalpha() else "".join(WORD_START + word for word in LETTERS.findall(low))


def vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model that consist of small letters, up to ``LONGEST_PIECE`` long."""
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    small = (p for p in pieces if len(p) <= LONGEST_PIECE and p == p.lower())
    return sorted({WORD_START, *(p for p in small if LETTERS.fullmatch(p.removeprefix(WORD_START)))})


class Lattice:
    """Finds the vocabulary's pieces at every place of many words at once."""

    def __init__(self, pieces: list[str]):
        keys = np.array([self._keys(self._codes([p], len(p)), len(p))[0, -1] for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order
        self.unknown = len(pieces)  # the piece of any single letter that is none itself

    @staticmethod
    def _codes(words: list[str], length: int) -> np.ndarray:
        return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)

    @staticmethod
    def _keys(codes: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` letters, by their last letter."""
        keys = np.zeros((len(codes), codes.shape[1] - size + 1), dtype=np.uint64)
        for i in range(size):
            keys = (keys ^ codes[:, i : i + keys.shape[1]]) * BASE
            keys ^= keys >> np.uint64(29)
        return keys

    def __call__(self, words: list[str]) -> np.ndarray:
        """Piece ids of words of one length, by last letter, size less one and word; -1 for none."""
        length = len(words[0])
        codes = self._codes(words, length)
        found = np.full((length, min(length, LONGEST_PIECE), len(words)), -1, dtype=np.int32)
        for size in range(1, found.shape[1] + 1):
            keys = self._keys(codes, size).T
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found[size - 1 :, size - 1] = np.where(self.keys[at] == keys, self.ids[at], -1)
        found[:, 0][found[:, 0] < 0] = self.unknown
        return found


def forward(found: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log probability of every beginning of the words, over all ways to cut it into pieces.

    ``logs`` has a row of log probabilities for every piece, with one number for each
    language, and ends with a row for no piece.  The result goes by number of letters,
    word and language.
    """
    length, sizes, words = found.shape
    sums = np.zeros((length + 1, words, logs.shape[1]))
    for end in range(1, length + 1):
        size = min(end, sizes)
        ways = logs[found[end - 1, :size]] + sums[end - size : end][::-1]
        best = ways.max(axis=0)
        sums[end] = best + np.log(np.exp(ways - best).sum(axis=0))
    return sums


def _same_length(words: Iterable[str], letters: int = 1 << 19) -> Iterator[list[str]]:
    """Groups of words of one length, of at most so many letters in all if there are several."""
    group: list[str] = []
    for word in sorted(words, key=len):
        if group and (len(word) != len(group[0]) or (len(group) + 1) * len(word) > letters):
            yield group
            group = []
        group.append(word)
    if group:
        yield group


@dataclass
class LanguageModel:
    """Piece probabilities of each language, and how common the languages are."""

    languages: list[str]
    pieces: list[str]
    logs: np.ndarray
    priors: np.ndarray
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.lattice = Lattice(self.pieces)
        self.scores = np.zeros((0, len(self.languages) + 1))

    def _learn_words(self, words: set[str]) -> None:
        """Score new words and keep them.  The last number of a row counts the letters."""
        spellings = {word: spelled(word) for word in words}
        rows = {"": np.zeros(len(self.languages) + 1)}
        for group in _same_length(set(spellings.values()) - {""}):
            sums = forward(self.lattice(group), self.logs)[-1]
            rows.update(zip(group, np.column_stack([sums, np.full(len(group), len(group[0]))])))
        self.known.update(zip(spellings, range(len(self.known), len(self.known) + len(spellings))))
        self.scores = np.vstack([self.scores, np.array([rows[s] for s in spellings.values()])])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Log probability of each text in each language, and its number of letters."""
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for some in _portions(texts):
            new = set().union(*(words for _, words in some)) - self.known.keys()
            if new and (len(self.known) + len(new)) * totals.shape[1] > CACHED_NUMBERS:
                self.known, self.scores = {}, self.scores[:0]
                new = set().union(*(words for _, words in some))
            if new:
                self._learn_words(new)
            for row, words in some:
                if words:
                    totals[row] += self.scores.take(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), axis=0).sum(axis=0)
        return totals

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages or not texts:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        totals = self.score(texts)
        logs = totals[:, :-1] + self.priors
        shares = np.exp(logs - logs.max(axis=1, keepdims=True))
        best = logs.argmax(axis=1)
        empty = totals[:, -1] == 0
        names = [NO_LANGUAGE if none else self.languages[i] for i, none in zip(best, empty)]
        return names, np.where(empty, 0.0, 1 / shares.sum(axis=1))


def _portions(texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """All words with the row of their text, in portions of a bounded number of letters."""
    some, held = [], 0
    for row, text in enumerate(texts):
        start, text = 0, text or ""
        while start < len(text):
            cut = SPACE.search(text, start + CHARS_AT_ONCE) if len(text) - start > CHARS_AT_ONCE else None
            end = cut.start() if cut else len(text)
            some.append((row, text[start:end].split()))
            held, start = held + end - start, end
            if held >= CHARS_AT_ONCE:
                yield some
                some, held = [], 0
    if some:
        yield some


def expected_counts(words: list[str], counts: np.ndarray, lattice: Lattice, logs: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words of one language, over all ways to cut them."""
    totals, often = np.zeros(len(logs)), dict(zip(words, counts))
    for group in _same_length(often):
        found = lattice(group)
        length, sizes, _ = found.shape
        ahead = np.full_like(found, -1)  # the same pieces by where they begin, from the end
        for size in range(1, sizes + 1):
            ahead[size - 1 :, size - 1] = found[size - 1 :, size - 1][::-1]
        before, after = forward(found, logs)[..., 0], forward(ahead, logs)[::-1, :, 0]
        weights = np.array([often[word] for word in group])
        for size in range(1, sizes + 1):
            pieces = found[size - 1 :, size - 1]
            shares = np.exp(before[: length + 1 - size] + logs[pieces, 0] + after[size:] - before[-1])
            totals += np.bincount(pieces.ravel() % len(logs), (shares * weights).ravel(), len(logs))
    return totals


def fit_languages(docs: DataFrame, model_path: str, max_docs: int = 20_000, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from the documents whose ``lang`` is known.

    ``model_path`` is a SentencePiece model; only its vocabulary is used.  About
    ``max_docs`` documents are learned from, chosen by a hash of their id, and none that
    is held out.  Spark counts their words for each language; every round then expects
    pieces under the last probabilities and sums them up.
    """
    labelled = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id")))
    share = max_docs / max(1, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1_000_000)) < share * 1_000_000)
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("word <> ''")
    words = stored(words.groupBy("lang", "word").count(), "language_words")
    common = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().orderBy("lang").collect()}
    languages, pieces = list(common), vocabulary(model_path)
    priors = np.log(np.array(list(common.values()), dtype=float) / max(1, sum(common.values())))
    logs = np.full((len(pieces) + 2, len(languages)), -np.log(len(pieces) + 1))
    logs[-1] = -np.inf

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, totals = Lattice(pieces), np.zeros_like(logs)
        for batch in batches:
            of, some, counts = np.array(batch.column(0).to_pylist()), np.array(batch.column(1).to_pylist(), dtype=object), batch.column(2).to_numpy()
            for i, language in enumerate(languages):
                mine = of == language
                spellings = [WORD_START + word for word in some[mine]]
                totals[:, i] += expected_counts(spellings, counts[mine], lattice, logs[:, i : i + 1])
        piece, language = totals.nonzero()
        columns = [pa.array(piece, pa.int64()), pa.array(language, pa.int64()), pa.array(totals[piece, language])]
        yield pa.record_batch(columns, names=["piece", "language", "expected"])

    for _ in range(rounds if languages else 0):
        sums = words.mapInArrow(expect, "piece long, language long, expected double").groupBy("piece", "language").agg(F.sum("expected"))
        totals = np.zeros_like(logs)
        for piece, language, expected in sums.collect():
            totals[piece, language] = expected
        totals = totals[:-1] + SMOOTHING
        logs = np.vstack([np.log(totals / totals.sum(axis=0)), np.full((1, len(languages)), -np.inf)])
    return LanguageModel(languages, pieces, logs, priors)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``held_out`` (never learned from),
    ``lang_pred`` and its probability as ``score``.

    A text that is null or has no letter is ``und`` with a score of 0, and so is every text
    if no language was learned.  Repeated rows and null ids come out as they came in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column(2).to_pylist())
            yield pa.record_batch([*batch.columns[:2], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "held_out", "lang_pred", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
