"""Personal data in documents: exact patterns, and a segment model for looser spellings."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield "email", start, end
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans that follow one of the exact patterns, by kind and then by start.  Per
    kind they do not overlap.  Time grows with the length of the text alone."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15]
    return spans


#: The segment model looks at stretches around these.
MARK = re.compile(r"[0-9]+|@|[\[(]at[\])]")
STRETCH = re.compile(r"\S*(?:\s[(]?[0-9]\S*)*")
TOKEN = re.compile(r"[\[(]at[\])]|[^\W\d_]+|\d+|[^\w\s]|_")
AT = re.compile(r"@|[\[(]at[\])]")
LOOSE_EMAIL = re.compile(r"[\w.%+-]+(?:@|[\[(]at[\])])[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
LOOSE_IP = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}")
LOOSE_NUMBER = re.compile(r"\+?[(]?\d++[)]?(?:[ .-]?[(]?\d++[)]?)*+")
LOOK_BACK = 64
#: The longest segment, in tokens and in characters.
MAX_TOKENS, MAX_CHARS = 16, 80


def features(text: str, start: int, end: int) -> np.ndarray | None:
    """What the model knows of a whole segment and its edges; null when it cannot be
    personal data of any kind."""
    piece = text[start:end]
    groups = re.findall(r"\d+", piece)
    count = sum(map(len, groups))
    mail = bool(LOOSE_EMAIL.fullmatch(piece))
    number = bool(LOOSE_NUMBER.fullmatch(piece))
    if not mail and not (number and 7 <= count <= 19):
        if not LOOSE_IP.fullmatch(piece):
            return None
    digits = "".join(groups)
    sizes = tuple(map(len, groups))
    separators = set(re.findall(r"[ .-]", piece))
    address = bool(LOOSE_IP.fullmatch(piece))
    before, after = text[max(0, start - 1) : start], text[end : end + 2]
    joined_before = bool(re.match(r"[\w@.+(/:-]", before))
    joined_after = bool(re.match(r"[\w@/]|[ .:-]?\d|[.-]\w", after))
    return np.array([
        1, mail, address and all(int(g) <= 255 for g in groups), address, number and count in (13, 15, 16, 19) and luhn(digits),
        number and count >= 13, sizes == (4, 4, 4, 4), sizes[-3:] == (3, 3, 4), number and piece[0] in "+(",
        len(separators) > 1, len(groups) == 1, 7 <= count <= 8, 9 <= count <= 12, joined_before, joined_after,
        len(groups) > 1 and len(set(sizes)) == 1, digits.startswith("00"),
    ], dtype=float)


FEATURES = 17


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text that hold digits or an at sign, out to the next white space."""
    end = 0
    for mark in MARK.finditer(text):
        if mark.start() < end:
            continue
        start = max(end, mark.start() - LOOK_BACK)
        start = max(start, *(text.rfind(c, start, mark.start()) + 1 for c in " \n\t"))
        end = max(mark.end(), STRETCH.match(text, mark.start()).end())
        yield start, end


def segments(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int, np.ndarray]]]:
    """The number of tokens from ``start`` to ``end``, and every segment that may be an
    entity: first token, token after the last, start, end and features."""
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    at_signs = [bool(AT.match(text, a)) for a, _ in tokens]
    found = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        last = min(i + MAX_TOKENS, len(tokens))
        mail = any(at_signs[i:last])
        digits = 0
        for j in range(i, last):
            c, b = tokens[j]
            if b - a > MAX_CHARS:
                break
            if not mail:  # only numbers are possible, and these end at a letter or get too long
                digits += b - c if text[c].isdecimal() else 0
                if digits > 19 or text[c].isalpha():
                    break
                if digits < 4:
                    continue
            if b - a >= 7 and text[b - 1].isalnum() and (row := features(text, a, b)) is not None:
                found.append((i, j + 1, a, b, row))
    return len(tokens), found


class SegmentModel:
    """A semi-Markov conditional random field over tokens.

    A labelling cuts the tokens into segments: single tokens outside any entity, and
    entities of at most ``MAX_TOKENS`` tokens with a kind, which add the score of their
    features for that kind.  Dynamic programming over the segments finds the best
    labelling, or sums over all.
    """

    def __init__(self):
        self.weights = np.zeros((FEATURES, len(KINDS)))

    def _forward(self, n: int, found: list, join) -> tuple[np.ndarray, list]:
        """Best or summed score of all labellings up to each token, and the segments that
        end there with their scores."""
        ending: list[list] = [[] for _ in range(n + 1)]
        scores = np.array([s[4] for s in found]).reshape(-1, FEATURES) @ self.weights
        for s, score in zip(found, scores):
            ending[s[1]].append((s, score))
        total = np.zeros(n + 1)
        for t in range(1, n + 1):
            total[t] = join([total[t - 1], *(total[s[0]] + x for s, score in ending[t] for x in score)])
        return total, ending

    def decode(self, text: str, start: int, end: int) -> list[Span]:
        """The entities of the best labelling from ``start`` to ``end``."""
        n, found = segments(text, start, end)
        if not found:
            return []
        total, ending = self._forward(n, found, max)
        spans, t = [], n
        while t:
            if total[t] == total[t - 1]:
                t -= 1
                continue
            segment, score = max(ending[t], key=lambda way: total[way[0][0]] + max(way[1]))
            spans.append((KINDS[int(np.argmax(score))], segment[2], segment[3]))
            t = segment[0]
        return spans[::-1]

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 30, rate: float = 0.5, decay: float = 1e-3) -> SegmentModel:
        """Raise the likelihood of the examples' labellings by gradient steps.  The
        share of all labellings that hold a segment comes from forward and backward sums."""
        add = lambda x: float(np.logaddexp.reduce(x))
        cut = [(spans, *segments(text, 0, len(text))) for text, spans in examples]
        cut = [(dict(((a, b), KINDS.index(k)) for k, a, b in spans), n, found) for spans, n, found in cut if found]
        for _ in range(rounds):
            slope = -decay * self.weights * len(cut)
            for gold, n, found in cut:
                ahead, _ = self._forward(n, found, add)
                mirrored = [(n - s[1], n - s[0], *s[2:]) for s in found]
                behind, _ = self._forward(n, mirrored, add)
                whole = ahead[n]
                for s in found:
                    scores = s[4] @ self.weights
                    rest = ahead[s[0]] + behind[n - s[1]] - whole
                    expected = np.exp(np.minimum(scores + rest, 0))
                    if (s[2], s[3]) in gold:
                        expected[gold[s[2], s[3]]] -= 1
                    slope -= np.outer(s[4], expected)
            self.weights += rate * slope / np.sqrt(len(cut)) / 4
        return self


def _examples(count: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Made-up stretches of text to train on: personal data in many spellings, and
    numbers, dates, keys and versions that are none."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    def card(valid: bool) -> str:
        body = digits(15)
        check = next(c for c in string.digits if luhn(body + c) == valid)
        number = body + check
        return rng.choice(["", " ", "-", "."]).join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = "5" + digits(2), "555", digits(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"+49 30 {digits(6)}", f"0049 30 {digits(6)}"])

    makers = {
        "email": lambda: f"{word()}.{word()}{rng.choice(['@', '(at)', '[at]'])}{word()}.example.{rng.choice(['com', 'org'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: card(True),
        "phone": phone,
    }
    others = [
        lambda: card(False),
        lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
        lambda: f"{rng.randint(1, 9)}.{rng.randint(0, 9)}.{rng.randint(0, 9)}",
        lambda: "".join(rng.choices("0123456789abcdef", k=40)),
        lambda: digits(rng.randint(7, 12)),
        lambda: f"{digits(3)} {digits(3)} {digits(3)}",
        lambda: f"{rng.randint(256, 999)}.{digits(2)}.{digits(2)}.{digits(2)}",
        lambda: f"{digits(2)}:{digits(2)}:{digits(2)}",
        lambda: f"{digits(4)}-{digits(4)}",
    ]
    made = []
    for i in range(count):
        kind = KINDS[i // 2 % len(KINDS)] if i % 2 else None
        piece = makers[kind]() if kind else rng.choice(others)()
        before, after = word() + " ", rng.choice([" ", ". ", ", "]) + word()
        made.append((before + piece + after, [(kind, len(before), len(before) + len(piece))] if kind else []))
    return made


def train_segment_model(examples: int = 400) -> SegmentModel:
    """The segment model, trained on made-up examples."""
    return SegmentModel().fit(_examples(examples))


def _written(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """Spans of the exact patterns, and those that the model adds beside them."""
    base = pattern_spans(text)
    ahead = sorted(base, key=lambda s: s[1], reverse=True)
    near: list[Span] = []
    added = []
    for start, end in stretches(text):  # these run forward, and so do the spans near them
        while ahead and ahead[-1][1] < end:
            near.append(ahead.pop())
        near = [s for s in near if s[2] > start]
        for span in model.decode(text, start, end):
            if not any(s[1] < span[2] and s[2] > span[1] for s in near):
                added.append(span)
    return base, added


def personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every whole text.

    Gives one row per document: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    count the spans of the exact patterns, and ``base_sha256`` is the hash of their list;
    ``spans`` lists those and the ones that the model adds, as ``kind:start:end`` in
    characters.  Null and empty texts have none; rows come out as they came in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, lists = [[] for _ in KINDS], [], []
            for value in batch.column(1):
                base, added = find_spans(value.as_py() or "", model)
                for kind, column in zip(KINDS, counts):
                    column.append(sum(s[0] == kind for s in base))
                hashes.append(hashlib.sha256(_written(base).encode()).hexdigest())
                lists.append(_written(base + added))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(hashes, pa.string()), pa.array(lists, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
