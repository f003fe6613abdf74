"""Language prediction: sums over all ways to cut a word, and accuracy on held-out texts."""

import random
from collections import Counter
from math import exp, log

import numpy as np
import pytest

from ripplet.llm import languages
from ripplet.llm.queries import piece_model_path

PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab"]
LOGS = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES) + 1), size=2)).T
LOGS = np.vstack([LOGS, [-np.inf, -np.inf]])


def cuts(word):
    """All ways to cut a word into pieces; a letter that is no piece is one of the unknown."""
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        piece = word[:size]
        if piece in PIECES or size == 1:
            for rest in cuts(word[size:]):
                yield [PIECES.index(piece) if piece in PIECES else len(PIECES), *rest]


@pytest.mark.parametrize("word", ["▁", "▁ab", "▁abxba", "▁ababab", "▁a▁b"])
def test_words_sum_over_all_cuts(word):
    lattice = languages.Lattice(PIECES)
    ways = [(sum(LOGS[p] for p in cut), cut) for cut in cuts(word)]
    total = sum(np.exp(logs) for logs, _ in ways)
    assert np.allclose(languages.forward(lattice([word, word]), LOGS)[-1], np.log(total))

    expected = Counter()
    for logs, cut in ways:
        for piece in cut:
            expected[piece] += 3 * exp(logs[1]) / total[1]
    got = languages.expected_counts([word], np.array([3]), lattice, LOGS[:, 1:])
    assert np.allclose(got, [expected[i] for i in range(len(LOGS))])


def test_long_words_do_not_underflow():
    (score, letters), = languages.LanguageModel(["x"], PIECES, LOGS[:, :1], np.zeros(1)).score(["b" * 3000])
    assert letters == 3001 and 3000 * log(0.5) > score > -1e5


SCHEMA = "doc_id long, text string, lang string, score int, held_out string, word string"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def sentence(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(12)).capitalize() + "."


@pytest.fixture(scope="module")
def learned(spark):
    """Two made-up languages that share half of their syllables."""
    rng = random.Random(2)
    kinds = {"aa": ["the", "ing", "er", "on", "li"], "bb": ["heit", "sch", "er", "on", "li"]}
    docs = docs_of(spark, [(i, sentence(rng, kinds[lang]), lang) for i in range(400) for lang in [rng.choice(list(kinds))]])
    return docs, languages.fit_languages(docs, piece_model_path())


def test_held_out_accuracy(learned):
    docs, model = learned
    known = {r["doc_id"]: r["lang"] for r in docs.collect()}
    unseen = [r for r in languages.predict_languages(docs, model).collect() if r["held_out"]]
    assert len(unseen) > 50
    assert sum(known[r["doc_id"]] == r["lang_pred"] for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in unseen)


def test_odd_rows(spark, learned, monkeypatch):
    """Nulls in every column, texts without letters, repeated rows, and a long text in portions."""
    _, model = learned
    monkeypatch.setattr(languages, "CHARS_AT_ONCE", 1000)
    rows = [(1, None, "aa"), (2, "", None), (3, "12 !? _", "bb"), (None, "Schheit schli.", None), (None, None, None)]
    rows += [(5, "THEING, the-ing 7\n", "bb")] * 2 + [(6, "Theing liing " * 5000, "zz")]
    docs = docs_of(spark, rows)
    got = Counter((r["doc_id"], r["lang_pred"]) for r in languages.predict_languages(docs, model).collect())
    assert got == Counter({(1, "und"): 1, (2, "und"): 1, (3, "und"): 1, (None, "bb"): 1, (None, "und"): 1, (5, "aa"): 2, (6, "aa"): 1})
    assert languages.predict_languages(docs.limit(0), model).collect() == []
    untaught = languages.fit_languages(docs.limit(0), piece_model_path())
    assert {(r["lang_pred"], r["score"]) for r in languages.predict_languages(docs, untaught).collect()} == {("und", 0.0)}


def test_portions_change_nothing(learned, monkeypatch):
    docs, model = learned
    texts = [" ".join(r["text"] for r in docs.collect()), None, "Theing"]
    whole = model.score(texts)
    monkeypatch.setattr(languages, "CHARS_AT_ONCE", 100)
    monkeypatch.setattr(languages, "CACHED_NUMBERS", 300)
    assert np.allclose(model.score(texts), whole)
