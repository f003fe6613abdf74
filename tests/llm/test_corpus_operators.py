"""Corpus operators against brute-force versions, on small made-up tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripplet.llm import exact, licenses, mixing, passages, pii, quality, queries, sharding, simhash, tokens, urls
from ripplet.session import shared_dir
from ripplet.sources.files import read_table

# Extra columns carry names that the operators use for their own.
SCHEMA = "doc_id long, text string, source string, fp long, row_order string, shard int, hashes string, place int, dropped_id int, found_id int, key int"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x", None, "y", 2, 3, 4, 5) for i, t, s in rows], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty and a long text, ties and repeated rows."""
    rows = [(1, None, "a"), (2, "", None), (3, "one  two", "a"), (4, "one two", "a"), (4, "one two", "a")]
    rows += [(None, "no id", "b"), (None, None, None), (7, words(1, 60_000), "b"), (8, words(2, 40), "a"), (9, " \n ", "")]
    return docs_of(spark, rows)


def operators(spark):
    texts = spark.createDataFrame([(1, words(2, 40)), (2, None), (None, "x"), (3, "short")], "item int, text string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (None, None)], "doc_id long, quality int")
    return {
        "near": lambda d: simhash.near_duplicates(d),
        "shards": lambda d: sharding.shard_documents(d, 3),
        "pii": lambda d: pii.personal_data(d, pii.SegmentModel()),
        "tokens": lambda d: tokens.token_summary(d, queries.tokenizer_path(), [F.col("doc_id")]),
        "quality": lambda d: quality.score_documents(d, quality.fit_quality(d, labels)),
        "exact": lambda d: exact.exact_duplicates(d),
        "mixing": lambda d: mixing.mixture_order(d, mixing.flattened_weights(d), 2),
        "passages": lambda d: passages.find_passages(d, texts),
        "one_each": lambda d: simhash.keep_one_of_each_group(d),
        "clean": lambda d: passages.without_passages(d, texts),
        "mixed": lambda d: mixing.mixed_documents(d, mixing.flattened_weights(d), 2),
        "good": lambda d: quality.good_documents(d, quality.fit_quality(d, labels)),
    }


@pytest.mark.parametrize("name", ["near", "shards", "pii", "tokens", "quality", "exact", "mixing", "passages", "one_each", "clean", "mixed", "good"])
def test_odd_and_empty_tables(spark, odd, name):
    run = operators(spark)[name]
    assert run(odd.limit(0)).collect() == []
    rows = run(odd).collect()
    ids = Counter(r["doc_id"] for r in rows)
    every = Counter(r["doc_id"] for r in odd.collect())
    if name == "passages":
        assert [(r["doc_id"], r["item"], r["containment"]) for r in rows] == [(8, 1, 1.0)]
    elif name == "clean":
        assert ids == every - Counter([8])
    elif name == "one_each":  # 1, 2 and 9 have no words; 3 and 4 have the same ones
        assert ids == Counter({1: 1, 3: 1, 7: 1, 8: 1, None: 2})
    elif name != "good":
        assert ids == every


def reference_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "a B", "É a  b\tC d\x1ce f", words(3, 700), "x y z " * 400])
def test_fingerprint(text, monkeypatch):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 50)
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 2, 3, 4])
def test_close_pairs(max_bits):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(12)]
    values = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for v in values for _ in range(20)]
    buckets = np.sort(np.array([rng.randint(0, 2) for _ in values]))
    first, second = simhash.close_pairs(buckets, np.array(values, dtype=np.uint64), max_bits)
    n = range(len(values))
    want = {(i, j) for i in n for j in n if i < j and buckets[i] == buckets[j] and (values[i] ^ values[j]).bit_count() <= max_bits}
    assert set(zip(first.tolist(), second.tolist())) == want


@pytest.mark.parametrize("largest", [2, 4096])
def test_near_duplicate_groups(spark, monkeypatch, largest):
    """Groups are the same whether buckets are compared or linked by midpoints."""
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    base = [words(s, 300).split() for s in range(6)]
    texts = []
    for k in range(90):
        changed = list(base[k % 6])
        changed[k % 50] = f"w{k // 12}"
        texts.append(" ".join(changed))
    prints = [reference_fingerprint(t) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        low = [min(low[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = simhash.near_duplicates(docs_of(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", low[i]) for i, p in enumerate(prints)}
    assert len(set(low)) < len(texts)


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    given = {
        "http://a.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "http://a.net/fr/": ("a.net", "/fr/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(given)] * 2, "page_id long, url string, rule int")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(given)
    assert {r[0]: tuple(r[1:]) for r in got} == dict(enumerate(given.values()))
    assert urls.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(given)


@pytest.mark.parametrize("bundles", [8, 1 << 14])
def test_shards(spark, bundles):
    rng = random.Random(2)
    texts = [words(rng.randint(0, 200), 5 + rng.randint(0, 200) % 90) for _ in range(600)]
    rows = sharding.shard_documents(docs_of(spark, [(i, t, "a") for i, t in enumerate(texts)]), 4, bundles).collect()
    loads, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[texts[r["doc_id"]]].add(r["shard"])
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert bundles == 8 or max(loads.values()) < 1.03 * min(loads.values())


@pytest.mark.parametrize("huge", [2, exact.HUGE])
@pytest.mark.parametrize("modulus", [3, exact.MODULUS])
def test_exact_duplicates(spark, modulus, huge):
    """A tiny modulus gives unlike texts one fingerprint; they are still parted.  With
    a tiny ``huge``, most texts are hashed and compared in pieces."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 5))) for _ in range(200)]
    want = defaultdict(list)
    for i, t in enumerate(texts):
        want[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    got = exact.exact_duplicates(docs_of(spark, [(i, t, "a") for i, t in enumerate(texts)]), modulus, huge).collect()
    expected = {i: (g[0], len(g), i == g[0]) for g in want.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == expected


def test_fingerprints_compose():
    text = words(6, 5000).encode()
    small, large = exact.Fingerprinter(chunk=100), exact.Fingerprinter()
    assert small(text) == large(text)
    left, right = large(text[:777]) >> 31, large(text[777:]) >> 31
    assert large.combine(left, right, len(text) - 777, 0) == large(text) >> 31


def test_pieces_join_to_the_fingerprint_of_the_whole_text(spark):
    text = words(7, 20_000).encode()
    size = len(text) // 30
    rows = [(9, part, text[at : at + size]) for part, at in enumerate(range(0, len(text), size))]
    pieces = spark.createDataFrame(rows[::-1], "row_order long, part long, piece binary")
    joined = exact.joined_fingerprints(pieces)
    assert [tuple(r) for r in joined.collect()] == [(9, exact.Fingerprinter()(text))]


def shingles(text):
    w = [x for x in re.split(r"[^\w]+|_", text.lower()) if x]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_benchmark_leaks(spark, data_root):
    """The same pairs as comparing every document with every item."""
    folder = str(data_root / "sf0.01")
    docs = {r["doc_id"]: shingles(r["text"]) for r in read_table(spark, folder, "documents").collect()}
    items = {r["item_id"]: shingles(r["text"]) for r in read_table(spark, folder, "benchmark").collect()}
    want = {(d, i) for d, x in docs.items() for i, y in items.items() if y and len(x & y) >= 0.8 * len(y)}
    assert want and {(r["doc_id"], r["item_id"]) for r in queries.benchmark_leaks(spark, folder).collect()} == want


def test_licenses(spark):
    rows = [(1, words(1, 50) + " RELEASED under the MIT license! " + words(2, 50), "a"), (2, "under the license", "a")]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    got = licenses.find_licenses(docs_of(spark, rows), notices).collect()
    assert [tuple(r) for r in got] == [(1, "MIT", 1.0, 1)]


def test_short_notices_versions_and_whole_licenses(spark):
    whole = dict(licenses.full_texts())
    given = [  # made-up documents around real licence wording
        ("x ALL rights\nreserved", {"All-Rights-Reserved"}),
        ("overall rights reserved", set()),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", set()),
        *((words(3, 30) + " " + whole[name], {name}) for name in ("GPL-2.0", "LGPL-2.1", "LGPL-2.0", "GFDL-1.2")),
    ]
    given += [
        ("The code is licensed under the MIT License", {"MIT"}),
        ("// SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", {"GPL-3.0"}),
        ("Released under the Apache License 2.0", {"Apache-2.0"}),
        ("BSD 3-clause license\n\nCopyright", {"BSD"}),
        ("Photo licensed under CC BY-SA 3.0, cropped", {"CC-BY-SA-3.0"}),
        ("The MIT License is shorter than the Apache License 2.0 and CC BY-SA 3.0.", set()),
        (None, set()),
        ("", set()),
    ]
    notices = spark.createDataFrame(licenses.NOTICES + licenses.short_notices() + licenses.full_texts(), "license string, text string")
    assert licenses.find_licenses(docs_of(spark, [(1, None, None)]).limit(0), notices).collect() == []
    rows = licenses.find_licenses(docs_of(spark, [(i, t, "a") for i, (t, _) in enumerate(given)]), notices).collect()
    assert [{r["license"] for r in rows if r["doc_id"] == i} for i in range(len(given))] == [want for _, want in given]


def test_token_files(spark, scratch):
    """Texts come back from their ids, whole and in order."""
    texts = ["it's 1's \x1c²5", "", words(8, 3000), "<|endoftext|> ñ 中文\n\n x", None]
    docs = docs_of(spark, [(i, t, "a") for i, t in enumerate(texts)])
    tokens.write_tokens(docs, scratch, queries.tokenizer_path(), [F.col("doc_id")])
    rows = tokens.read_tokens(spark, scratch).orderBy("doc_id").collect()
    decode = tokens.Encoder(queries.tokenizer_path()).tokenizer.decode
    assert [decode(r["ids"][:-1], skip_special_tokens=False) for r in rows] == [t or "" for t in texts]
    assert all(r["ids"][-1] == 0 and r["n_tokens"] == len(r["ids"]) for r in rows)
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]


@pytest.mark.parametrize("text", ["<|endoftext|>", "a <|endoftext|><|endoftext|> b", "x" * 30 + "<|endoftext|>\n y  ", "<|endoftext | >", " <|end"])
def test_ids_equal_those_of_the_whole_text(text, monkeypatch):
    """Also where a text names a special token, and where long texts are cut."""
    monkeypatch.setattr(tokens, "CHARS_AT_ONCE", 20)
    encoder = tokens.Encoder(queries.tokenizer_path())
    for given in (text, text + " " + words(5, 30) + text):
        whole = Tokenizer.from_file(queries.tokenizer_path()).encode(given, add_special_tokens=False).ids
        assert np.frombuffer(encoder(given), dtype="<i4").tolist() == whole


def test_schedule_keeps_within_a_block_of_ideal_shares():
    """Uneven weights and sizes: while all sources last, and after some have run out."""
    rng = random.Random(6)
    for _ in range(60):
        blocks = [rng.randint(1, 50) for _ in range(rng.randint(1, 30))]
        weights = [rng.choice([1.0, 0.1, rng.random() ** 3 + 1e-3]) for _ in blocks]
        taken, left, ideal = [0] * len(blocks), [float(n) for n in blocks], [0.0] * len(blocks)
        for source in mixing.schedule(blocks, weights):
            taken[source] += 1
            slot = 1.0  # flows out at the rate of the weights of the sources that last
            while slot > 1e-9 and any(x > 1e-9 for x in left):
                lasting = [i for i, x in enumerate(left) if x > 1e-9]
                total = sum(weights[i] for i in lasting)
                part = min(slot, *(left[i] * total / weights[i] for i in lasting))
                for i in lasting:
                    left[i] -= part * weights[i] / total
                    ideal[i] += part * weights[i] / total
                slot -= part
            assert all(abs(a - b) < 1 + 1e-5 for a, b in zip(taken, ideal))
        assert taken == blocks


def test_mixture_keeps_to_its_weights(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.1}
    sizes = {"a": 300, "b": 120, "c": 44}
    rows = [(i, "t", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = mixing.mixture_order(docs_of(spark, rows), table, 232).collect()
    blocks = dict((r["mixed_block"], r["source"]) for r in got)
    assert len(got) == len({(r["mixed_block"], r["mixed_row"]) for r in got}) == len(rows)
    assert sorted(blocks) == list(range(sum(n // 2 for n in sizes.values())))
    taken = Counter()
    for slot in range(9 * 20):  # all sources last for twenty cycles
        taken[blocks[slot]] += 1
        assert all(abs(taken[s] - (slot + 1) * w / 0.9) < 1 for s, w in weights.items())


def test_quality_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = queries.document_quality(spark, folder).where("held_out")
    rows = scored.join(read_table(spark, folder, "labels"), "doc_id").collect()
    right = sum(r["predicted"] == r["quality"] for r in rows) / len(rows)
    assert len(rows) > 500 and right > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_patterns():
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choices("12..+@@a_ -()", k=40))
        want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text)]
        digits = lambda s: re.sub("[^0-9]", "", text[s[1] : s[2]])
        want = [s for s in want if s[0] != "phone" or 9 <= len(digits(s)) <= 15]
        want = [s for s in want if s[0] != "ip" or max(map(int, text[s[1] : s[2]].split("."))) <= 255]
        assert [s for s in pii.pattern_spans(text) if s[0] != "card"] == want


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_counts_and_hash(spark):
    """Made-up numbers and addresses against plain patterns, cards included."""
    rng = random.Random(12)
    pieces = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112", "a.b@c.de", "10.0.0.1", "+49 30 123456", "x", "\n", " ", "é"]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    want = {}
    for i, text in enumerate(texts):
        spans = {k: [m.span() for m in re.finditer(p, text)] for k, p in PATTERNS.items()}
        digits = lambda s: re.sub("[^0-9]", "", text[s[0] : s[1]])
        spans["phone"] = [s for s in spans["phone"] if 9 <= len(digits(s)) <= 15]
        spans["ip"] = [s for s in spans["ip"] if max(map(int, text[s[0] : s[1]].split("."))) <= 255]
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        spans["card"] = [s for s in cards if 13 <= len(digits(s)) <= 19 and luhn(digits(s))]
        written = ",".join(f"{k}:{a}:{b}" for k in ("email", "ip", "card", "phone") for a, b in spans[k])
        want[i] = (*(len(spans[k]) for k in ("email", "ip", "card", "phone")), hashlib.sha256(written.encode()).hexdigest())
    got = pii.personal_data(docs_of(spark, [(i, t, "a") for i, t in enumerate(texts)]), pii.SegmentModel()).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == want


def test_personal_data_in_loose_spelling():
    """Made-up addresses and numbers that no exact pattern takes."""
    model = pii.train_segment_model()
    found = lambda text: [(k, text[a:b]) for k, a, b in pii.find_spans(text, model)[1]]
    assert found("call (555) 555-0134 now") == [("phone", "(555) 555-0134")]
    assert found("write to jo.doe(at)mail.example.org today") == [("email", "jo.doe(at)mail.example.org")]
    assert found("paid with 4111.1111.1111.1111 then") == [("card", "4111.1111.1111.1111")]
    assert found("version 2.0.1 of 2026-03-04, key 65f8700754a1d8161928a1d0cca8") == []


def test_pipeline(spark, data_root):
    """Each stage keeps some documents, and the last one encodes all that are left."""
    import corpus_pipeline

    folder = str(data_root / "sf0.01")
    total = read_table(spark, folder, "documents").count()
    made = Path(shared_dir(spark)) / "ripplet"
    before = {p for p in made.glob("*/*")}
    result = corpus_pipeline.run(spark, folder)
    assert {p.parent.name for p in set(made.glob("*/*")) - before} == {"tokens"}
    rows = result.orderBy("start").collect()
    assert 0.6 * total < len(rows) < total
    assert rows[0]["start"] == 0 and all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))
    assert [r["doc_id"] for r in rows] != sorted(r["doc_id"] for r in rows)
