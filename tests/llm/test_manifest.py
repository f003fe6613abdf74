"""Manifest proofs against a plain hash tree built in memory."""

from collections import defaultdict
from hashlib import sha256

import pytest

from ripplet.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place long, tree int, received string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels, i):
    """Siblings before and after the i-th leaf, level by level."""
    for row in levels[:-1]:
        first = i // 16 * 16
        yield row[first:i], row[i + 1 : first + 16]
        i //= 16


def expected(rows):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[4]))):
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: levels_of([leaf_of(r, r[4]) for r in trees[s]]) for s in names}
    top = levels_of([built[s][-1][0] for s in names])
    out = []
    for number, s in enumerate(names):
        for i, row in enumerate(trees[s]):
            folded, proof = leaf_of(row, row[7]), ""
            for before, after in [*path(built[s], i), *path(top, number)]:
                proof += "".join(before + after)
                folded = digest(*before, folded, *after)
            root = top[-1][0]
            out.append((row[0], built[s][0][i], built[s][-1][0], root, digest(proof), folded, folded == root))
    return sorted(out, key=str)


def row(i, source, text="Some text", received=None):
    return (i, source, "en", 9, text, 1, 2, text if received is None else received)


@pytest.mark.parametrize("sizes", [[1], [16, 1], [17, 300, 2], [4097, 1] + [1] * 16])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [row(i, f"s{k}é", f"Text {i}", f"text {i}" if i % 5 == 0 else None) for k, n in enumerate(sizes) for i in range(k, k + n)]
    got = manifest.inclusion_proofs(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_odd_rows(spark):
    """Nulls in every column, empty, long and repeated texts, and columns named like the operator's own."""
    rows = [row(1, None), row(1, None), row(None, ""), (None,) * 8, row(2, "", ""), row(3, "a", "long é " * 200_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.inclusion_proofs(docs).collect()
    assert sorted(map(tuple, got), key=str) == expected([(*r[:7], r[4]) for r in rows])
    assert all(r["verified"] for r in got)
    assert manifest.inclusion_proofs(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 16, 17, 256, 257, 5000])
def test_positions_are_those_of_the_log(size):
    """Nodes come out in the order of their positions, and every position is taken once."""
    nodes = list(manifest.grow(["x"] * size, manifest.height(size)))
    assert [manifest.place(level, i, size) for level, i, _ in nodes] == list(range(len(nodes)))
