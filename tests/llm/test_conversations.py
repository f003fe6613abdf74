"""Conversation repair against every possible edit, on short made-up conversations."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

from ripplet.llm.conversations import Turn, cheapest_edits, repair_summary, repaired_turns

GOOD = re.compile(r"(s?(ua)+)?")
INSERTS = ["", "u", "a", "ua", "au"]


def cheapest_of_all(turns):
    """Cost and letters of the best of all edits that give a good order of roles."""
    choices = []
    for turn in turns:
        late = turn.fault == "truncated"
        edits = [("D", "", 3)]
        if turn.fault not in ("blank", "duplicate"):
            edits += [("K", turn.role[:1] or "?", late), ("R", "u", 2 + late), ("R", "a", 2 + late)]
        choices.append([("I" * len(i) + letter, i + role, 2 * len(i) + cost) for i in INSERTS for letter, role, cost in edits])
    choices.append([("I" * len(i), i, 2 * len(i)) for i in INSERTS])
    ways = (tuple(zip(*way)) for way in product(*choices))
    return min((sum(costs), "".join(letters)) for letters, roles, costs in ways if GOOD.fullmatch("".join(roles)))


def test_edits_are_the_cheapest_and_sort_first():
    rng = random.Random(3)
    for _ in range(150):
        roles = rng.choices(["user", "assistant", "system", " ", ""], [4, 4, 1, 1, 1], k=rng.randint(0, 4))
        turns = [Turn(role, "x", rng.choice([None, None, "blank", "duplicate", "truncated"])) for role in roles]
        edits = list(cheapest_edits(iter(turns)))
        assert (edits[-1][2] if edits else 0, "".join(e[0] for e in edits)) == cheapest_of_all(turns), turns


def test_edits_are_given_as_soon_as_they_are_final():
    """A good conversation is repaired while it streams by."""
    read = []

    def turns():
        for i in range(1000):
            read.append(i)
            yield Turn("ua"[i % 2], "x")

    edits = cheapest_edits(turns())
    for _ in range(500):
        next(edits)
    assert len(read) < 510


SCHEMA = "conv_id long, turn long, role string, text string, place string, first int, earlier string"


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def summary_of(turns):
    """The expected summary of one conversation, from its turns as (number, role, text)."""
    turns = sorted((n is not None, n or 0, role or "", text or "") for n, role, text in turns)
    seen, faults = set(), []
    for _, _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    cost, audit = cheapest_of_all([Turn(role, text, fault) for (_, _, role, text), fault in zip(turns, faults)])
    left, repaired = iter(turns), []
    for letter in audit:
        role, text = next(left)[2:] if letter != "I" else ("", "")
        if letter in "RI":
            role = "assistant" if repaired and repaired[-1][0] == "u" else "user"
        if letter != "D":
            repaired.append(f"{role}:{text}")
    numbers = {n for known, n, _, _ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = (faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(repaired).encode()).hexdigest()


def test_summary_and_repaired_turns(spark):
    """Made-up turns with gaps, repeats, ties, nulls in every column, empty and long texts."""
    rng = random.Random(4)
    long = "Long text. " * 100_000
    texts = ["Hi?", "Hi.", "cut", " \n", "", None, "Ünd!\t"]
    turns = {
        conv: [(rng.choice([None, 0, 1, 3, 8]), rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
        for conv in [None, *range(60)]
    }
    turns[60] = [(0, "user", long), (1, "assistant", long), (2, "assistant", long)]
    docs = rows_of(spark, [(conv, *turn) for conv, some in turns.items() for turn in some])
    everyone = rows_of(spark, [(conv, 1, "user", "x") for conv in [*turns, 99, 99]])
    got = repair_summary(docs.repartition(5), everyone).collect()
    assert len(got) == len(turns) + 1
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {conv: summary_of(some) for conv, some in turns.items()} | {99: summary_of([])}

    hashes = defaultdict(list)
    for r in sorted(repaired_turns(docs).collect(), key=lambda r: r["place"]):
        hashes[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {r["conv_id"]: r["repaired_sha256"] for r in got} == {
        conv: sha256("\n".join(hashes[conv]).encode()).hexdigest() for conv in [*turns, 99]
    }


def test_empty_table(spark):
    nothing = rows_of(spark, [(1, 1, "user", "x")]).limit(0)
    assert repair_summary(nothing).collect() == repair_summary(nothing, nothing).collect() == repaired_turns(nothing).collect() == []
