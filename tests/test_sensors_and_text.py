"""Sensor lines, sliding maxima and word counts on small invented lines."""

from __future__ import annotations

import datetime as dt

from ripplet.operators import sensors
from ripplet.operators.aggregates import word_count
from ripplet.plans.text import read_word_counts, run_word_count
from ripplet.streaming.run import drain


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_key_splits_at_first_colon_only(spark):
    values = [
        'TH01:{"CreatedTime": "2024-01-01 10:00:00","Reading": 36.5}',
        ':{"CreatedTime": "2024-01-01 10:00:00","Reading": 1.0}',
        "no separator here",
        " th02:x:y",
    ]
    got = [tuple(r) for r in sensors.line_messages(_lines(spark, values)).collect()]
    assert got == [
        ("TH01", '{"CreatedTime": "2024-01-01 10:00:00","Reading": 36.5}'),
        ("", '{"CreatedTime": "2024-01-01 10:00:00","Reading": 1.0}'),
        (None, "no separator here"),
        (" th02", "x:y"),
    ]
    for (key, value), line in zip(got, values):
        if key is not None:
            assert f"{key}:{value}" == line


def test_reading_in_three_sliding_windows(spark):
    values = [
        'A:{"CreatedTime": "2024-01-01 10:07:00","Reading": 36.5}',
        'A:{"CreatedTime": "2024-01-01 10:09:00","Reading": null}',
        'B:{"CreatedTime": "2024-01-01 10:07:00.5","Reading": 40.0}',
        'A:{"CreatedTime": "2024-01-01 10:0',
    ]
    readings = sensors.decode_readings(sensors.line_messages(_lines(spark, values)))
    got = sorted(tuple(r) for r in sensors.sliding_max(readings, delay=None).collect())
    t = lambda m: dt.datetime(2024, 1, 1, 9, 0) + dt.timedelta(minutes=m)
    assert got == [("A", t(55), t(70), 36.5), ("A", t(60), t(75), 36.5), ("A", t(65), t(80), 36.5)]


def test_word_count_keeps_empty_words_and_case(spark):
    lines = _lines(spark, ["The the  cat ", "", "tab\tsep", "Ünï cat"])
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    assert got == {"The": 1, "the": 1, "": 3, "cat": 2, "tab\tsep": 1, "Ünï": 1}


def test_streaming_word_count_restart_continues(spark, scratch):
    src, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    _lines(spark, ["a b", "b"]).write.text(f"{src}/part-0000")
    drain(run_word_count(spark, f"{src}/*", out, cp, None))
    first = {r.word: r["count"] for r in read_word_counts(spark, out).collect()}
    assert first == {"a": 1, "b": 2}
    _lines(spark, ["b c"]).write.text(f"{src}/part-0001")
    drain(run_word_count(spark, f"{src}/*", out, cp, None))
    assert {r.word: r["count"] for r in read_word_counts(spark, out).collect()} == {"a": 1, "b": 3, "c": 1}
