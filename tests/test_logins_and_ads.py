"""Login enrichment and upserts, and impression-click joins, on invented rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ripplet.operators import joins
from ripplet.plans.ads import read_pairs, run_click_credit, run_click_join
from ripplet.plans.logins import current_users, run_login_upsert
from ripplet.sources.files import stream_parquet
from ripplet.streaming.run import drain

USERS = "login_id string, user_name string, last_login timestamp"
LOGINS = "login_time string, login_id string"


def _users(spark):
    # Invented users.
    return spark.createDataFrame(
        [("1", "Ann", dt.datetime(2024, 1, 1)), ("2", "Bo", None), ("3", "Cy", dt.datetime(2024, 3, 1))],
        USERS,
    )


def test_enrich_drops_unknown_and_null_ids(spark):
    logins = spark.createDataFrame(
        [("2024-02-01 10:00:00", "1"), ("2024-02-01 11:00:00", "9"), ("2024-02-01 12:00:00", None),
         ("2024-02-01T13:00:00", "2")],
        LOGINS,
    )
    got = sorted(tuple(r) for r in joins.enrich(joins.parse_logins(logins), _users(spark)).collect())
    assert got == [("1", "Ann", dt.datetime(2024, 2, 1, 10)), ("2", "Bo", None)]


def test_upsert_latest_wins_and_replay_is_harmless(spark, scratch):
    users = _users(spark)
    batches = [
        [("2024-02-02 10:00:00", "1"), ("2024-02-01 10:00:00", "1"), ("2024-02-05 00:00:00", "9")],
        [("2024-01-15 00:00:00", "1"), ("2024-02-03 00:00:00", "2"), ("2024-02-01 00:00:00", "3")],
        [(None, "1"), ("bad", "2")],
    ]
    src, updates, cp = f"{scratch}/in", f"{scratch}/updates", f"{scratch}/cp"
    stream = stream_parquet(spark, f"{src}/*", LOGINS)
    load = lambda: current_users(spark, users, updates)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LOGINS).write.parquet(f"{src}/part-{i:04d}")
        drain(run_login_upsert(spark, stream, load, updates, cp, None, compact_every=1))
        if i == 1:
            # Pretend the query stopped before recording batch 1 as done.
            import os

            commits = os.path.join(cp.removeprefix("file:"), "commits")
            for name in ("1", ".1.crc"):
                if os.path.exists(os.path.join(commits, name)):
                    os.remove(os.path.join(commits, name))
    got = sorted(tuple(r) for r in current_users(spark, users, updates).collect())
    assert got == [
        ("1", "Ann", dt.datetime(2024, 2, 2, 10)),
        ("2", "Bo", dt.datetime(2024, 2, 3)),
        ("3", "Cy", dt.datetime(2024, 3, 1)),
    ]


IMPS = "ImpressionId string, CreatedTime string, Campaigner string"
CLICKS = "ImpressionId string, CreatedTime string"


def _ads(spark):
    # Made-up impressions and clicks at the edges of a 15-minute range: one second too
    # late, at once, one second too early, just in time, never, and twice.
    imps = spark.createDataFrame(
        [("201", "2024-01-01 08:00:00", "X"), ("202", "2024-01-01 08:01:00", "Y"),
         ("203", "2024-01-01 08:30:00", "X"), ("204", "2024-01-01 09:00:00", None),
         ("205", "2024-01-01 09:10:00", "Y"), ("206", "2024-01-01 09:30:00", "Y"),
         ("207", None, "Z")],
        IMPS,
    )
    clicks = spark.createDataFrame(
        [("201", "2024-01-01 08:15:01"), ("202", "2024-01-01 08:01:00"), ("203", "2024-01-01 08:29:59"),
         ("204", "2024-01-01 09:15:00"), ("206", "2024-01-01 09:31:00"), ("206", "2024-01-01 09:32:00"),
         ("999", "2024-01-01 09:00:00")],
        CLICKS,
    )
    return imps, clicks


def test_interval_join_bounds(spark):
    imps, clicks = _ads(spark)
    pairs = joins.correlate(joins.impression_events(imps), joins.click_events(clicks), within="15 minutes")
    got = sorted(r.ImpressionId for r in pairs.collect())
    assert got == ["202", "204", "206", "206"]


def test_campaigner_counts(spark):
    imps, clicks = _ads(spark)
    got = {r.Campaigner: (r.impressions, r.clicked) for r in joins.campaigner_click_counts(imps, clicks).collect()}
    assert got == {"X": (2, 0), "Y": (3, 2), None: (1, 1), "Z": (1, 0)}


def test_stream_join_either_order_and_restart(spark, scratch):
    imps, clicks = _ads(spark)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    imp_stream = stream_parquet(spark, f"{scratch}/imps/*", IMPS)
    click_stream = stream_parquet(spark, f"{scratch}/clicks/*", CLICKS)
    # Clicks first, then impressions after a restart.
    clicks.write.parquet(f"{scratch}/clicks/part-0000")
    spark.createDataFrame([], IMPS).write.parquet(f"{scratch}/imps/part-0000")
    drain(run_click_join(imp_stream, click_stream, out, cp, trigger=None))
    assert read_pairs(spark, out).count() == 0
    imps.write.parquet(f"{scratch}/imps/part-0001")
    drain(run_click_join(imp_stream, click_stream, out, cp, trigger=None))
    assert read_pairs(spark, out).count() == 6


def test_left_join_emits_unclicked_after_watermark(spark, scratch):
    imps, clicks = _ads(spark)
    late = spark.createDataFrame([("200", "2024-01-01 12:00:00", "W")], IMPS)
    late_click = spark.createDataFrame([("200", "2024-01-01 12:01:00")], CLICKS)
    imps.unionByName(late).write.parquet(f"{scratch}/imps/part-0000")
    clicks.unionByName(late_click).write.parquet(f"{scratch}/clicks/part-0000")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    drain(
        run_click_join(
            stream_parquet(spark, f"{scratch}/imps/*", IMPS),
            stream_parquet(spark, f"{scratch}/clicks/*", CLICKS),
            out, cp, within="15 minutes", how="left", delay="30 minutes", trigger=None,
        )
    )
    got = sorted((r.ImpressionId, r.ClickTime is None) for r in read_pairs(spark, out).collect())
    # Watermark 11:30: the range of every impression before ten has passed.
    assert got == [("200", False), ("201", True), ("202", False), ("203", True), ("204", False),
                   ("205", True), ("206", False), ("206", False)]


def test_watermarked_join_drops_late_rows(spark, scratch):
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    imp_stream = stream_parquet(spark, f"{scratch}/imps/*", IMPS, max_files=1)
    click_stream = stream_parquet(spark, f"{scratch}/clicks/*", CLICKS, max_files=1)
    # Invented arrivals: two on-time batches move both watermarks to 11:30,
    # then an impression and a click for 09:00 arrive late.
    batches = [
        ([("1", "2024-01-01 11:00:00", "X")], [("1", "2024-01-01 11:05:00")]),
        ([("2", "2024-01-01 12:00:00", "X")], [("2", "2024-01-01 12:00:00")]),
        ([("3", "2024-01-01 12:01:00", "X")], [("3", "2024-01-01 12:02:00")]),
        ([("4", "2024-01-01 09:00:00", "X")], [("4", "2024-01-01 09:01:00")]),
    ]
    for i, (imps, clicks) in enumerate(batches):
        spark.createDataFrame(imps, IMPS).coalesce(1).write.parquet(f"{scratch}/imps/part-{i:04d}")
        spark.createDataFrame(clicks, CLICKS).coalesce(1).write.parquet(f"{scratch}/clicks/part-{i:04d}")
    drain(run_click_join(imp_stream, click_stream, out, cp, delay="30 minutes", trigger=None))
    assert sorted(r.ImpressionId for r in read_pairs(spark, out).collect()) == ["1", "2", "3"]


def test_join_state_of_many_batches_is_one_store_per_partition(spark, scratch):
    # Invented arrivals: each click comes a batch after its impression.
    for i in range(3):
        spark.createDataFrame([(str(i), "2024-01-01 11:00:00", "X")], IMPS).coalesce(1).write.parquet(f"{scratch}/imps/part-{i:04d}")
        spark.createDataFrame([(str(i - 1), "2024-01-01 11:05:00")], CLICKS).coalesce(1).write.parquet(f"{scratch}/clicks/part-{i:04d}")
    imps = stream_parquet(spark, f"{scratch}/imps/*", IMPS, max_files=1)
    clicks = stream_parquet(spark, f"{scratch}/clicks/*", CLICKS, max_files=1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = drain(run_click_join(imps, clicks, f"{scratch}/out", f"{scratch}/cp", delay="30 minutes", trigger=None, partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert {p.stateOperators[0].numStateStoreInstances for p in query.recentProgress} == {3}
    assert sorted(r.ImpressionId for r in read_pairs(spark, f"{scratch}/out").collect()) == ["0", "1"]


def test_unbounded_join_state_is_written_without_lookups(spark, scratch):
    # Invented arrivals: repeated rows, missing ids and a click that comes a batch before its impression.
    imps = [[("1", "2024-01-01 11:00:00", "X"), (None, "2024-01-01 11:00:00", "X")], [("2", "no time", None)] * 2]
    clicks = [[("2", "2024-01-01 11:05:00"), (None, None)], [("1", "2024-01-01 11:05:00")] * 2]
    counts = {}
    for i in range(2):
        spark.createDataFrame(imps[i], IMPS).coalesce(1).write.parquet(f"{scratch}/imps/part-{i:04d}")
        spark.createDataFrame(clicks[i], CLICKS).coalesce(1).write.parquet(f"{scratch}/clicks/part-{i:04d}")
    for within in (None, "15 minutes"):
        out = f"{scratch}/out-{within is None}"
        shown = stream_parquet(spark, f"{scratch}/imps/*", IMPS, max_files=1)
        clicked = stream_parquet(spark, f"{scratch}/clicks/*", CLICKS, max_files=1)
        query = drain(run_click_join(shown, clicked, out, f"{out}-cp", within=within, trigger=None, state="rocksdb"))
        counts[within] = [p.stateOperators[0].numRowsTotal for p in query.recentProgress]
        got = sorted((r.ImpressionId, r.ImpressionTime is None) for r in read_pairs(spark, out).collect())
        assert got == [("1", False)] * 2 + [("2", True)] * 2 * (within is None)
    assert counts == {None: [0, 0], "15 minutes": [2, 4]}


def test_upsert_sees_users_added_to_the_seed_table(spark, scratch):
    seed_dir, src = f"{scratch}/users", f"{scratch}/in"
    updates, cp = f"{scratch}/updates", f"{scratch}/cp"
    _users(spark).write.parquet(f"{seed_dir}/part-0000")

    def load():
        return current_users(spark, spark.read.parquet(f"{seed_dir}/*"), updates)

    stream = stream_parquet(spark, f"{src}/*", LOGINS)
    spark.createDataFrame([("2024-02-01 00:00:00", "1"), ("2024-02-01 00:00:00", "4")], LOGINS) \
        .write.parquet(f"{src}/part-0000")
    drain(run_login_upsert(spark, stream, load, updates, cp, None, compact_every=1))
    # An invented user joins the table while the stream runs.
    spark.createDataFrame([("4", "Di", None)], USERS).write.parquet(f"{seed_dir}/part-0001")
    spark.createDataFrame([("2024-02-02 00:00:00", "4")], LOGINS).write.parquet(f"{src}/part-0001")
    drain(run_login_upsert(spark, stream, load, updates, cp, None, compact_every=1))
    got = {r.login_id: r.last_login for r in load().collect()}
    assert got["4"] == dt.datetime(2024, 2, 2)  # the first-batch login of 4 matched nobody
    assert got["1"] == dt.datetime(2024, 2, 1)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    logins=st.lists(
        st.tuples(st.sampled_from(["1", "2", "3", "9", None]), st.integers(0, 5000), st.booleans()),
        min_size=1, max_size=15,
    ),
    cuts=st.lists(st.integers(min_value=1, max_value=14), max_size=3),
)
def test_upsert_does_not_depend_on_batching(spark, logins, cuts):
    from ripplet.session import run_dir

    scratch = run_dir(spark, "upsert-batching")
    base = dt.datetime(2024, 2, 1)
    rows = [
        ((base + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S") if ok else "not a time", i)
        for i, m, ok in logins
    ]
    users = _users(spark)
    updates = f"{scratch}/updates"
    stream = stream_parquet(spark, f"{scratch}/in/*", LOGINS)
    bounds = sorted({0, len(rows), *[c for c in cuts if c < len(rows)]})
    for k, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(rows[lo:hi], LOGINS).coalesce(1).write.parquet(f"{scratch}/in/part-{k:04d}")
        drain(run_login_upsert(spark, stream, lambda: current_users(spark, users, updates), updates,
                               f"{scratch}/cp", None, compact_every=2))
    got = sorted(map(tuple, current_users(spark, users, updates).collect()))
    want = sorted(map(tuple, joins.apply_latest(
        users, joins.enrich(joins.parse_logins(spark.createDataFrame(rows, LOGINS)), users)).collect()))
    assert got == want


def test_join_with_rocksdb_state_gives_the_same_pairs(spark, scratch):
    imps, clicks = _ads(spark)
    imps.write.parquet(f"{scratch}/imps/part-0000")
    clicks.write.parquet(f"{scratch}/clicks/part-0000")
    outs = {}
    for state in (None, "rocksdb"):
        out = f"{scratch}/out-{state}"
        drain(
            run_click_join(
                stream_parquet(spark, f"{scratch}/imps/*", IMPS),
                stream_parquet(spark, f"{scratch}/clicks/*", CLICKS),
                out, f"{scratch}/cp-{state}", trigger=None, state=state,
            )
        )
        outs[state] = sorted(map(tuple, read_pairs(spark, out).collect()), key=str)
    assert outs[None] == outs["rocksdb"] and len(outs[None]) == 6
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )


def test_click_credit_survives_late_and_repeated_messages(spark, scratch):
    # Made-up messages in three deliveries: a click before its impression, an impression
    # almost eight hours late, repeats of both, a click after two days and one second,
    # and values that cannot be used.
    shown = '{"ImpressionId": "%s", "CreatedTime": "%s", "Campaigner": "Made-up"}'
    clicked = '{"ImpressionId": "%s", "CreatedTime": "%s"}'
    deliveries = [
        ([shown % ("1", "2024-05-01 20:00:00")], [clicked % ("2", "2024-05-01 13:00:00"), clicked % ("9", "2024-05-01 20:00:00")]),
        (
            [shown % ("2", "2024-05-01 12:00:01"), shown % ("1", "2024-05-01 20:00:00"), '{"ImpressionId": "3"}', None],
            [clicked % ("2", "2024-05-01 13:00:00"), clicked % ("1", "2024-05-03 20:00:00"), clicked[:20]],
        ),
        ([shown % ("4", "2024-05-03 20:00:00")], [clicked % ("1", "2024-05-03 20:00:01"), clicked % ("1", "2024-05-03 20:00:00")]),
    ]
    streams = [stream_parquet(spark, f"{scratch}/{side}/*", "value string") for side in ("shown", "clicked")]
    for i, sides in enumerate(deliveries):
        for name, values in zip(("shown", "clicked"), sides):
            spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.parquet(f"{scratch}/{name}/part-{i}")
        drain(run_click_credit(*streams, f"{scratch}/out", f"{scratch}/cp", trigger=None))
    got = sorted((r.ImpressionId, str(r.ClickTime)) for r in read_pairs(spark, f"{scratch}/out").collect())
    assert got == [("1", "2024-05-03 20:00:00"), ("2", "2024-05-01 13:00:00")]
