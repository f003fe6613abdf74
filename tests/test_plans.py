"""Physical plans: no shuffle where none is needed, pruned scans, no Python
evaluation outside the station state, and no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from ripplet.operators import joins
from ripplet.plans import ads, retail, sensors, trading, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "job", [retail.invoice_flatten, retail.loyalty_notifications, retail.invoice_header_project,
            sensors.sensor_reading_decode, trading.trade_side_split]
)
def test_row_wise_jobs_do_not_shuffle(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(retail.loyalty_notifications(spark, sf))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "InvoiceLineItems" not in read_schema and "DeliveryAddress" not in read_schema


def test_address_scan_prunes_nested_fields(spark, sf):
    plan = _plan(retail.invoice_header_project(spark, sf))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "AddressLine" not in read_schema and "ContactNumber" not in read_schema


@pytest.mark.parametrize(
    "job", [retail.customer_rewards, retail.card_daily_loyalty_points, trading.broker_window_totals,
            ads.campaigner_hourly_clicks]
)
def test_aggregates_are_partial_before_the_shuffle(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "partial_" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_interval_join_is_an_equi_join(spark, sf):
    from ripplet.sources.files import read_table

    pairs = joins.correlate(
        joins.impression_events(read_table(spark, sf, "impressions")),
        joins.click_events(read_table(spark, sf, "ad_clicks")),
        within="15 minutes",
    )
    plan = _plan(pairs)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_campaigner_counts_no_cartesian(spark, sf):
    plan = _plan(ads.campaigner_click_counts(spark, sf))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_weather_tables_run_no_python(spark, sf):
    from ripplet.operators.stations import count_window_average
    from ripplet.sources.files import read_table

    averages = count_window_average(read_table(spark, sf, "weather_events"))
    for table in (averages, weather.weather_record_map(spark, sf)):
        assert not any(node in _plan(table) for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job", [retail.invoice_message_decode, trading.trade_message_decode, sensors.sensor_reading_decode,
            trading.trade_side_split]
)
def test_each_message_is_parsed_once(spark, sf, job):
    assert _plan(job(spark, sf)).count("from_json(") == 1
