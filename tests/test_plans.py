"""Physical plans keep the properties the reports rely on at scale.

Filters on the report window reach the Parquet scan of the scan log, scans read
only the columns a report needs, no row-at-a-time Python runs, and no join
degenerates into a cartesian product or a nested loop.
"""

import contextlib
import io

import pytest

from opsmetrics.plans import last_mile, marketplace, roster

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> list[str]:
    """The detail blocks of the plan's Parquet scans of ``table``."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"/{table}.parquet" in b]


def test_enriched_scans_push_the_window_and_prune_columns(spark, sf0001):
    run = last_mile.LastMileRun.load(spark, sf0001)
    plan = formatted_plan(run.enriched_rows())
    tracking = scans_of(plan, "tracking")
    assert tracking
    for block in tracking:
        assert "GreaterThanOrEqual(biz_date,2024-10-01)" in block and "LessThanOrEqual(biz_date,2024-10-15)" in block
        read_schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        fields = {f.split(":")[0] for f in read_schema.split("struct<", 1)[1].rstrip(">").split(",")}
        assert not fields & {"order_path", "content", "ctime"}, fields


@pytest.mark.parametrize(
    "job",
    [last_mile.enriched_scans, last_mile.station_daily_deliveries, marketplace.daily_buyers_sellers,
     marketplace.first_order_times, roster.driver_day_duplicate_flags],
)
def test_no_python_rows_and_no_pairwise_joins(spark, sf0001, job):
    plan = formatted_plan(job(spark, sf0001))
    assert not [b for b in BANNED if b in plan]


@pytest.mark.parametrize("job", [last_mile.first_handovers, last_mile.shipment_first_last_scan])
def test_first_and_last_scans_aggregate_by_hash(spark, sf0001, job):
    plan = formatted_plan(job(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
