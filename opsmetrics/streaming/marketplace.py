"""Marketplace KPI streams: daily active users and daily buyers, new buyers and sellers.

Activity and sale lines stream in; eligibility (yesterday's snapshot of the run
date) and first order times are static. A stream-static join runs the static
side's plan again in every micro-batch, so both are checkpointed once per run
before the stream starts: a batch reads them instead of re-aggregating the
whole order history. Distinct counts are kept exactly with
Spark's streaming deduplication of (day, kind, id) followed by a streaming count
per day in update mode; each batch's changed days are published to a batch log
and the newest version of each day is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.plans.marketplace import (
    eligible_facts,
    eligible_users_of,
    first_order_times_of,
    unified_sales,
    with_new_buyer_flag,
)
from opsmetrics.rules import DEFAULT_MIN_YEAR, DEFAULT_RUN_DATE, as_date
from opsmetrics.sources.sinks import checkpoint_dir
from opsmetrics.sources.tables import read_table
from opsmetrics.streaming.runner import BatchLog, latest_per_key, run_updates, stream_root, stream_table


ACTIVE_SCHEMA = "biz_date DATE, a1_user_count BIGINT"
BUYERS_SCHEMA = "biz_date DATE, daily_new_buyer BIGINT, daily_buyer BIGINT, daily_seller BIGINT"


def _eligible_once(spark: SparkSession, source_dir: str, run_date) -> DataFrame:
    """Eligible users of the run date, computed once into the shared checkpoint folder."""
    checkpoint_dir(spark)
    snapshots = read_table(spark, source_dir, "user_snapshots")
    return eligible_users_of(snapshots, as_date(run_date, DEFAULT_RUN_DATE)).checkpoint()


def daily_active_users(
    spark: SparkSession, source_dir: str, run_date=None, root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct eligible active users per day; repeated activity rows never add to a count."""
    root = stream_root(spark, "daily_active_users", source_dir, as_date(run_date, DEFAULT_RUN_DATE), root=root)
    eligible = _eligible_once(spark, source_dir, run_date)
    activity = stream_table(spark, source_dir, "daily_active", max_files_per_trigger)
    counts = (
        activity.filter(F.col("biz_date").isNotNull())
        .join(eligible, "user_id", "left_semi")
        .dropDuplicates(["biz_date", "user_id"])
        .groupBy("biz_date")
        .agg(F.count(F.lit(1)).alias("a1_user_count"))
    )
    sink = BatchLog(spark, f"{root}/sink", ACTIVE_SCHEMA)
    sink.ensure()
    run_updates(counts, root, lambda changed, batch_id: sink.write(changed, batch_id))
    return latest_per_key(sink, ["biz_date"])


def daily_buyers_sellers(
    spark: SparkSession, source_dir: str, run_date=None, min_year: int = DEFAULT_MIN_YEAR,
    root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily distinct new buyers, buyers and sellers from the marketplace and digital sale streams."""
    root = stream_root(spark, "daily_buyers_sellers", source_dir, as_date(run_date, DEFAULT_RUN_DATE), min_year, root=root)
    eligible = _eligible_once(spark, source_dir, run_date)
    checkpoint_dir(spark)
    first_orders = first_order_times_of(
        read_table(spark, source_dir, "order_items"), read_table(spark, source_dir, "digital_orders")
    ).checkpoint()
    sales = unified_sales(
        stream_table(spark, source_dir, "market_sales", max_files_per_trigger),
        stream_table(spark, source_dir, "digital_sales", max_files_per_trigger),
    )
    flagged = with_new_buyer_flag(eligible_facts(sales, eligible, min_year), first_orders)
    # One (kind, id) row per counted item: each sale gives a buyer, a seller and maybe a new buyer.
    items = flagged.select(
        "biz_date",
        F.explode(
            F.array(
                F.struct(F.lit("buyer").alias("kind"), F.col("userid").alias("id")),
                F.struct(F.lit("seller").alias("kind"), F.col("shopid").alias("id")),
                F.struct(F.lit("new_buyer").alias("kind"), F.when(F.col("_is_new"), F.col("userid")).alias("id")),
            )
        ).alias("item"),
    ).select("biz_date", "item.kind", "item.id")

    def n(kind: str):
        return F.count(F.when((F.col("kind") == kind) & F.col("id").isNotNull(), 1))

    counts = (
        items.dropDuplicates(["biz_date", "kind", "id"])
        .groupBy("biz_date")
        .agg(n("new_buyer").alias("daily_new_buyer"), n("buyer").alias("daily_buyer"), n("seller").alias("daily_seller"))
    )
    sink = BatchLog(spark, f"{root}/sink", BUYERS_SCHEMA)
    sink.ensure()
    run_updates(counts, root, lambda changed, batch_id: sink.write(changed, batch_id))
    return latest_per_key(sink, ["biz_date"])
