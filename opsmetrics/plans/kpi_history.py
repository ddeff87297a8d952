"""The daily marketplace KPIs of every run date at once, to show how past days are restated from run to run.

A run counts the users who are eligible in the snapshot of the day before, over all history. Instead of one
report per run, each user carries the days on which they are eligible as a bit set, 64 days to a word. Sales
and activity are read once. Users (or shops) of a day that have equal bit sets are counted together, and only
these counts, a few for each day, are spread over the runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions.columns import utc_date_of_epoch
from opsmetrics.plans.marketplace import KPI_COLUMNS, eligible_facts, first_order_times_of, unified_sales, with_new_buyer_flag
from opsmetrics.rules import DEFAULT_MIN_YEAR
from opsmetrics.sources.sinks import stored
from opsmetrics.sources.tables import MarketplaceSources

WORD_DAYS = 64


def eligible_days(snapshots: DataFrame) -> DataFrame:
    """(user_id, word, bits): each user's snapshot days with status 1, the days from ``WORD_DAYS * word`` on as bits."""
    number = F.unix_date("biz_date")
    bit = F.expr(f"shiftleft(1L, pmod(unix_date(biz_date), {WORD_DAYS}))")
    return snapshots.filter("status = 1 AND user_id IS NOT NULL").groupBy("user_id", F.floor(number / WORD_DAYS).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _by_run(counts: DataFrame, bits: str, number: Column, name: str) -> DataFrame:
    """(run_date, biz_date, ``name``): the sum of ``number`` over the rows with the run's bit."""
    day = F.explode(F.sequence(F.lit(0), F.lit(WORD_DAYS - 1))).alias("day")
    spread = counts.select("biz_date", "word", F.col(bits).alias("bits"), number.alias("number"), day).filter("getbit(bits, day) = 1")
    run = F.date_from_unix_date((F.col("word") * WORD_DAYS + F.col("day") + 1).cast("int"))
    return spread.groupBy(run.alias("run_date"), "biz_date").agg(F.sum("number").alias(name))


def kpi_history(src: MarketplaceSources, snapshots: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """The KPI rows of every run date whose previous day has a snapshot, with ``run_date`` added."""
    eligible = stored(eligible_days(snapshots))

    # One row per day, kind and buyer or shop, with the days on which it counts. A shop counts on all days of its buyers.
    facts = with_new_buyer_flag(
        eligible_facts(unified_sales(src.market_sales, src.digital_sales), eligible.select("user_id").distinct(), min_year),
        first_order_times_of(src.order_items, src.digital_orders))
    none = F.lit(0).cast("long")
    entries = facts.join(eligible.withColumnRenamed("user_id", "userid"), "userid").select("biz_date", "word", F.inline(F.array(
        F.struct(F.lit(False).alias("is_shop"), F.col("userid").alias("id"), F.col("bits"), F.when(F.col("_is_new"), F.col("bits")).otherwise(none).alias("new_bits")),
        F.struct(F.lit(True).alias("is_shop"), F.col("shopid").alias("id"), F.col("bits"), none.alias("new_bits")))))
    alike = stored(
        entries.filter("id IS NOT NULL").groupBy("biz_date", "word", "is_shop", "id").agg(F.bit_or("bits").alias("bits"), F.bit_or("new_bits").alias("new_bits"))
        .groupBy("biz_date", "word", "is_shop", "bits", "new_bits").agg(F.count("*").alias("n")))
    n = F.col("n")
    buyers = _by_run(alike.filter("NOT is_shop"), "bits", n, "daily_buyer")
    new_buyers = _by_run(alike.filter("NOT is_shop"), "new_bits", n, "daily_new_buyer")
    sellers = _by_run(alike.filter("is_shop"), "bits", n, "daily_seller")

    active = (
        src.daily_active.filter("biz_date IS NOT NULL").distinct().join(eligible, "user_id")
        .groupBy("biz_date", "word", "bits").agg(F.count("*").alias("n")))
    registered = (
        snapshots.groupBy(F.date_add("biz_date", 1).alias("run_date"), "user_id").agg(
            F.max(F.col("status") == 1).alias("eligible"),
            F.collect_set(F.when(F.col("is_backend_created") == 0, utc_date_of_epoch("registration_timestamp"))).alias("days"))
        .filter("eligible AND user_id IS NOT NULL").select("run_date", F.explode("days").alias("biz_date"))
        .groupBy("run_date", "biz_date").agg(F.count("*").alias("daily_new_user")))

    key = ["run_date", "biz_date"]
    joined = buyers.join(new_buyers, key, "left").join(sellers, key, "left").join(registered, key, "left").join(_by_run(active, "bits", n, "a1_user_count"), key, "left")
    return joined.fillna(0, ["daily_new_buyer", "daily_seller"]).select("run_date", *KPI_COLUMNS)


def daily_kpi_history_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily KPI table as every run date with a user snapshot gives it, archived snapshots included."""
    src = MarketplaceSources.load(spark, source_dir)
    return kpi_history(src, src.user_snapshots.unionByName(src.user_snapshot_archive))
