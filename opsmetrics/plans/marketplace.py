"""Daily marketplace KPIs: new buyers, buyers, sellers, new users and active users.

Only users eligible in the snapshot of the day before the run date count, and
that eligibility is applied to all history, so past days can be restated from
one run to the next (see ``eligibility_changes`` and ``kpi_restatement_diff``).

Stages:

* ``eligible_users_of`` - distinct users with status 1 in yesterday's snapshot.
* ``first_order_times_of`` - each user's first order over marketplace and
  digital orders, all history.
* ``unified_sales`` - marketplace and digital sale lines as one fact table with
  epoch times; digital sales carry shop 0.
* ``daily_buyers_sellers_of``, ``daily_new_users_of``, ``daily_active_users_of``
  - the per-day counts, joined per day by ``marketplace_kpis``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions.columns import WHOLE_NUMBER, epoch_seconds, utc_date_of_epoch
from opsmetrics.operators.aggregates import approx_count_distinct_by, count_distinct_by
from opsmetrics.rules import DEFAULT_MIN_YEAR, DEFAULT_RUN_DATE, as_date
from opsmetrics.sources.sinks import checkpoint_dir
from opsmetrics.sources.tables import MarketplaceSources

KPI_COLUMNS = ("biz_date", "daily_new_buyer", "daily_buyer", "daily_seller", "daily_new_user", "a1_user_count")
COUNT_COLUMNS = KPI_COLUMNS[1:]


def snapshot_for_day(user_snapshots: DataFrame, run_date: dt.date, lag_days: int = 1) -> DataFrame:
    """The snapshot of ``run_date - lag_days``; a missing day gives no rows, never an older one."""
    return user_snapshots.filter(F.col("biz_date") == F.lit(run_date - dt.timedelta(days=lag_days)))


def eligible_users_of(user_snapshots: DataFrame, run_date: dt.date) -> DataFrame:
    """Distinct users with a status-1 row in yesterday's snapshot."""
    return snapshot_for_day(user_snapshots, run_date).filter(F.col("status") == 1).select("user_id").distinct()


def _kept_digital_order() -> Column:
    price, paid = F.col("final_price"), F.col("payment_status")
    return (price != 0) | ((paid == "P2") & (price == 0))


def order_events(order_items: DataFrame, digital_orders: DataFrame) -> DataFrame:
    """(user_id, create_time) of every counted order over both channels.

    A kept digital order whose id is not an integer string fails the job: the
    check is part of the filter, so column pruning cannot drop it.
    """
    market = order_items.filter((F.col("is_excluded") == 0) & F.col("biz_date").isNotNull()).select(
        F.col("buyer_id").alias("user_id"), F.col("create_timestamp").alias("create_time")
    )
    bad_id = ~F.coalesce(F.col("order_id").rlike(WHOLE_NUMBER) & F.col("order_id").try_cast("long").isNotNull(), F.lit(False))
    checked = F.when(
        _kept_digital_order(),
        F.when(bad_id, F.raise_error(F.concat(F.lit("digital order id is not an integer: "), F.col("order_id")))).otherwise(
            F.lit(True)
        ),
    ).otherwise(F.lit(False))
    digital = digital_orders.filter(checked).select("user_id", "create_time")
    return market.unionByName(digital)


def first_order_times_of(order_items: DataFrame, digital_orders: DataFrame) -> DataFrame:
    """Earliest order time (epoch seconds) per user; NULL users form one row."""
    return order_events(order_items, digital_orders).groupBy("user_id").agg(F.min("create_time").alias("create_time"))


def unified_sales(market_sales: DataFrame, digital_sales: DataFrame) -> DataFrame:
    """Sales facts (biz_date, create_time as epoch seconds, shopid, userid); repeats kept."""
    market = market_sales.filter(F.col("is_shop_excluded") == 0).select(
        "biz_date", epoch_seconds("create_time").alias("create_time"), "shopid", "userid"
    )
    digital = digital_sales.select(
        "biz_date", F.col("create_time").cast("double").alias("create_time"), F.lit(0).cast("long").alias("shopid"), "userid"
    )
    return market.unionByName(digital)


def eligible_facts(sales: DataFrame, eligible: DataFrame, min_year: int) -> DataFrame:
    """Sales facts of eligible users from ``min_year`` on (a literal date bound, so it prunes)."""
    return sales.filter(F.col("biz_date") >= F.lit(dt.date(min_year, 1, 1))).join(
        eligible.select(F.col("user_id").alias("userid")), "userid", "left_semi"
    )


def with_new_buyer_flag(facts: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Sales facts with ``_is_new``: was this sale at exactly the buyer's first order time?"""
    fo = first_orders.select(F.col("user_id").alias("_fo_user"), F.col("create_time").cast("double").alias("_fo_time"))
    joined = facts.join(fo, (F.col("userid") == F.col("_fo_user")) & (F.col("create_time") == F.col("_fo_time")), "left")
    return joined.withColumn("_is_new", F.col("_fo_user").isNotNull())


def buyer_seller_specs() -> dict[str, tuple[str, Column | None]]:
    """Distinct-count specs of the buyer and seller KPIs over flagged facts."""
    return {
        "daily_new_buyer": ("userid", F.col("_is_new")),
        "daily_buyer": ("userid", None),
        "daily_seller": ("shopid", None),
    }


def daily_buyers_sellers_of(sales: DataFrame, first_orders: DataFrame, eligible: DataFrame, min_year: int) -> DataFrame:
    """Per sales day: distinct new buyers, buyers and shops (shop 0 included).

    A buyer is new on a day when one of their sales that day has exactly their
    first order time.
    """
    flagged = with_new_buyer_flag(eligible_facts(sales, eligible, min_year), first_orders)
    return count_distinct_by(flagged, ["biz_date"], buyer_seller_specs())


def new_user_rows(user_snapshots: DataFrame, eligible: DataFrame, run_date: dt.date) -> DataFrame:
    """Yesterday's snapshot rows of eligible users who weren't created by the backend."""
    return snapshot_for_day(user_snapshots, run_date).filter(F.col("is_backend_created") == 0).join(
        eligible, "user_id", "left_semi"
    )


def daily_new_users_of(user_snapshots: DataFrame, eligible: DataFrame, run_date: dt.date) -> DataFrame:
    """Distinct eligible, non-backend users per registration day (UTC)."""
    return (
        new_user_rows(user_snapshots, eligible, run_date).select("user_id", utc_date_of_epoch("registration_timestamp").alias("biz_date"))
        .groupBy("biz_date")
        .agg(F.count_distinct("user_id").alias("daily_new_user"))
    )


def daily_active_users_of(daily_active: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct eligible active users per (non-NULL) day."""
    rows = daily_active.filter(F.col("biz_date").isNotNull()).join(eligible, "user_id", "left_semi")
    return rows.groupBy("biz_date").agg(F.count_distinct("user_id").alias("a1_user_count"))


def marketplace_kpis(
    src: MarketplaceSources, run_date=None, min_year: int = DEFAULT_MIN_YEAR, first_orders: DataFrame | None = None
) -> DataFrame:
    """One row per sales day with an eligible sale: the five daily KPIs.

    New-user and active-user counts are NULL (not 0) on days without such rows.
    ``first_orders`` may pass in first order times already computed (they do not
    depend on the run date).
    """
    day = as_date(run_date)
    # Read by four branches; written once to the shared checkpoint folder rather than re-deduplicating the
    # snapshot day in each.
    checkpoint_dir(src.user_snapshots.sparkSession)
    eligible = eligible_users_of(src.user_snapshots, day).checkpoint()
    if first_orders is None:
        first_orders = first_order_times_of(src.order_items, src.digital_orders)
    sales = unified_sales(src.market_sales, src.digital_sales)
    bs = daily_buyers_sellers_of(sales, first_orders, eligible, min_year)
    new_users = daily_new_users_of(src.user_snapshots, eligible, day).filter(F.col("biz_date").isNotNull())
    active = daily_active_users_of(src.daily_active, eligible)
    return bs.join(new_users, "biz_date", "left").join(active, "biz_date", "left").select(*KPI_COLUMNS)


# Queries taking (spark, source_dir); run_date defaults to the report's reference day.


def user_snapshot_for_day(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """All snapshot rows of the day before ``run_date``."""
    src = MarketplaceSources.load(spark, source_dir)
    return snapshot_for_day(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE))


def eligible_users(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Users eligible for the KPIs of ``run_date``."""
    src = MarketplaceSources.load(spark, source_dir)
    return eligible_users_of(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE))


def first_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's first order time over both channels."""
    src = MarketplaceSources.load(spark, source_dir)
    return first_order_times_of(src.order_items, src.digital_orders)


def unified_sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketplace and digital sale lines as one fact table."""
    src = MarketplaceSources.load(spark, source_dir)
    return unified_sales(src.market_sales, src.digital_sales)


def daily_active_users(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Distinct eligible active users per day."""
    src = MarketplaceSources.load(spark, source_dir)
    return daily_active_users_of(src.daily_active, eligible_users_of(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE)))


def daily_new_users(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Distinct eligible, non-backend users per registration day."""
    src = MarketplaceSources.load(spark, source_dir)
    day = as_date(run_date, DEFAULT_RUN_DATE)
    return daily_new_users_of(src.user_snapshots, eligible_users_of(src.user_snapshots, day), day)


def daily_buyers_sellers(spark: SparkSession, source_dir: str, run_date=None, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Daily distinct buyers, new buyers and sellers from eligible users' sales."""
    src = MarketplaceSources.load(spark, source_dir)
    day = as_date(run_date, DEFAULT_RUN_DATE)
    return daily_buyers_sellers_of(
        unified_sales(src.market_sales, src.digital_sales),
        first_order_times_of(src.order_items, src.digital_orders),
        eligible_users_of(src.user_snapshots, day),
        min_year,
    ).select("biz_date", "daily_new_buyer", "daily_buyer", "daily_seller")


def daily_marketplace_kpis(spark: SparkSession, source_dir: str, run_date=None, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """The daily KPI table for ``run_date`` (default: the report's reference day)."""
    return marketplace_kpis(MarketplaceSources.load(spark, source_dir), as_date(run_date, DEFAULT_RUN_DATE), min_year)


def marketplace_kpis_for(spark: SparkSession, source_dir: str, run_date=None, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """The daily KPI table of a scheduled run: ``run_date`` defaults to today."""
    return marketplace_kpis(MarketplaceSources.load(spark, source_dir), as_date(run_date), min_year)


def eligibility_changes(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Users whose eligibility differs between the two latest snapshots before ``run_date``."""
    src = MarketplaceSources.load(spark, source_dir)
    day = as_date(run_date, DEFAULT_RUN_DATE)
    d1, d2 = day - dt.timedelta(days=2), day - dt.timedelta(days=1)
    rows = src.user_snapshots.filter(F.col("biz_date").isin(F.lit(d1), F.lit(d2)))

    def eligible_on(d: dt.date) -> Column:
        return F.max(F.coalesce((F.col("biz_date") == F.lit(d)) & (F.col("status") == 1), F.lit(False)))

    per_user = rows.groupBy("user_id").agg(eligible_on(d1).alias("was_eligible"), eligible_on(d2).alias("is_eligible"))
    return per_user.filter(F.col("was_eligible") != F.col("is_eligible"))


def restatement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose KPI figures differ between two KPI tables (NULL vs value differs)."""
    b = before.select("biz_date", *[F.col(c).alias(f"{c}_before") for c in COUNT_COLUMNS])
    a = after.select("biz_date", *[F.col(c).alias(f"{c}_after") for c in COUNT_COLUMNS])
    present = F.col("_in_before") != F.col("_in_after")
    changed = None
    for c in COUNT_COLUMNS:
        diff = ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
        changed = diff if changed is None else changed | diff
    b2 = b.withColumn("_in_before", F.lit(True))
    a2 = a.withColumn("_in_after", F.lit(True))
    joined = b2.join(a2, "biz_date", "full").fillna(False, subset=["_in_before", "_in_after"])
    return joined.filter(present | changed).select(
        "biz_date", *[f"{c}_before" for c in COUNT_COLUMNS], *[f"{c}_after" for c in COUNT_COLUMNS]
    )


def kpi_restatement_diff(
    spark: SparkSession, source_dir: str, before_run=dt.date(2022, 3, 14), after_run=dt.date(2022, 3, 15)
) -> DataFrame:
    """Days whose KPIs changed between the runs of two consecutive run dates."""
    src = MarketplaceSources.load(spark, source_dir)
    # Both runs use the same first order times (all history, independent of the run date): computed once.
    checkpoint_dir(spark)
    first_orders = first_order_times_of(src.order_items, src.digital_orders).checkpoint()
    return restatement_diff(
        marketplace_kpis(src, as_date(before_run), first_orders=first_orders),
        marketplace_kpis(src, as_date(after_run), first_orders=first_orders),
    )


def approx_daily_buyers_sellers(spark: SparkSession, source_dir: str, run_date=None, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Approximate daily buyers, new buyers and sellers from mergeable sketches (one shuffle)."""
    src = MarketplaceSources.load(spark, source_dir)
    day = as_date(run_date, DEFAULT_RUN_DATE)
    facts = eligible_facts(unified_sales(src.market_sales, src.digital_sales), eligible_users_of(src.user_snapshots, day), min_year)
    flagged = with_new_buyer_flag(facts, first_order_times_of(src.order_items, src.digital_orders))
    return approx_count_distinct_by(flagged, ["biz_date"], buyer_seller_specs()).select(
        "biz_date", "daily_new_buyer", "daily_buyer", "daily_seller"
    )


def approx_daily_active_users(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Approximate distinct eligible active users per day."""
    src = MarketplaceSources.load(spark, source_dir)
    eligible = eligible_users_of(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE))
    rows = src.daily_active.filter(F.col("biz_date").isNotNull()).join(eligible, "user_id", "left_semi")
    return approx_count_distinct_by(rows, ["biz_date"], {"a1_user_count": ("user_id", None)})
