"""How many users stay: active users over sliding spans of days, new users who order, and buyers who order again month by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.functions.columns import utc_date_of_epoch
from opsmetrics.plans.marketplace import eligible_users_of, new_user_rows, order_events
from opsmetrics.rules import DEFAULT_RUN_DATE, as_date
from opsmetrics.sources.tables import MarketplaceSources

#: Days of the sliding spans, each ending on the reported day.
ACTIVE_SPANS = (1, 7, 30)

#: Days since registration within which a new user's first order is counted.
CONVERSION_SPANS = (1, 7, 30)


def active_in_spans(activity: DataFrame, spans: Sequence[int] = ACTIVE_SPANS) -> DataFrame:
    """Distinct users active in each span of days up to every day, as ``active_<days>d``, exact.

    ``activity``: user_id, biz_date; NULL users and days don't count, repeated rows change nothing. Every
    calendar day from the first to the last activity has a row.

    A day of activity covers the days whose span reaches back to it, up to the user's next active day, which
    covers the days from then on. So a user is counted once a day, and each span's figure is a running sum of
    the covers that start and end: rows are never repeated for the days of a span.
    """
    days = activity.filter("user_id IS NOT NULL AND biz_date IS NOT NULL").select("user_id", "biz_date").distinct()
    following = F.lead("biz_date").over(Window.partitionBy("user_id").orderBy("biz_date"))  # at most a row for each day
    names = [f"active_{n}d" for n in spans]

    def change(day, counts) -> F.Column:
        return F.struct(day.alias("biz_date"), *[F.lit(c).cast("long").alias(name) for c, name in zip(counts, names)])

    starts = change(F.col("biz_date"), [1] * len(spans))
    ends = [change(F.least(F.date_add("biz_date", n), "following"), [-(m == n) for m in spans]) for n in spans]
    changes = (
        days.withColumn("following", following).select(F.inline(F.array(starts, *ends)))
        .groupBy("biz_date").agg(*[F.sum(name).alias(name) for name in names]))
    first_last = days.agg(F.min("biz_date").alias("first"), F.max("biz_date").alias("last"))
    calendar = first_last.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("biz_date"))
    # One row per calendar day from here on.
    so_far = Window.orderBy("biz_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "biz_date", "left").select("biz_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])


def rolling_active_users(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Distinct eligible users active on each day, and in the 7 and 30 days up to it."""
    src = MarketplaceSources.load(spark, source_dir)
    eligible = eligible_users_of(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE))
    return active_in_spans(src.daily_active.join(eligible, "user_id", "left_semi"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first orders and number of months since: buyers who ordered then, and their share of the cohort.

    ``orders``: user_id, create_time (epoch seconds). Months are calendar months in UTC. NULL users and times
    don't count; several orders of a user in a month count once. Months without an order of the cohort are absent.
    """
    month = F.trunc(utc_date_of_epoch("create_time"), "month").cast("date")
    active = orders.filter("user_id IS NOT NULL AND create_time IS NOT NULL").select("user_id", month.alias("month")).distinct()
    user = Window.partitionBy("user_id")  # at most a row for each month
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.withColumn("cohort_month", F.min("month").over(user))
        .groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("buyers")))
    # All buyers of a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def buyer_cohort_retention(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Of the eligible buyers who first ordered in a month, how many order again in each later month."""
    src = MarketplaceSources.load(spark, source_dir)
    eligible = eligible_users_of(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE))
    return cohort_retention(order_events(src.order_items, src.digital_orders).join(eligible, "user_id", "left_semi"))


def conversion(users: DataFrame, orders: DataFrame, run_date: dt.date, spans: Sequence[int] = CONVERSION_SPANS) -> DataFrame:
    """Per registration day (UTC): new users, and those with an order within each span of days, as ``ordered_<days>d``.

    ``users``: user_id, registration_timestamp; ``orders``: user_id, create_time. A span runs from the second of
    registration. Orders from before it don't count. A figure is NULL until its span is over for all users of the day.

    Orders are first reduced to a user's days, so a heavy buyer's orders never meet in one task. On the day of
    registration the last order tells whether one followed; on later days the first one counts.
    """
    registered = F.col("registration_timestamp")
    new = users.filter(registered.isNotNull()).select("user_id", "registration_timestamp").distinct().withColumn(
        "registration_date", utc_date_of_epoch("registration_timestamp"))
    days = orders.groupBy("user_id", utc_date_of_epoch("create_time").alias("day")).agg(
        F.min("create_time").alias("first"), F.max("create_time").alias("last"))
    within = (F.col("day") >= F.col("registration_date")) & (F.col("day") <= F.date_add("registration_date", max(spans)))
    order = F.when(F.col("day") > F.col("registration_date"), F.col("first")).when(F.col("last") >= registered, F.col("last"))
    waited = new.join(days, "user_id").filter(within).groupBy("user_id", "registration_timestamp").agg(
        F.min(order - registered).alias("seconds"))
    by_user = new.join(waited, ["user_id", "registration_timestamp"], "left")

    def ordered(n: int) -> F.Column:
        over = F.date_add("registration_date", n) < F.lit(run_date)
        return F.when(over, F.count_if(F.col("seconds") < n * 86400)).alias(f"ordered_{n}d")

    return by_user.groupBy("registration_date").agg(F.count("*").alias("new_users"), *[ordered(n) for n in spans])


def new_user_conversion(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Of the users who register on a day, how many place an order within 1, 7 and 30 days."""
    src = MarketplaceSources.load(spark, source_dir)
    day = as_date(run_date, DEFAULT_RUN_DATE)
    users = new_user_rows(src.user_snapshots, eligible_users_of(src.user_snapshots, day), day)
    return conversion(users, order_events(src.order_items, src.digital_orders), day)
