"""Which shops share their buyers, to recommend shops to buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.plans.marketplace import eligible_users_of
from opsmetrics.rules import DEFAULT_RUN_DATE, as_date
from opsmetrics.sources.sinks import stored
from opsmetrics.sources.tables import MarketplaceSources

#: Shops of one buyer that a task compares with the buyer's other shops; buyers with more are split.
SHOPS_PER_PART = 500


def shared_buyers(buyers: DataFrame, shops_per_part: int = SHOPS_PER_PART) -> DataFrame:
    """(shopid, other_shopid, shared_buyers) of all pairs of shops with a common buyer, the smaller id first.

    ``buyers``: distinct (shopid, userid) without NULLs. A buyer of many shops is dealt over several parts: each
    part holds some of these shops and meets all of them, so the work of heavy buyers spreads over tasks and
    every pair is counted once. Counts are summed before they are shuffled.
    """
    parts = buyers.groupBy("userid").agg(F.count("*").alias("n")).filter("n > 1").select(
        "userid", F.ceil(F.col("n") / shops_per_part).cast("int").alias("parts"))
    dealt = buyers.join(parts, "userid")
    some = dealt.select("userid", F.pmod(F.xxhash64("shopid"), F.col("parts")).cast("int").alias("part"), "shopid")
    every = dealt.select("userid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("shopid").alias("other_shopid"))
    pairs = some.join(every, ["userid", "part"]).filter("shopid < other_shopid")
    return pairs.groupBy("shopid", "other_shopid").agg(F.count("*").alias("shared_buyers"))


def most_similar(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each shop the ``k`` shops with the largest overlap of buyers, ranked from 1; at equal overlap the smaller id first.

    ``purchases``: shopid, userid. The overlap is the number of common buyers over the number of users who bought
    from at least one of the two. Repeated purchases and those without a shop or user change nothing.
    """
    buyers = stored(purchases.filter("shopid IS NOT NULL AND userid IS NOT NULL").select("shopid", "userid").distinct())
    sizes = buyers.groupBy("shopid").agg(F.count("*").alias("size"))
    pairs = (
        shared_buyers(buyers).join(sizes, "shopid")
        .join(sizes.select(F.col("shopid").alias("other_shopid"), F.col("size").alias("other_size")), "other_shopid"))
    overlap = F.col("shared_buyers") / (F.col("size") + F.col("other_size") - F.col("shared_buyers"))

    def side(shop: str, other: str) -> F.Column:
        return F.struct(F.col(shop).alias("shopid"), F.col(other).alias("other_shopid"), "shared_buyers", overlap.alias("overlap"))

    both = pairs.select(F.inline(F.array(side("shopid", "other_shopid"), side("other_shopid", "shopid"))))
    # Spark keeps only the best k of each task's rows before the shuffle.
    best_first = Window.partitionBy("shopid").orderBy(F.desc("overlap"), "other_shopid")
    return both.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "shopid", "rank", "other_shopid", "shared_buyers", "overlap")


def similar_shops(spark: SparkSession, source_dir: str, run_date=None, k: int = 10) -> DataFrame:
    """For each shop, the ten other shops whose buyers overlap most with its own; only eligible buyers count."""
    src = MarketplaceSources.load(spark, source_dir)
    eligible = eligible_users_of(src.user_snapshots, as_date(run_date, DEFAULT_RUN_DATE)).withColumnRenamed("user_id", "userid")
    # Shop 0 stands for sales without a shop.
    sales = src.market_sales.filter((F.col("is_shop_excluded") == 0) & (F.col("shopid") != 0))
    return most_similar(sales.join(eligible, "userid", "left_semi"), k)
