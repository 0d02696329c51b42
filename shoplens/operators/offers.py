"""Personal offers: the category that is most popular among similar customers and still new to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.normalize import PRODUCT_CATEGORIES
from shoplens.operators.behavior import bought_categories
from shoplens.sources.sinks import reliable_checkpoint


def cluster_offers(segments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer with a ``cluster``: the cluster's most popular category that they never bought.

    Popularity counts the customers of the cluster who bought a category; ties go to the first name,
    and categories that nobody bought are not offered. ``offer_category`` is null when none is left.

    What a customer bought is one bit per category. Customers are counted per cluster and combination
    of bits, so the ranking of a cluster's categories comes from at most 256 rows, and each customer
    picks from its cluster's short list. Customers are never joined with categories.
    """
    labelled = segments.where(F.col("cluster").isNotNull()).select("customer_id", "cluster")
    customers = reliable_checkpoint(
        labelled.join(bought_categories(purchases), "customer_id", "left")
        .select("customer_id", "cluster", F.coalesce("categories", F.lit(0)).alias("categories")))
    named = F.array(*(F.struct(F.lit(1 << i).alias("bit"), F.lit(c).alias("name"))
                      for i, c in enumerate(sorted(PRODUCT_CATEGORIES))))
    popularity = (
        customers.groupBy("cluster", "categories").agg(F.count(F.lit(1)).alias("n"))
        .select("cluster", "n", F.explode(F.filter(
            named, lambda c: F.col("categories").bitwiseAND(c["bit"]) != 0)).alias("c"))
        .groupBy("cluster", "c").agg(F.sum("n").alias("n")))
    ranking = popularity.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n")).alias("order"), F.col("c.name").alias("name"), F.col("c.bit").alias("bit")))).alias("ranking"))
    new = F.filter("ranking", lambda c: F.col("categories").bitwiseAND(c["bit"]) == 0)
    return customers.join(F.broadcast(ranking), "cluster", "left").select(
        "customer_id", "cluster", F.get(new, F.lit(0))["name"].alias("offer_category"))


def category_affinity_lift(purchases: DataFrame) -> DataFrame:
    """Per pair of categories: customers who bought both, compared with the number that chance gives.

    ``lift`` above 1 means that buyers of one category are more likely than others to buy the other.
    All pairs are sums over at most 256 combinations of bought categories.
    """
    combinations = bought_categories(purchases).groupBy("categories").agg(F.count(F.lit(1)).alias("n"))
    ordered = sorted(PRODUCT_CATEGORIES)

    def buyers(*places: int):
        mask = sum(1 << i for i in places)
        return F.coalesce(F.sum(F.when(F.col("categories").bitwiseAND(mask) == mask, F.col("n"))),
                          F.lit(0)).cast("bigint")

    pairs = [F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"), buyers(i).alias("of_a"),
                      buyers(j).alias("of_b"), buyers(i, j).alias("pair_buyers"))
             for i, a in enumerate(ordered) for j, b in enumerate(ordered) if i < j]
    counted = combinations.agg(F.array(*pairs).alias("pairs"), F.sum("n").alias("customers"))
    expected = F.col("of_a").cast("double") * F.col("of_b") / F.col("customers")
    return (counted.select("customers", F.inline("pairs")).where("of_a > 0 and of_b > 0")
            .select("category_a", "category_b", "pair_buyers", expected.alias("expected_buyers"),
                    (F.col("pair_buyers") / expected).alias("lift")))
