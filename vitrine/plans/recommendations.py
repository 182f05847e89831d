"""Products to recommend, learned from what all shoppers bought."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recommend(purchases: DataFrame, shopper: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` best products for each shopper that they haven't bought yet: the columns
    ``shopper``, ``posicao`` from 1 and ``produto``.

    ``purchases`` has a row for each purchase. Two products are alike as far as the same
    shoppers buy both (the cosine of their buyers); a product counts by its likeness to all
    that the shopper bought. Products like none of these follow, most buyers first. Shoppers
    meet products only through the table of likenesses, which has the size of the catalogue squared.
    """
    bought = purchases.select(*shopper, "produto").distinct()
    buyers = bought.groupBy("produto").agg(F.count(F.lit(1)).alias("_buyers"))
    other = bought.withColumnRenamed("produto", "_other")
    together = bought.join(other, list(shopper)).groupBy("produto", "_other").agg(F.count(F.lit(1)).alias("_both"))
    counts = buyers.select(F.col("produto").alias("_other"), F.col("_buyers").alias("_others"))
    alike = together.join(buyers, "produto").join(counts, "_other")
    alike = alike.select("produto", "_other", (F.col("_both") / F.sqrt(F.col("_buyers") * F.col("_others"))).alias("_alike"))

    # Every product for every basket: baskets that hold the same are scored once.
    baskets = bought.groupBy(*shopper).agg(F.sort_array(F.collect_set("produto")).alias("_basket"))
    kinds = baskets.select("_basket").distinct()
    scores = kinds.select("_basket", F.explode("_basket").alias("_other")).join(alike, "_other")
    scores = scores.groupBy("_basket", "produto").agg(F.sum("_alike").alias("_score"))
    popular = buyers.agg(F.sort_array(F.collect_list(F.struct((-F.col("_buyers")).alias("n"), "produto"))).alias("_all"))
    rest = kinds.join(F.broadcast(popular), F.lit(True)).select("_basket", F.slice(F.filter("_all", lambda p: ~F.array_contains("_basket", p["produto"])), 1, k).alias("_top"))
    rest = rest.select("_basket", F.explode("_top.produto").alias("produto"), F.lit(0.0).alias("_score"))
    scored = scores.where(~F.array_contains("_basket", F.col("produto"))).unionByName(rest).groupBy("_basket", "produto").agg(F.max("_score").alias("_score"))
    order = Window.partitionBy("_basket").orderBy(F.desc("_score"), F.desc("_buyers"), "produto")
    best = scored.join(buyers, "produto").withColumn("posicao", F.row_number().over(order)).where(F.col("posicao") <= k)
    return baskets.join(best, "_basket").select(*shopper, "posicao", "produto")
