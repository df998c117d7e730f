"""Market basket analysis: products that are frequently bought together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tillroll.runtime import materialize


def frequent_sets(
    fact: DataFrame, min_support: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    Products on too few lines are pruned before baskets are built, as they cannot be in any frequent itemset. The number
    of remaining products is at most the mean number of lines per invoice divided by ``min_support``, which bounds the
    basket size of even the largest invoice. FP-Growth then mines the itemsets without enumerating pairs.
    """
    spark = fact.sparkSession
    items = fact.filter("NOT is_cancellation").select("invoice_no", "stock_code")
    total_baskets = items.select("invoice_no").distinct().count()
    threshold = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets), 1
    )

    frequent_products = materialize(
        items.groupBy("stock_code").count().filter(col("count") >= threshold), "popular"
    )
    frequent_items = items.join(frequent_products, "stock_code", "left_semi")
    invoice_items = frequent_items.groupBy("invoice_no").agg(
        collect_set("stock_code").alias("items")
    )
    baskets = materialize(
        invoice_items.filter("size(items) > 1").select("items"), "baskets"
    )

    n_baskets = baskets.count()
    if n_baskets < threshold:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FP-Growth rounds its fractional support up to a count; subtracting half a basket keeps that count exact.
        support = (threshold - 0.5) / n_baskets
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        itemsets = (
            FPGrowth(minSupport=support, numPartitions=n_partitions)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS stock_codes",
        "size(items) AS set_size",
        "freq AS baskets",
        f"try_divide(freq, {total_baskets}) AS support",
    )
