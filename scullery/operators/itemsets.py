"""Mine frequent itemsets of bounded size with the level-wise Apriori algorithm (Agrawal and Srikant, VLDB 1994).

MLlib's FP-growth has no itemset size limit, so a few hundred very large baskets would make it
enumerate all their subsets. Here, candidates are generated only from frequent itemsets, and only
by adding an item that forms another frequent itemset with the same prefix.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.operators.structure import aggregate, repartition_for_compute, stack
from scullery.sources.storage import materialize


def frequent_itemsets(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    max_size: int,
    min_baskets: int,
    min_support: float,
) -> DataFrame:
    """Return all frequent itemsets of up to ``max_size`` items: sorted ``items``, ``baskets``, ``support``, ``lift``.

    A basket is the set of distinct items for one key, compared null-safely, so its size is bounded by
    the item catalog regardless of its row count. Identical baskets are deduplicated and weighted by
    their frequency.
    """
    basket_items = aggregate(
        df, basket_keys, content=F.sort_array(F.collect_set(item_col))
    )
    baskets = materialize(
        aggregate(basket_items, ["content"], weight=F.count("*")), "baskets"
    )
    num_baskets = baskets.agg(F.sum("weight")).first()[0] or 1
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))

    levels = []
    candidates = repartition_for_compute(baskets, "content").selectExpr(
        "*", "slice(content, 1, 0) AS stem", "explode(content) AS last"
    )
    for _ in range(max_size):
        levels.append(materialize(_filter_frequent(candidates, min_count), "itemsets"))
        candidates = (
            candidates.join(levels[-1].filter("size(later) > 0"), ["stem", "last"])
            .withColumn("next", F.explode("content"))
            .filter("next > last AND array_contains(later, next)")
            .selectExpr("content", "weight", "items AS stem", "next AS last")
        )

    item_support = levels[0].selectExpr(
        "last AS member", f"baskets / {num_baskets} AS share"
    )
    members = stack(levels).select(
        "items", "baskets", F.explode("items").alias("member")
    )
    itemsets = aggregate(
        members.join(item_support, "member"),
        ["items", "baskets"],
        chance=F.product("share"),
    )
    return itemsets.selectExpr(
        "items",
        "baskets",
        f"baskets / {num_baskets} AS support",
        "support / chance AS lift",
    )


def _filter_frequent(candidates: DataFrame, min_count: int) -> DataFrame:
    """Return one level's frequent itemsets, each with the ``later`` items that extend the same prefix (``stem``)."""
    prefix_window = (
        Window.partitionBy("stem")
        .orderBy(F.desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        aggregate(candidates, ["stem", "last"], baskets=F.sum("weight"))
        .filter(f"baskets >= {min_count}")
        .withColumns(
            {
                "items": F.expr("stem || array(last)"),
                "later": F.collect_list("last").over(prefix_window),
            }
        )
    )
