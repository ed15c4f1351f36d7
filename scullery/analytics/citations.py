"""Analyses of restaurant violation citations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.analytics.star import (
    IS_DATED,
    select_non_null_attributes,
    roll_up,
    join_restaurant_attributes,
)
from scullery.functions.numbers import percentage
from scullery.operators.groups import top_per_key
from scullery.operators.itemsets import frequent_itemsets
from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate
from scullery.schema import GRAIN
from scullery.sources.storage import materialize


def build_violation_code_catalog(violations: DataFrame) -> DataFrame:
    """Summarize each violation code with its latest description, description count and citations by criticality."""
    description_stats = aggregate(
        violations,
        ["violation_code", "violation_description"],
        citations=F.count("*"),
        critical=F.expr("count_if(is_critical)"),
        non_critical=F.expr("count_if(NOT is_critical)"),
        first_cited=F.min("inspection_date"),
        last_use=F.expr("max(struct(inspection_date, violation_id))"),
    )
    return aggregate(
        description_stats,
        ["violation_code"],
        citations=F.sum("citations"),
        critical_citations=F.sum("critical"),
        non_critical_citations=F.sum("non_critical"),
        wordings=F.count("violation_description"),
        first_cited=F.min("first_cited"),
        last_cited=F.max("last_use.inspection_date"),
        current_description=F.expr(
            "max_by(violation_description, last_use) FILTER (WHERE violation_description IS NOT NULL)"
        ),
    )


def compute_repeat_violation_rates(
    violations: DataFrame, within_days: int = 365
) -> DataFrame:
    """Compute how often each critical code recurs at the same restaurant within ``within_days``.

    Citations are deduplicated by date, so each (code, restaurant) window partition has at most one row per day.
    """
    keys = ["violation_code", "camis"]
    citation_dates = (
        violations.filter(f"is_critical AND {IS_DATED}")
        .select(*keys, "inspection_date")
        .distinct()
    )
    previous_date = F.lag("inspection_date").over(
        Window.partitionBy(*keys).orderBy("inspection_date")
    )
    flagged = citation_dates.withColumn(
        "is_repeat", F.datediff("inspection_date", previous_date) <= within_days
    )
    repeat_counts = aggregate(
        flagged, keys, occurrences=F.count("*"), repeats=F.count_if("is_repeat")
    )
    return aggregate(
        repeat_counts,
        ["violation_code"],
        occurrences=F.sum("occurrences"),
        repeats=F.sum("repeats"),
        repeat_restaurants=F.expr("count_if(repeats > 0)"),
    ).withColumn("pct_repeat", percentage("repeats", "occurrences"))


def get_top_violations_by_cuisine(
    violations: DataFrame, restaurants: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each cuisine's most cited critical codes. ``lift`` is the ratio of cuisine share to citywide share."""
    counts = roll_up(
        violations.filter("is_critical"),
        select_non_null_attributes(restaurants, "cuisine_description"),
        by=["violation_code"],
        times_cited=F.count("*"),
    )
    counts = materialize(counts, "citations")
    cuisine_totals = aggregate(
        counts, ["cuisine_description"], cuisine_total=F.sum("times_cited")
    )
    city_share = F.sum("times_cited") / counts.agg(F.sum("times_cited")).scalar()
    code_shares = aggregate(counts, ["violation_code"], city_share=city_share)
    order_by = [F.desc("times_cited"), "violation_code"]
    return (
        top_per_key(counts, ["cuisine_description"], order_by, limit, "code_rank")
        .join(cuisine_totals, "cuisine_description")
        .join(code_shares, "violation_code")
        .selectExpr(
            "cuisine_description",
            "code_rank",
            "violation_code",
            "times_cited",
            "times_cited / cuisine_total / city_share AS lift",
        )
    )


def find_frequent_violation_sets(
    violations: DataFrame,
    max_codes: int = 4,
    min_baskets: int = 5,
    min_support: float = 0.005,
) -> DataFrame:
    """Find frequent itemsets of two or more codes cited in the same inspection, with one code per column."""
    itemsets = frequent_itemsets(
        violations, GRAIN, "violation_code", max_codes, min_baskets, min_support
    )
    code_exprs = (f"get(items, {i}) AS code_{i + 1}" for i in range(max_codes))
    return itemsets.filter("size(items) > 1").selectExpr(
        *code_exprs, "baskets", "support", "lift"
    )


def build_inspection_mart(
    inspections: DataFrame, violations: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build one denormalized row per inspection, with restaurant attributes and a citation summary.

    Citations are pre-aggregated before the shuffle; each code array is bounded by the size of the code catalog.
    """
    # Wrap the grain columns in a struct to make the join key null-safe.
    grain_key = F.struct(*GRAIN).alias("grain")
    citation_stats = aggregate(
        violations,
        [grain_key],
        citations=F.count("*"),
        critical=F.count_if("is_critical"),
        codes=F.sort_array(F.collect_set("violation_code")),
    )
    attribute_cols = ["dba", "boro", "cuisine_description"]
    keyed = inspections.select("*", grain_key)
    enriched = join_restaurant_attributes(
        keyed, restaurants.select("camis", *attribute_cols), "left"
    )
    return salted_join(
        enriched, citation_stats, ["grain"], ["inspection_id"], "left", census=keyed
    ).selectExpr(
        "inspection_id",
        "camis",
        "inspection_date",
        "score",
        "grade",
        *attribute_cols,
        "coalesce(citations, 0) AS citations",
        "coalesce(critical, 0) AS critical_citations",
        "coalesce(codes, array()) AS violation_codes",
    )
