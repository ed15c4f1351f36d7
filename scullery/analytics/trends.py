"""Inspections by borough, month and cuisine: trends, coverage, backlog and score distributions."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scullery.analytics.star import (
    IS_DATED,
    IS_SCORED,
    with_inspection_month,
    grade_count_aggregates,
    select_non_null_attributes,
    roll_up,
    join_restaurant_attributes,
)
from scullery.functions.numbers import percentage
from scullery.functions.sketches import distinct_sketch
from scullery.operators.structure import aggregate, stack

# Inclusive upper score bounds for an A grade and for a near miss. Higher scores are worse.
MAX_A_GRADE_SCORE = 13
NEAR_MISS_SCORE = 16


def compute_monthly_trend(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute monthly inspections, closures and A-grade rate per borough, plus the trailing 12-month rate."""
    monthly_stats = roll_up(
        with_inspection_month(inspections),
        select_non_null_attributes(restaurants, "boro"),
        by=["inspection_month"],
        inspections=F.count("*"),
        closures=F.count_if("is_closed"),
        **grade_count_aggregates(),
    )
    window = _trailing_year_window()
    return monthly_stats.select(
        "boro",
        "inspection_month",
        "inspections",
        "closures",
        percentage("grade_a", "graded_inspections").alias("pct_a"),
        percentage(
            F.sum("grade_a").over(window), F.sum("graded_inspections").over(window)
        ).alias("pct_a_12m"),
    )


def estimate_restaurant_coverage(
    inspections: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Estimate the number of distinct restaurants inspected per borough over a trailing 12-month window.

    Monthly HyperLogLog sketches are merged over the window, which avoids replicating each row twelve times.
    """
    inspection_counts = (
        with_inspection_month(inspections).groupBy("camis", "inspection_month").count()
    )
    monthly_stats = aggregate(
        inspection_counts.join(
            select_non_null_attributes(restaurants, "boro"), "camis"
        ),
        ["boro", "inspection_month"],
        inspections=F.sum("count"),
        visited=distinct_sketch("camis"),
    )
    window = _trailing_year_window()
    return monthly_stats.select(
        "boro",
        "inspection_month",
        F.sum("inspections").over(window).alias("inspections_12m"),
        F.hll_sketch_estimate(F.hll_union_agg("visited").over(window)).alias(
            "approx_restaurants_12m"
        ),
    )


def _trailing_year_window() -> WindowSpec:
    month_index = F.expr("12 * year(inspection_month) + month(inspection_month)")
    return Window.partitionBy("boro").orderBy(month_index).rangeBetween(-11, 0)


def compute_backlog(
    inspections: DataFrame,
    restaurants: DataFrame,
    as_of_date: date,
    due_days: int = 365,
) -> DataFrame:
    """Count never-inspected and overdue restaurants at the zip code, borough and city levels."""
    last_inspections = aggregate(
        inspections, ["camis"], last_visit=F.max("inspection_date")
    )
    counts = {
        "restaurants": F.count("*"),
        "never_inspected": F.count_if(F.isnull("last_visit")),
        "overdue": F.count_if(F.datediff(F.lit(as_of_date), "last_visit") > due_days),
    }
    zip_counts = aggregate(
        restaurants.join(last_inspections, "camis", "left"),
        ["boro", "zipcode"],
        **counts,
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in counts}
    levels = {"zipcode": ["boro", "zipcode"], "boro": ["boro"], "city": []}
    areas = stack(
        aggregate(zip_counts, keys, area_level=F.lit(level), **totals)
        for level, keys in levels.items()
    )
    return areas.select("area_level", "boro", "zipcode", *counts)


def compute_cuisine_distribution(
    inspections: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute each cuisine's exact score percentiles and its percentages of A-range and near-miss scores.

    Results are derived from a histogram whose size is bounded by the score's data type, regardless of row count.
    """
    histogram = roll_up(
        inspections.filter(IS_SCORED),
        select_non_null_attributes(restaurants, "cuisine_description"),
        by=["score"],
        n=F.count("*"),
    )
    is_a_score = f"score <= {MAX_A_GRADE_SCORE}"
    is_near_miss = f"score > {MAX_A_GRADE_SCORE} AND score <= {NEAR_MISS_SCORE}"
    return aggregate(
        histogram,
        ["cuisine_description"],
        inspections=F.sum("n"),
        **{
            f"p{p}": F.expr(f"percentile(double(score), {p / 100}, n)")
            for p in (25, 50, 75, 90)
        },
        pct_within_a=percentage(F.expr(f"sum(if({is_a_score}, n, 0))"), F.sum("n")),
        pct_just_over=percentage(F.expr(f"sum(if({is_near_miss}, n, 0))"), F.sum("n")),
    )


def estimate_score_quantiles(
    inspections: DataFrame, restaurants: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 scores per borough and year, with a rank error of at most ``1 / accuracy``."""
    scored = join_restaurant_attributes(
        inspections.filter(f"{IS_DATED} AND {IS_SCORED}"),
        select_non_null_attributes(restaurants, "boro"),
        "inner",
    )
    yearly_stats = aggregate(
        scored,
        ["boro", F.year("inspection_date").alias("inspection_year")],
        inspections=F.count("*"),
        q=F.expr(
            f"percentile_approx(double(score), array(0.5, 0.9, 0.99), {accuracy})"
        ),
    )
    return yearly_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
