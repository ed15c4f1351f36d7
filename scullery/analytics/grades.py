"""Per-restaurant inspection history: grade transitions, failed recoveries and closures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.analytics.star import (
    HAS_LETTER_GRADE,
    IS_DATED,
    filter_graded,
    build_inspection_timeline,
    latest_value,
    with_follow_up,
)
from scullery.functions.numbers import mean, percentage
from scullery.functions.text import contains_ignore_case
from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate
from scullery.sources.storage import materialize

REOPENING_PHRASE = "re-opened"


def compute_grade_transitions(inspections: DataFrame) -> DataFrame:
    """Compute the frequency of each grade transition and the mean and median days between inspections.

    The exact median keeps one counter per distinct gap, so its memory use is bounded by the date range.
    """
    transitions = with_follow_up(inspections).filter("next_grade IS NOT NULL")
    gap_days = F.datediff("next_date", "inspection_date")
    stats = aggregate(
        transitions,
        [F.expr("grade AS from_grade"), F.expr("next_grade AS to_grade")],
        transitions=F.count("*"),
        avg_days=F.avg(gap_days),
        median_days=F.median(gap_days),
    )
    share = percentage(
        "transitions", F.sum("transitions").over(Window.partitionBy("from_grade"))
    )
    return stats.select(
        "from_grade",
        "to_grade",
        "transitions",
        share.alias("pct_of_from"),
        "avg_days",
        "median_days",
    )


def find_unrecovered_restaurants(
    inspections: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Find restaurants where a C was followed by a B or C, with their longest streak of non-A grades."""
    timeline = build_inspection_timeline(filter_graded(inspections))
    failures = aggregate(
        timeline.with_next(["grade"]).filter("grade = 'C' AND next.grade != 'A'"),
        ["camis"],
        failed_recoveries=F.count("*"),
        last_failed_date=F.max("inspection_date"),
    )
    streaks = aggregate(
        timeline.with_run_number(F.expr("grade = 'A'")),
        ["camis", "run"],
        length=F.expr("count_if(grade != 'A')"),
        last_grade=latest_value("grade", HAS_LETTER_GRADE),
    )
    grade_stats = aggregate(
        streaks,
        ["camis"],
        current_grade=F.max_by("last_grade", "run"),
        longest_non_a_run=F.max("length"),
    )
    return (
        failures.join(grade_stats, "camis")
        .join(restaurants.select("camis", "dba", "boro"), "camis", "left")
        .select("camis", "dba", "boro", *failures.columns[1:], *grade_stats.columns[1:])
    )


def closure_episodes(inspections: DataFrame) -> DataFrame:
    """Group each restaurant's consecutive closures into episodes, with the reopening date if there is one."""
    events = (
        inspections.filter(IS_DATED)
        .filter(F.col("is_closed") | contains_ignore_case("action", REOPENING_PHRASE))
        .selectExpr(
            "inspection_id",
            "camis",
            "inspection_date",
            "is_closed IS NOT TRUE AS reopens",
        )
    )
    episodes = aggregate(
        build_inspection_timeline(events).with_run_number(F.col("reopens")),
        ["camis", "run"],
        start=F.expr("min(struct(inspection_date, inspection_id))"),
        closures=F.expr("count_if(NOT reopens)"),
        reopened_on=F.expr("max(inspection_date) FILTER (WHERE reopens)"),
    )
    return episodes.filter("closures > 0").selectExpr(
        "start.inspection_id",
        "camis",
        "start.inspection_date AS closed_on",
        "closures",
        "reopened_on",
        "datediff(reopened_on, start.inspection_date) AS days_closed",
    )


def build_scorecard(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Summarize each restaurant's inspections and rank it by mean score within its cuisine, worst first.

    Cuisine sizes can be heavily skewed, so ranks are derived from a small table of counts per
    cuisine and rounded score instead of sorting all of a cuisine's restaurants.
    """
    inspection_stats = aggregate(
        inspections.filter(IS_DATED),
        ["camis"],
        inspections=F.count("*"),
        closures=F.count_if("is_closed"),
        last_inspection_date=F.max("inspection_date"),
        current_grade=latest_value("grade", HAS_LETTER_GRADE),
        avg_score=mean(F.sum("score"), F.count("score"), places=1),
    )
    scorecards = restaurants.select("camis", "cuisine_description").join(
        inspection_stats, "camis", "left"
    )
    scorecards = materialize(
        scorecards.fillna(0, ["inspections", "closures"]), "scorecards"
    )
    rank_keys = ["cuisine_description", "avg_score"]
    rank_window = Window.partitionBy("cuisine_description").orderBy(F.desc("avg_score"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        scorecards.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("cuisine_rank"))
    )
    return salted_join(scorecards, ranks, rank_keys, ["camis"], "left").select(
        *scorecards.columns, "cuisine_rank"
    )
