"""Star schema helpers for joining fact tables to the restaurant dimension and ordering inspections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate
from scullery.operators.timeline import Timeline
from scullery.schema import LETTER_GRADES

HAS_LETTER_GRADE = f"grade IN {LETTER_GRADES}"
IS_DATED = "inspection_date IS NOT NULL"
IS_SCORED = "score IS NOT NULL"


def select_non_null_attributes(
    restaurants: DataFrame, *attribute_cols: str
) -> DataFrame:
    """Select the restaurant id and the given attributes, dropping rows where any attribute is null."""
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in attribute_cols)
    return restaurants.select("camis", *attribute_cols).filter(all_non_null)


def roll_up(
    facts: DataFrame,
    attributes: DataFrame,
    by: Sequence[str] = (),
    how: str = "inner",
    **measures: Column,
) -> DataFrame:
    """Aggregate additive measures by restaurant attributes and the fact columns in ``by``.

    ``attributes`` must contain a unique ``camis`` and the columns to group by. Facts are
    pre-aggregated per restaurant before the join, which avoids skew from hot keys and gives each
    group's ``restaurants`` count without a distinct aggregation.
    """
    group_keys = [*attributes.drop("camis").columns, *by]
    joined = aggregate(facts, ["camis", *by], **measures).join(attributes, "camis", how)
    return aggregate(
        joined,
        group_keys,
        restaurants=F.count("*"),
        **{name: F.sum(name) for name in measures},
    )


def join_restaurant_attributes(
    inspections: DataFrame, attributes: DataFrame, how: str
) -> DataFrame:
    """Join restaurant attributes to inspections, salting hot keys to spread them across tasks."""
    return salted_join(inspections, attributes, ["camis"], ["inspection_id"], how)


def filter_graded(inspections: DataFrame) -> DataFrame:
    """Return inspections with a non-null date and a grade of A, B or C."""
    graded = inspections.filter(f"{IS_DATED} AND {HAS_LETTER_GRADE}")
    return graded.select("inspection_id", "camis", "inspection_date", "grade")


def build_inspection_timeline(inspections: DataFrame) -> Timeline:
    """Build a per-restaurant timeline of dated inspections, ordered by date and then id."""
    return Timeline(
        inspections, key="camis", day="inspection_date", tiebreak="inspection_id"
    )


def with_follow_up(inspections: DataFrame) -> DataFrame:
    """Return graded inspections with the restaurant's ``next_grade`` and ``next_date``; null if there is none."""
    with_next = build_inspection_timeline(filter_graded(inspections)).with_next(
        ["grade", "inspection_date"]
    )
    return with_next.selectExpr(
        "* EXCEPT (next)",
        "next.grade AS next_grade",
        "next.inspection_date AS next_date",
    )


def with_inspection_month(inspections: DataFrame) -> DataFrame:
    """Drop undated inspections and add ``inspection_month``, the date truncated to the first of the month."""
    return inspections.filter(IS_DATED).withColumn(
        "inspection_month", F.trunc("inspection_date", "month")
    )


def grade_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count graded inspections per letter grade and in total."""
    counts = {
        f"grade_{grade.lower()}": F.expr(f"count_if(grade = '{grade}')")
        for grade in LETTER_GRADES
    }
    return counts | {"graded_inspections": F.expr(f"count_if({HAS_LETTER_GRADE})")}


def latest_value(column: str, condition: str) -> Column:
    """Return an aggregate expression for ``column`` at the latest dated inspection that meets ``condition``."""
    sort_key = "struct(inspection_date, inspection_id)"
    return F.expr(
        f"max_by({column}, {sort_key}) FILTER (WHERE {IS_DATED} AND {condition})"
    )
