"""Derive change history from full snapshots: inspection restatements and restaurant versions.

Window partitions hold one row per snapshot, so they grow with the snapshot count, not the data volume.
``snapshot_dates`` lists all snapshots, oldest first, including those with no valid records.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.operators.structure import aggregate
from scullery.schema import GRAIN, RESTAURANT_VALUES

RESTATED_FIELDS = ("score", "grade", "action")


def restatements(inspections: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return the inspections ``added``, ``removed`` or ``changed`` in each snapshot relative to the previous one.

    ``lag`` supplies an inspection's previous values, and ``lead`` detects its removal from the next snapshot.
    """
    window = Window.partitionBy(*GRAIN).orderBy("load_date")
    values = F.struct(*RESTATED_FIELDS)
    in_previous_snapshot = F.lag("load_date").over(window) == F.col("previous_snapshot")
    is_retained = F.lead("load_date").over(window).eqNullSafe(F.col("next_snapshot"))
    compared = _with_adjacent_snapshots(inspections, snapshot_dates).withColumns(
        {
            "seen_on": F.when(F.isnotnull("previous_snapshot"), F.col("load_date")),
            "gone_on": F.when(~is_retained, F.col("next_snapshot")),
            "previous": F.when(in_previous_snapshot, F.lag(values).over(window)),
            "current": values,
        }
    )
    transitions = compared.selectExpr(
        *GRAIN,
        "stack(2, seen_on, previous, current, gone_on, current, NULL) AS (load_date, old, new)",
    )
    return transitions.filter(
        "load_date IS NOT NULL AND old IS DISTINCT FROM new"
    ).selectExpr(
        "load_date",
        *GRAIN,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in RESTATED_FIELDS
            for side in ("old", "new")
        ),
    )


def restaurant_versions(
    restaurants: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of consecutive snapshots with the same restaurant attributes.

    ``valid_to`` is the first snapshot after the run, or null for a current version.
    """
    window = Window.partitionBy("camis").orderBy("load_date")
    previous_record = F.lag(F.struct("load_date", *RESTAURANT_VALUES)).over(window)
    is_same_version = previous_record.eqNullSafe(
        F.struct("previous_snapshot", *RESTAURANT_VALUES)
    )
    numbered = (
        _with_adjacent_snapshots(restaurants, snapshot_dates)
        .withColumn("is_new", ~is_same_version)
        .withColumn("version_no", F.count_if("is_new").over(window).cast("int"))
    )
    versions = aggregate(
        numbered,
        ["camis", "version_no", *RESTAURANT_VALUES],
        valid_from=F.min("load_date"),
        valid_to=F.max_by("next_snapshot", "load_date"),
    )
    return versions.select(
        "camis", "valid_from", "valid_to", "version_no", *RESTAURANT_VALUES
    )


def _with_adjacent_snapshots(
    df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Add the ``previous_snapshot`` and ``next_snapshot`` dates, or null where there is no such snapshot."""
    date_array = F.lit([day.isoformat() for day in snapshot_dates]).cast("array<date>")
    index = F.array_position(date_array, F.col("load_date")).cast("int") - 1
    adjacent_dates = {
        "previous_snapshot": F.get(date_array, index - 1),
        "next_snapshot": F.get(date_array, index + 1),
    }
    return df.withColumns(adjacent_dates)
