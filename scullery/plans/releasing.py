"""Release quarantined records that are now valid into the warehouse's fact tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.analytics.rejects import (
    get_payload_field,
    get_payload_boolean,
    get_payload_number,
    recover_ids,
    with_payload,
)
from scullery.functions.parsing import parse_time
from scullery.operators.groups import first_per_key
from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate, stack
from scullery.plans.merging import ChangeCounts, Merge, insert, publish_merges
from scullery.schema import (
    DIM_RESTAURANT,
    FCT_INSPECTION,
    FCT_VIOLATION,
    GRAIN,
    INSPECTION_VALUES,
    QUARANTINE,
)
from scullery.sources.storage import materialize, temporary_tables
from scullery.sources.store import TableStore, Version

_TEXT_COLUMNS = (
    "inspection_program",
    "inspection_type",
    "action",
    "grade",
    "violation_code",
    "violation_description",
    "critical_flag",
)
_FLAG_COLUMNS = ("is_closed", "is_uninspected", "is_critical")


def release_quarantine(warehouse: TableStore, today: date) -> DataFrame:
    """Release records whose id was recovered or that are no longer future-dated, and return every record's outcome.

    Each released record inserts its violation, if any, and the first record of each new inspection key
    inserts the inspection. Existing facts are never modified. The facts and the quarantine are published
    atomically once the released and remaining row counts reconcile. Rerunning is a no-op.
    """
    version = warehouse.current()
    now = datetime.now(UTC)
    quarantine_df = version.read(QUARANTINE.name)
    released_df = materialize(
        _select_releasable(quarantine_df, version.read(DIM_RESTAURANT.name), today),
        "released",
    )
    released_count, months = released_df.agg(
        F.count("*"), F.collect_set(F.expr(FCT_INSPECTION.partition_by))
    ).first()
    grain_summary_df = materialize(
        _summarize_released_grains(released_df, version, months), "grains"
    )

    with temporary_tables():
        source_df = released_df.withColumnRenamed("quarantine_id", "src_ord")
        deduplicated_df = first_per_key(
            source_df, GRAIN, ["src_ord"], INSPECTION_VALUES
        )
        new_inspections_df = deduplicated_df.join(
            grain_summary_df.selectExpr("opened_by AS src_ord").dropna(), "src_ord"
        )
        remaining_df = quarantine_df.join(released_df, "quarantine_id", "left_anti")
        remaining_df = remaining_df.withColumn("change_type", F.lit("unchanged"))
        publish_merges(
            warehouse,
            insert(
                version,
                FCT_INSPECTION,
                materialize(new_inspections_df, "inspections"),
                now,
            ),
            insert(
                version,
                FCT_VIOLATION,
                source_df.filter("violation_code IS NOT NULL"),
                now,
            ),
            Merge(
                QUARANTINE,
                remaining_df,
                ChangeCounts(deleted=released_count),
                touched=["all"] if released_count else (),
            ),
            tag=version.tag,
        )

    enriched_df = salted_join(
        released_df.withColumn("grain", F.struct(*GRAIN)),
        grain_summary_df,
        ["grain"],
        ["quarantine_id"],
    )
    outcomes_df = quarantine_df.select("quarantine_id").join(
        enriched_df, "quarantine_id", "left"
    )
    return outcomes_df.selectExpr(
        "quarantine_id",
        "grain IS NOT NULL AS released",
        *GRAIN,
        "violation_code",
        "opened_by <=> quarantine_id AS new_inspection",
        "citations_after",
    )


def _select_releasable(
    quarantine_df: DataFrame, restaurants_df: DataFrame, today: date
) -> DataFrame:
    """Return parsed records with a known restaurant, a non-future date and a payload within column limits."""
    parsed_df = with_payload(
        quarantine_df.join(
            recover_ids(quarantine_df, restaurants_df), "quarantine_id", "left"
        ),
        *_TEXT_COLUMNS,
    )
    candidates_df = parsed_df.filter(
        F.try_variant_get("payload", "$", "map<string, variant>").isNotNull()
    ).select(
        "quarantine_id",
        F.coalesce("camis", "suggested_camis").alias("camis"),
        parse_time("inspection_date").alias("inspection_date"),
        *_TEXT_COLUMNS,
        *(get_payload_boolean(name).alias(name) for name in _FLAG_COLUMNS),
        get_payload_number("score").alias("score"),
        parse_time(get_payload_field("grade_date", "string")).alias("grade_date"),
    )
    exceeds_limits = (
        FCT_VIOLATION["violation_code"].faults()["max_length"]
        | FCT_INSPECTION["score"].faults()["precision"]
    )
    eligible_df = candidates_df.filter(
        F.expr(f"inspection_date <= TIMESTAMP_NTZ '{today}'")
        & ~exceeds_limits.eqNullSafe(True)
    )
    eligible_df = materialize(
        eligible_df.withColumn("inspection_date", F.to_date("inspection_date")), "due"
    )
    return salted_join(
        eligible_df,
        restaurants_df.select("camis").distinct(),
        ["camis"],
        ["quarantine_id"],
    )


def _summarize_released_grains(
    released_df: DataFrame, version: Version, months: list[str]
) -> DataFrame:
    """Count post-release violations per released ``grain``. For new ones, ``opened_by`` is the first quarantine id."""
    combined_df = stack(
        [
            released_df.selectExpr(
                *GRAIN, "quarantine_id", "violation_code IS NOT NULL AS cites"
            ),
            version.read(FCT_INSPECTION.name, months.__contains__).selectExpr(
                *GRAIN, "true AS is_stored"
            ),
            version.read(FCT_VIOLATION.name, months.__contains__).selectExpr(
                *GRAIN, "true AS cites"
            ),
        ]
    )
    totals_df = aggregate(
        combined_df,
        GRAIN,
        first=F.min("quarantine_id"),
        stored=F.count("is_stored"),
        citations_after=F.count_if("cites"),
    )
    opened_by = F.expr("if(stored = 0, first, NULL) AS opened_by")
    return totals_df.filter("first IS NOT NULL").select(
        F.struct(*GRAIN).alias("grain"), opened_by, "citations_after"
    )
