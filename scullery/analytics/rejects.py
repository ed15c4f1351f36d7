"""Summarize quarantined records and identify those that can be recovered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.analytics.star import select_non_null_attributes
from scullery.functions.records import parse_json
from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate
from scullery.schema import ADDRESS_FIELDS


def summarize_rejects(quarantine: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Summarize rejected records and their impact on the warehouse by reason, borough and program.

    Records with a missing or malformed payload are still counted, with null payload fields.
    """
    group_keys = ["reject_reason", "boro", "inspection_program"]
    records = with_payload(quarantine, "boro", "inspection_program")
    score = get_payload_number("score")
    permit_stats = aggregate(
        records,
        [*group_keys, "camis"],
        size=F.count("*"),
        critical=F.count_if(get_payload_boolean("is_critical")),
        scored=F.count(score),
        points=F.sum(score),
    )
    return aggregate(
        permit_stats.join(
            restaurants.selectExpr("camis", "true AS known"), "camis", "left"
        ),
        group_keys,
        row_count=F.sum("size"),
        critical_rows=F.sum("critical"),
        known_restaurant_rows=F.expr("sum(if(known, size, 0))"),
        avg_score=F.try_divide(F.sum("points"), F.sum("scored")),
    )


def recover_ids(quarantine: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Match records with invalid ids to restaurants by name and address, suggesting an id if the match is unique."""
    join_keys = ["dba", *ADDRESS_FIELDS]
    records = with_payload(
        quarantine.filter("reject_reason = 'invalid_camis'"), *ADDRESS_FIELDS
    )
    lookup = aggregate(
        select_non_null_attributes(restaurants, *join_keys),
        join_keys,
        matches=F.count("*"),
        least=F.min("camis"),
    )
    joined = salted_join(
        records.select("quarantine_id", *join_keys),
        lookup,
        join_keys,
        ["quarantine_id"],
        "left",
    )
    return joined.selectExpr(
        "quarantine_id",
        "coalesce(matches, 0) AS candidates",
        "if(matches = 1, least, NULL) AS suggested_camis",
    )


def with_payload(quarantine: DataFrame, *string_fields: str) -> DataFrame:
    """Add the parsed ``payload`` (null if malformed) and extract ``string_fields`` as string columns."""
    parsed = quarantine.withColumn("payload", parse_json("raw_record"))
    return parsed.withColumns(
        {name: get_payload_field(name, "string") for name in string_fields}
    )


def get_payload_field(name: str, data_type: str) -> Column:
    """Extract a field of the parsed payload as ``data_type``; null if it is missing or cannot be cast."""
    return F.try_variant_get("payload", f"$.{name}", data_type)


def get_payload_number(name: str) -> Column:
    """Extract a JSON number from the payload. Casting via JSON text makes strings such as "12" return null."""
    return F.to_json(get_payload_field(name, "variant")).try_cast("double")


def get_payload_boolean(name: str) -> Column:
    """Extract a JSON boolean from the payload; null for any other type."""
    json_text = F.to_json(get_payload_field(name, "variant"))
    return F.when(json_text.isin("true", "false"), json_text == "true")
