"""Parse stored API responses into records.

Bodies are parsed in the JVM into maps of variants, which preserve what a fixed schema would lose:
unknown keys, and the distinction between strings, other scalars, nested values and JSON null.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from scullery.functions.records import is_nested
from scullery.functions.text import trim
from scullery.operators.structure import aggregate, normalize_name
from scullery.schema import LOCATION_TYPE, TEXT_FIELDS
from scullery.sources.storage import materialize

MAX_BROADCAST_FETCHES = 1_000_000

_IS_NESTED = "left(value, 1) IN ('{', '[')"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class IncompletePullError(RuntimeError):
    """Raised when a page before the end of the feed has no valid response."""

    def __init__(self, page_offset: int, detail: str = "no good response"):
        super().__init__(f"page at offset {page_offset}: {detail}")
        self.page_offset = page_offset


def parse_responses(df: DataFrame) -> DataFrame:
    """Add a ``records`` column, null unless the status is 200 and the body is a valid JSON array of objects."""
    # Spark's parser ignores anything after the first value, so wrap the body in an array to detect trailing content.
    wrapped_body = F.concat(
        F.lit("["), F.expr("if(http_status = 200, body, NULL)"), F.lit(",[]]")
    )
    parsed_body = F.from_json(
        wrapped_body, "array<array<map<string, variant>>>", _STRICT_JSON
    )
    is_valid = "size(_frame) = 2 AND forall(_frame[0], record -> record IS NOT NULL)"
    return (
        df.withColumn("_frame", parsed_body)
        .withColumn("records", F.expr(f"if({is_valid}, _frame[0], NULL)"))
        .drop("_frame")
    )


def explode_records(pages_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with ``src_ord`` (feed position), ``fetch_id`` and ``record``."""
    # Use posexplode_outer so Spark does not reparse every body just to check for an empty array.
    exploded_df = pages_df.select(
        "page_offset", "fetch_id", F.posexplode_outer("records").alias("pos", "record")
    )
    return exploded_df.filter("pos IS NOT NULL").selectExpr(
        "page_offset + pos AS src_ord", "fetch_id", "record"
    )


def pull_records(df: DataFrame) -> DataFrame:
    """Return the records of each offset's latest valid response, up to and including the first partial page.

    Raises ``IncompletePullError`` if an offset in that range has no valid response. Deduplication runs
    on one small metadata row per response. Superseded responses are then removed with an anti join
    on their IDs, so the bodies are not shuffled unless there are too many IDs to broadcast.
    """
    latest_id = F.max(F.expr("if(is_short IS NULL, NULL, fetch_id)")).over(
        Window.partitionBy("page_offset")
    )
    is_short = "array_size(records) < page_limit AS is_short"
    fetches_df = (
        parse_responses(df)
        .selectExpr("page_offset", "fetch_id", is_short)
        .withColumn("counting", latest_id)
    )
    fetches_df = materialize(fetches_df, "fetches")
    is_superseded = "is_short IS NOT NULL AND fetch_id < counting"
    last_offset, failed_offset, superseded_count = fetches_df.selectExpr(
        "min(page_offset) FILTER (WHERE is_short AND fetch_id = counting)",
        "min(page_offset) FILTER (WHERE counting IS NULL)",
        f"count_if({is_superseded})",
    ).first()
    if failed_offset is not None and (
        last_offset is None or failed_offset < last_offset
    ):
        raise IncompletePullError(failed_offset)
    if last_offset is not None:
        df = df.filter(f"page_offset <= {last_offset}")
    superseded_df = fetches_df.filter(is_superseded).select("fetch_id")
    superseded_df = (
        F.broadcast(superseded_df)
        if superseded_count <= MAX_BROADCAST_FETCHES
        else superseded_df
    )
    return explode_records(
        parse_responses(df.join(superseded_df, "fetch_id", "left_anti"))
    )


def flatten_records(df: DataFrame) -> DataFrame:
    """Flatten ``record`` into the feed's known fields, ``location_json`` and ``extra_fields``.

    ``location`` is cast to a point struct, and ``location_json`` holds the raw value, whatever its shape.
    ``extra_fields`` maps every other key, unmodified, to its JSON string. Snapshots therefore retain
    all source data and keep a stable schema despite upstream schema drift.
    """
    known_keys = ", ".join(f"'{name}'" for name in (*TEXT_FIELDS, "location"))
    unknown_fields = f"map_filter(record, (name, value) -> name NOT IN ({known_keys}))"
    return df.selectExpr(
        *(name for name in df.columns if name != "record"),
        *(f"CAST(record['{name}'] AS string) AS {name}" for name in TEXT_FIELDS),
        f"try_cast(record['location'] AS {LOCATION_TYPE}) AS location",
        "nullif(to_json(record['location']), 'null') AS location_json",
        f"transform_values({unknown_fields}, (name, value) -> to_json(value)) AS extra_fields",
    )


def merge_known_keys(df: DataFrame) -> DataFrame:
    """Merge ``extra_fields`` entries into the known fields that their trimmed, lowercased keys match.

    If several keys match, the first non-null value is used: the exact name first, then in code point order.
    """
    if "extra_fields" not in df.columns:
        return df
    keys_df = df.select(F.explode(F.map_keys("extra_fields")).alias("key"))
    aliases = sorted(
        row.key
        for row in keys_df.filter(F.lower(trim("key")).isin(*TEXT_FIELDS))
        .distinct()
        .collect()
    )
    merged_columns = {}
    for key in aliases:
        name = normalize_name(key)
        value = F.parse_json(F.try_element_at("extra_fields", F.lit(key))).cast(
            "string"
        )
        merged_columns[name] = F.coalesce(merged_columns.get(name, name), value)
    remaining_fields = F.map_filter("extra_fields", lambda key, _: ~key.isin(aliases))
    return df.withColumns(merged_columns | {"extra_fields": remaining_fields})


def serialize_extra_fields(df: DataFrame) -> DataFrame:
    """Serialize ``extra_fields`` to one canonical JSON string, so equal records match regardless of key count.

    Keys are sorted and nulls are dropped, as is every key that has a nested value anywhere in the same
    snapshot. Streaming input cannot be checked across the snapshot, so only the nested values are dropped.
    """
    if "extra_fields" not in df.columns:
        return df
    predicate = f"value != 'null' AND NOT {_IS_NESTED}"
    if not df.isStreaming:
        entries_df = df.select("load_date", F.explode("extra_fields"))
        if (
            nested_hashes := entries_df.filter(_IS_NESTED)
            .selectExpr("xxhash64(load_date, key)")
            .distinct()
            .collect()
        ):
            predicate += f" AND xxhash64(load_date, key) NOT IN ({', '.join(f'{h}L' for (h,) in nested_hashes)})"
    scalars = f"map_from_entries(sort_array(map_entries(map_filter(extra_fields, (key, value) -> {predicate}))))"
    json_expr = (
        f"to_json(transform_values({scalars}, (key, value) -> parse_json(value)))"
    )
    return df.withColumn("extra_fields", F.expr(f"coalesce({json_expr}, '{{}}')"))


def expand_extra_fields(df: DataFrame, *, rename: bool = True) -> DataFrame:
    """Expand ``extra_fields`` into one column per key, null where missing, and restore the raw ``location`` value.

    Keys with any nested value become variants, and the rest strings. Types are inferred per snapshot:
    a key that is nested in only some snapshots becomes a string, and is null in those. If a trimmed, lowercased
    name collides with another column, underscores are appended; if ``rename`` is false, ``ValueError`` is raised.
    """
    snapshot_col = F.col("load_date") if "load_date" in df.columns else F.lit(0)
    df = df.withColumn("location", F.parse_json("location_json")).drop("location_json")
    used_names = {normalize_name(name) for name in (*df.columns, "")}
    columns = []
    for key, always_nested, nested_snapshots, is_string in _collect_extra_keys(
        df, snapshot_col
    ):
        name = key
        while normalize_name(name) in used_names:
            if not rename:
                raise ValueError(
                    f"column names collide once trimmed and lowercased: {[normalize_name(name)]}"
                )
            name = f"{normalize_name(name)}_"
        used_names.add(normalize_name(name))
        json_text = F.nullif(
            F.try_element_at("extra_fields", F.lit(key)), F.lit("null")
        )
        # For mixed scalar types, keep the JSON encoding to distinguish "1" from 1.
        scalar = F.parse_json(json_text).cast("string") if is_string else json_text
        value = (
            F.parse_json(json_text)
            if always_nested
            else F.when(~snapshot_col.isin(nested_snapshots), scalar)
        )
        columns.append(value.alias(name))
    return df.select("*", *columns).drop("extra_fields")


def _collect_extra_keys(df: DataFrame, snapshot_col: Column) -> list[Row]:
    snapshot_stats_df = aggregate(
        df.select(snapshot_col.alias("snapshot"), F.explode("extra_fields")),
        ["key", "snapshot"],
        nested=F.expr(f"bool_or({_IS_NESTED})"),
        textual=F.expr("""bool_and(left(value, 1) = '"' OR value = 'null')"""),
    )
    key_stats_df = aggregate(
        snapshot_stats_df,
        ["key"],
        always_nested=F.bool_and("nested"),
        nested_in=F.expr("collect_set(snapshot) FILTER (WHERE nested)"),
        textual=F.expr("bool_and(textual OR nested)"),
    )
    return key_stats_df.orderBy("key").collect()


def field_catalog(df: DataFrame) -> DataFrame:
    """Return one row per distinct record key, with its column name and counts of non-null and nested values."""
    value = F.col("record")[F.col("field_name")]
    fields_df = df.select(
        "record", F.explode(F.array_distinct(F.map_keys("record"))).alias("field_name")
    )
    return aggregate(
        fields_df,
        ["field_name"],
        column_name=F.lower(trim("field_name")),
        filled_records=F.count_if(~F.is_variant_null(value)),
        nested_records=F.count_if(is_nested(value)),
    ).withColumns(
        {
            "dropped": F.expr("nested_records > 0"),
            "collides": F.count("*").over(Window.partitionBy("column_name")) > 1,
        }
    )
