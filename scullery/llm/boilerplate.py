"""Remove boilerplate lines that repeat across a site's pages. Uses built-in Spark functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.functions.records import quoted
from scullery.llm.frames import lookup_join, settle, get_unused_column_name

_PADDING_CHARS = " \t\r\x0b\x0c"


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    output: str = "trimmed",
) -> DataFrame:
    """Add a struct column ``output`` with the boilerplate-free ``text``, ``n_lines`` and ``n_dropped``.

    A line is boilerplate for a host if the fraction of the host's pages containing it exceeds
    ``max_ratio``. It must also appear on at least ``min_pages`` pages, or small sites would lose all
    their content. Lines are trimmed of whitespace and compared by 64-bit hash. For pages with a URL,
    pass ``F.try_parse_url("url", F.lit("HOST"))`` as the host.

    Blank lines are always kept, so empty text is unchanged. Null text stays null and has no lines,
    but counts as a page. A page containing only boilerplate becomes empty. Pages with a null host are
    grouped as one site, duplicate rows count as separate pages, and a line exactly at ``max_ratio``
    is kept. IDs are not used. The row count is preserved, including for empty input. An existing
    ``output`` column is replaced and all other columns pass through.

    Counts are partially aggregated before the shuffle. A host's boilerplate list is bounded by its
    mean lines per page divided by ``max_ratio``, regardless of page count. Lookups use binary search
    to keep very long texts cheap.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    site_col = get_unused_column_name(docs, "site")
    hashes_col = get_unused_column_name(docs, "boilerplate")
    pages = docs.withColumn(site_col, F.xxhash64(host))
    texts = pages.select(F.col(site_col).alias("site"), "text")
    boilerplate = settle(
        _collect_boilerplate_hashes(texts, max_ratio, min_pages), "boilerplate"
    )
    lookup_bytes = (
        boilerplate.agg(F.sum(64 + 8 * F.size("lines").cast("long"))).first()[0] or 0
    )
    joined = lookup_join(
        pages,
        boilerplate.toDF(site_col, hashes_col),
        site_col,
        lookup_bytes=lookup_bytes,
        spread_by=_get_salt_columns(docs),
        how="left",
    )

    lines = F.split("text", "\n")
    content_lines = F.filter(
        lines, lambda line: ~_sorted_array_contains(_hash_line(line), F.col(hashes_col))
    )
    n_lines = F.coalesce(F.array_size(lines), F.lit(0)).cast("long")

    def build_result(content: Column) -> Column:
        n_dropped = n_lines - F.coalesce(F.array_size(content), F.lit(0))
        return F.struct(
            F.array_join(content, "\n").alias("text"),
            n_lines.alias("n_lines"),
            n_dropped.alias("n_dropped"),
        )

    return joined.withColumn(
        output, F.transform(F.array(content_lines), build_result)[0]
    ).drop(*{site_col, hashes_col} - {output})


def _collect_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per site that has boilerplate, with the sorted line hashes in ``lines``."""
    page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    page_counts = settle(page_counts.filter(F.col("site_pages") >= min_pages), "sites")
    line_hashes = F.array_distinct(F.transform(F.split("text", "\n"), _hash_line))
    frequent_lines = (
        pages.select("site", F.explode(line_hashes).alias("line"))
        .filter(F.col("line") != _hash_line(F.lit("")))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return (
        lookup_join(
            frequent_lines,
            page_counts,
            "site",
            lookup_bytes=48 * page_counts.count(),
            spread_by=["line"],
            census=pages,
        )
        .filter(F.col("pages") / F.col("site_pages") > max_ratio)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def _get_salt_columns(docs: DataFrame) -> list[str]:
    """Return the string and integer columns to salt by, so that even rows with identical text spread across tasks."""
    return [
        quoted(name)
        for name, dtype in docs.dtypes
        if dtype in ("string", "bigint", "int")
    ]


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_PADDING_CHARS)))


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check by binary search whether an ascending array, which may be null, contains ``value``."""
    top_bit = F.floor(F.log2(F.array_size(sorted_array))).cast("int")

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.get(
            sorted_array, F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), advance)
        ).eqNullSafe(target)

    return F.exists(F.array(value), binary_search)
