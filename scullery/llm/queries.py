"""Ready-to-run jobs that apply each corpus operator to a data directory.

The directory holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``), each as ``<table>.parquet``. Jobs
report the operator's results, with digests in place of full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.llm.boilerplate import drop_boilerplate
from scullery.llm.chunk_dedup import drop_repeated_chunks
from scullery.llm.decontamination import find_overlaps
from scullery.llm.fertility import evaluate_fertility
from scullery.llm.packing import pack_documents, split_into_pieces
from scullery.llm.personal_data import PATTERN_PII_TYPES, find_personal_data
from scullery.llm.quality_classifier import score_quality
from scullery.llm.simhash import find_near_duplicate_groups
from scullery.llm.suffix_dedup import drop_repeated_strings
from scullery.llm.toxicity import fit_toxicity

TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Independent DuckDB reference implementation of ``site_boilerplate``.
SITE_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), bare AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), counted AS (
    SELECT source, core, count(DISTINCT doc_id) AS pages FROM bare GROUP BY source, core
), judged AS (
    SELECT doc_id, line, place, bare.core <> '' AND pages >= 3 AND pages / site_pages > 0.01 AS dropped
    FROM bare
    JOIN counted ON bare.source IS NOT DISTINCT FROM counted.source AND bare.core = counted.core
    JOIN sites ON bare.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source, count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    CASE WHEN count(line) > 0
         THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in over 1% of a source's documents and count the lines dropped per document."""
    docs = drop_boilerplate(read_table(spark, data_dir, "documents"), "source")
    return docs.select(
        "doc_id", "source", "trimmed.n_lines", "trimmed.n_dropped", "trimmed.text"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item IDs and matching token count."""
    docs = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.array_distinct("overlaps.item_id").alias("item_ids"),
        F.aggregate(
            "overlaps.equal", F.lit(0).cast("long"), lambda acc, n_equal: acc + n_equal
        ).alias("n_equal_tokens"),
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier passage, using content-defined chunking."""
    return _build_removal_report(
        drop_repeated_chunks(read_table(spark, data_dir, "documents"))
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 400-byte substrings that also occur elsewhere."""
    return _build_removal_report(
        drop_repeated_strings(read_table(spark, data_dir, "documents"), length=400)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest for the pattern-based types."""
    pattern_types = [pii_type.name for pii_type in PATTERN_PII_TYPES]
    pii_spans = F.col("personal_data")

    def filter_by_type(*names: str) -> Column:
        return F.filter(pii_spans, lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_type(name)).cast("long").alias(f"n_{name}")
            for name in pattern_types
        ),
        F.sha2(format_spans(filter_by_type(*pattern_types)), 256).alias("base_sha256"),
        format_spans(pii_spans).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming radius 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained only on positive labels outside the 20% holdout set."""
    positive_labels = _read_training_labels(spark, data_dir).filter("quality = 1")
    scores, _ = score_quality(read_table(spark, data_dir, "documents"), positive_labels)
    return _build_predictions(scores, threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a lexicon learned from the labels outside the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        fit_toxicity(docs, _read_training_labels(spark, data_dir)).score(docs, "score"),
        threshold=0.5,
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and token metrics and whether it passes the fertility filter."""
    base_fields = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept reason"
    token_fields = "script n_tokens chars_per_token fallback_share token_entropy"
    evaluated = evaluate_fertility(read_table(spark, data_dir, "documents"), "lang")
    return evaluated.select(
        "doc_id",
        *(f"fertility.{name}" for name in f"{base_fields} {token_fields}".split()),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), TRAINING_VOCABULARY, END_OF_DOCUMENT
    )
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset context step_id rank".split()
    return split_into_pieces(sequences).select(*columns)


def _build_removal_report(docs: DataFrame) -> DataFrame:
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("deduplicated.kept")).alias("n_removed"),
        F.size("deduplicated.removed").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _build_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
