"""Convert raw documents to packed training sequences in five stages, each reading a materialized table.

Every stage takes a Spark session, the previous stage's output, and the data directory. All but the
last preserve their input columns, regardless of column names. Nulls, duplicate rows, ties and very
long texts are handled as documented by each operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.llm.boilerplate import drop_boilerplate
from scullery.llm.decontamination import find_overlaps
from scullery.llm.fertility import evaluate_fertility
from scullery.llm.frames import settle, get_unused_column_name
from scullery.llm.packing import pack_documents, split_into_pieces
from scullery.llm.queries import END_OF_DOCUMENT, TRAINING_VOCABULARY, read_table
from scullery.llm.simhash import drop_near_duplicates


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive or poorly tokenized documents. Fall back to the script if the language is null."""
    quality_col = get_unused_column_name(docs, "verdict")
    return (
        evaluate_fertility(docs, "lang", output=quality_col)
        .filter(F.col(quality_col)["kept"])
        .drop(quality_col)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate and update ``n_chars``. All documents are kept, even if they become empty."""
    trimmed_col = get_unused_column_name(docs, "trimmed")
    stripped = drop_boilerplate(docs, "source", output=trimmed_col).withColumn(
        "text", F.col(trimmed_col)["text"]
    )
    return stripped.withColumn("n_chars", F.length("text").cast("long")).drop(
        trimmed_col
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    overlaps_col = get_unused_column_name(docs, "overlaps")
    with_overlaps = find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark"), output=overlaps_col
    )
    return with_overlaps.filter(F.size(overlaps_col) == 0).drop(overlaps_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece with its tokens and position in a sequence."""
    return split_into_pieces(pack_documents(docs, TRAINING_VOCABULARY, END_OF_DOCUMENT))


STAGES = [
    ("quality_rules", keep_natural_text),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
