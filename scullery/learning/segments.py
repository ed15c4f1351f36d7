"""Cluster restaurants by violation profile, and use the clusters to predict violation codes."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scullery.operators.groups import top_per_key
from scullery.operators.joins import salted_join
from scullery.operators.numbering import number_rows
from scullery.operators.structure import aggregate, stack
from scullery.session import run_concurrently
from scullery.sources.storage import materialize

_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 8
_KMEANS_RESTARTS = 3

# Weight of the cluster prior when ranking codes, as an equivalent number of the restaurant's own citations.
_SEGMENT_WEIGHT = 150


def cluster_profiles(
    violations: DataFrame, n_clusters: int = 6, min_citations: int = 5
) -> DataFrame:
    """Cluster restaurants by their share of citations per code, and compute each one's distance to its centroid.

    The Euclidean distance is exact over all codes. It starts from the centroid's squared norm and
    corrects only for the codes that the restaurant has, so profiles stay sparse.
    """
    counts = materialize(
        aggregate(violations, ["camis", "violation_code"], n=F.count("*")), "profiles"
    )
    assignments = _assign_clusters(counts, n_clusters, min_citations).filter(
        f"citations >= {min_citations}"
    )
    shares = counts.join(assignments, "camis").withColumn(
        "share", F.expr("n / citations")
    )
    cluster_code_key = ["cluster_id", "violation_code"]
    sums = aggregate(shares, cluster_code_key, total=F.sum("share")).join(
        assignments.groupBy("cluster_id").count(), "cluster_id"
    )
    centroids = materialize(
        sums.selectExpr(*cluster_code_key, "total / count AS centre"), "centres"
    )
    squared_norms = aggregate(
        centroids,
        ["cluster_id"],
        all_axes=F.count("*"),
        all_squares=F.expr("sum(centre * centre)"),
    )
    partial_distances = aggregate(
        salted_join(shares, centroids, cluster_code_key, ["camis"]),
        ["camis", "citations", "cluster_id"],
        axes=F.count("*"),
        squares=F.expr("sum(centre * centre)"),
        gaps=F.expr("sum(pow(share - centre, 2))"),
    )
    # Safe to broadcast: one row per cluster.
    return partial_distances.join(F.broadcast(squared_norms), "cluster_id").selectExpr(
        "camis",
        "citations",
        "cluster_id",
        "sqrt(gaps + if(axes = all_axes, 0, greatest(all_squares - squares, 0))) AS distance",
    )


def predict_violation_codes(
    violations: DataFrame, cutoff: date, top_k: int = 5, n_clusters: int = 8
) -> DataFrame:
    """Predict the ``top_k`` most likely next violation codes for each restaurant cited before ``cutoff``.

    A code's score is the number of days on which the restaurant was cited for it, plus its weighted
    share in the restaurant's cluster. Only the restaurant's own codes and its cluster's top codes
    can rank highest, so only those are scored.
    """
    past_violations = violations.filter(f"inspection_date < DATE '{cutoff}'")
    counts = aggregate(
        past_violations,
        ["camis", "violation_code"],
        n=F.count_distinct("inspection_date"),
    )
    counts = materialize(counts, "profiles")
    assignments = _assign_clusters(counts, n_clusters, min_citations=5).select(
        "camis", "cluster_id"
    )
    restaurant_codes = counts.join(assignments, "camis")
    cluster_code_key = ["cluster_id", "violation_code"]

    # Pad every cluster with the most common codes citywide, so that each restaurant has enough candidates.
    common_codes = F.lit(_get_most_common_codes(counts, top_k)).cast("array<string>")
    padding = (
        assignments.select("cluster_id")
        .distinct()
        .select("*", F.explode(common_codes).alias("violation_code"))
    )
    priors = aggregate(
        stack([restaurant_codes, padding]), cluster_code_key, cited_at=F.count("camis")
    )
    priors = priors.join(restaurant_codes.groupBy("cluster_id").count(), "cluster_id")
    priors = materialize(
        priors.selectExpr(
            *cluster_code_key, f"{_SEGMENT_WEIGHT} * cited_at / count AS prior"
        ),
        "habits",
    )

    # Safe to broadcast: at most n_clusters * top_k rows.
    top_codes = F.broadcast(
        top_per_key(
            priors, ["cluster_id"], [F.desc("prior"), "violation_code"], top_k, "place"
        )
    )
    candidates = stack(
        [
            salted_join(restaurant_codes, priors, cluster_code_key, ["camis"]),
            assignments.join(top_codes, "cluster_id"),
        ]
    )
    scores = aggregate(
        candidates,
        ["camis", "violation_code"],
        score=F.expr("max(prior + coalesce(n, 0))"),
    )
    ranked = top_per_key(
        scores, ["camis"], [F.desc("score"), "violation_code"], top_k, "code_rank"
    )
    return ranked.select("camis", "code_rank", "violation_code")


def _assign_clusters(
    counts: DataFrame, n_clusters: int, min_citations: int
) -> DataFrame:
    """Return each restaurant's ``citations`` and ``cluster_id``, fitting k-means on those with enough citations."""
    profiles = _build_profiles(counts)
    train_df = profiles.filter(f"citations >= {min_citations}")
    if n_train := train_df.count():
        # Initialization depends on partitioning and row order, so derive both from the data for reproducibility.
        n_partitions = max(_MIN_TASKS, n_train // _PROFILES_PER_TASK)
        train_df = train_df.repartition(n_partitions, "camis").sortWithinPartitions(
            "camis"
        )
        # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
        estimators = (
            KMeans(k=n_clusters, seed=seed, solver="row", predictionCol="cluster_id")
            for seed in range(_KMEANS_RESTARTS)
        )
        models = run_concurrently(
            counts.sparkSession,
            *(partial(estimator.fit, train_df) for estimator in estimators),
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    return materialize(
        assignments.select("camis", "citations", "cluster_id"), "segments"
    )


def _build_profiles(counts: DataFrame) -> DataFrame:
    """Return each restaurant's total ``citations`` and a sparse ``features`` vector of its share per code."""
    hashed_counts = counts.withColumn("code", F.xxhash64("violation_code"))
    code_index = materialize(
        number_rows(hashed_counts.select("code").distinct(), "code", "axis"), "axes"
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "n")))
    indexed_counts = salted_join(hashed_counts, code_index, ["code"], ["camis"])
    profiles = aggregate(
        indexed_counts, ["camis"], citations=F.sum("n"), entries=entries
    )
    # Match MLlib's sparse vector storage format, so the column can be read back as a VectorUDT.
    vector_expr = f"""struct(0Y AS type, {max(1, code_index.count())} AS size,
                 transform(entries.axis, axis -> int(axis - 1)) AS indices,
                 transform(entries.n, n -> n / citations) AS values) AS features"""
    schema = StructType.fromDDL("camis string, citations bigint").add(
        "features", VectorUDT()
    )
    return materialize(
        profiles.selectExpr("camis", "citations", vector_expr), "vectors", schema
    )


def _get_most_common_codes(counts: DataFrame, limit: int) -> list[str]:
    codes = (
        counts.groupBy("violation_code")
        .count()
        .orderBy(F.desc("count"), "violation_code")
    )
    return [row.violation_code for row in codes.take(limit)]
