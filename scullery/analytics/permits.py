"""Record linkage for permits: duplicate candidates and groups that share a phone number or address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.analytics.star import select_non_null_attributes
from scullery.operators.components import connected_components
from scullery.operators.joins import salted_join
from scullery.operators.spelling import find_similar_names
from scullery.operators.structure import aggregate, stack
from scullery.schema import ADDRESS_FIELDS
from scullery.sources.storage import materialize

# Permits with a common name fan out into many pairs, so keep the number of permits per task small.
_PERMITS_PER_SALT = 100


def find_duplicate_candidates(restaurants: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs of permits at the same address whose names are within an edit distance of ``max_edits``.

    Only distinct names are compared. Matching name pairs are then joined back to their permits.
    """
    permits = select_non_null_attributes(restaurants, "dba", *ADDRESS_FIELDS)
    duplicate_names = (
        permits.groupBy(*ADDRESS_FIELDS, "dba").count().filter("count > 1")
    )
    exact_matches = duplicate_names.selectExpr(
        *ADDRESS_FIELDS, "dba AS name_a", "dba AS name_b", "0 AS distance"
    )
    pairs = materialize(
        find_similar_names(permits, ADDRESS_FIELDS, "dba", max_edits).unionByName(
            exact_matches
        ),
        "name-pairs",
    )
    for side in "ab":
        side_permits = permits.selectExpr(
            *ADDRESS_FIELDS, f"dba AS name_{side}", f"struct(camis, dba) AS {side}"
        )
        pairs = salted_join(
            side_permits,
            pairs,
            [*ADDRESS_FIELDS, f"name_{side}"],
            [side],
            rows_per_salt=_PERMITS_PER_SALT,
        )
    return pairs.filter("distance > 0 OR a.camis < b.camis").selectExpr(
        "least(a, b).camis AS camis_a",
        "greatest(a, b).camis AS camis_b",
        "least(a, b).dba AS dba_a",
        "greatest(a, b).dba AS dba_b",
        "distance AS name_distance",
    )


def find_linked_groups(restaurants: DataFrame) -> DataFrame:
    """Group permits into connected components linked by a shared phone number or address.

    Permits that share a phone number or address are linked to the one with the lowest id rather
    than pairwise, so each permit contributes at most two edges.
    """
    links = stack(
        select_non_null_attributes(restaurants, *link_cols).select(
            F.array(*link_cols).alias("link"), F.expr("camis AS b")
        )
        for link_cols in (["phone"], ADDRESS_FIELDS)
    )
    shared_links = aggregate(
        links, ["link"], a=F.min("b"), holders=F.count("*")
    ).filter("holders > 1")
    edges = salted_join(links, shared_links, ["link"], ["b"])
    components = connected_components(restaurants.selectExpr("camis AS node"), edges)
    return components.toDF("camis", "group_camis", "group_size")
