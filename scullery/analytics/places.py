"""Geospatial score analysis: neighbourhood averages and contiguous hotspots of poor scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.analytics.star import (
    IS_SCORED,
    select_non_null_attributes,
    latest_value,
    roll_up,
)
from scullery.functions.numbers import mean
from scullery.operators.components import connected_components
from scullery.operators.joins import salted_join
from scullery.operators.radius import totals_within_radius
from scullery.operators.structure import aggregate
from scullery.schema import COORDINATES
from scullery.sources.storage import materialize

# A planar approximation is accurate enough at city scale.
METRES_PER_DEGREE_NORTH = 111_200
METRES_PER_DEGREE_EAST = 84_300

_MICRODEGREES_PER_DEGREE = 1_000_000

# Cell id = row * width + column + width // 2. The half-width offset allows negative columns.
_GRID_WIDTH = 2**32


def compute_nearby_scores(
    inspections: DataFrame, restaurants: DataFrame, radius_metres: int = 100
) -> DataFrame:
    """Return each geocoded restaurant's latest score and the mean for its neighbours within ``radius_metres``.

    Restaurants at the same coordinates are pre-aggregated. Coordinates are integer microdegrees and
    distances integer micrometres, which avoids floating-point error at the radius boundary.
    """
    latest_scores = aggregate(
        inspections.filter(IS_SCORED),
        ["camis"],
        latest_score=latest_value("score", IS_SCORED),
    )
    geocoded = select_non_null_attributes(restaurants, *COORDINATES).selectExpr(
        "camis",
        f"bigint(latitude * {_MICRODEGREES_PER_DEGREE}) AS y",
        f"bigint(longitude * {_MICRODEGREES_PER_DEGREE}) AS x",
    )
    geocoded = materialize(geocoded.join(latest_scores, "camis", "left"), "located")
    measures = {
        "places": F.count("*"),
        "scored": F.count("latest_score"),
        "points": F.sum("latest_score"),
    }
    location_totals = materialize(aggregate(geocoded, ["y", "x"], **measures), "sites")
    radius_totals = totals_within_radius(
        location_totals,
        list(measures),
        radius_metres * _MICRODEGREES_PER_DEGREE,
        METRES_PER_DEGREE_NORTH,
        METRES_PER_DEGREE_EAST,
    )
    neighbour_avg = mean(
        F.expr("points - coalesce(latest_score, 0)"),
        F.expr("scored - int(latest_score IS NOT NULL)"),
    )
    return salted_join(geocoded, radius_totals, ["y", "x"], ["camis"]).select(
        "camis",
        "latest_score",
        F.expr("places - 1 AS neighbours"),
        neighbour_avg.alias("neighbour_avg_score"),
    )


def find_hotspots(
    inspections: DataFrame,
    restaurants: DataFrame,
    cell_degrees: str = "0.002",
    min_inspections: int = 3,
) -> DataFrame:
    """Cluster adjacent grid cells whose mean score is worse than the citywide mean into hotspots.

    Each hotspot is identified by its southernmost, then westernmost cell.
    """
    restaurant_cells = select_non_null_attributes(restaurants, *COORDINATES).selectExpr(
        "camis",
        f"bigint(floor(latitude / {cell_degrees}BD)) AS cell_y",
        f"bigint(floor(longitude / {cell_degrees}BD)) AS cell_x",
    )
    cells = roll_up(
        inspections.filter(IS_SCORED),
        restaurant_cells,
        inspections=F.count("*"),
        points=F.sum("score"),
    )
    cells = materialize(cells, "cells")
    city_score_sum, city_inspection_count = cells.selectExpr(
        "sum(points)", "sum(inspections)"
    ).first()
    above_city_avg = f"points * {city_inspection_count or 0}BD > {city_score_sum or 0}BD * inspections"
    hotspot_cells = cells.filter(
        f"inspections >= {min_inspections} AND {above_city_avg}"
    ).withColumn(
        "node", F.expr(f"cell_y * {_GRID_WIDTH} + cell_x + {_GRID_WIDTH // 2}")
    )
    # Checking only the east neighbour and the three to the north yields each adjacent pair exactly once.
    neighbour_ids = ", ".join(
        f"node + {offset}"
        for offset in (1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)
    )
    edges = hotspot_cells.selectExpr(
        "node AS a", f"explode(array({neighbour_ids})) AS b"
    ).join(hotspot_cells.selectExpr("node AS b"), "b", "left_semi")
    return connected_components(hotspot_cells, edges).select(
        "cell_y",
        "cell_x",
        "inspections",
        mean("points", "inspections").alias("avg_score"),
        F.expr(
            f"(least_node - pmod(least_node, {_GRID_WIDTH})) DIV {_GRID_WIDTH} AS hotspot_y"
        ),
        F.expr(f"pmod(least_node, {_GRID_WIDTH}) - {_GRID_WIDTH // 2} AS hotspot_x"),
        F.expr("component_size AS hotspot_cells"),
    )
