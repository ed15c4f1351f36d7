"""Compute exact sums within a radius of every point without enumerating neighbour pairs.

Points are pre-aggregated into a hierarchical grid. A cell fully inside a point's circle contributes
its total as one row, a cell fully outside is pruned, and only boundary cells are expanded. The cost
per point therefore scales with the circle's perimeter rather than its area, regardless of density.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.operators.structure import aggregate, repartition_for_compute, stack

_BITS_PER_LEVEL = 3


def totals_within_radius(
    points: DataFrame, measures: Sequence[str], radius: int, y_step: int, x_step: int
) -> DataFrame:
    """Sum ``measures`` over all points within ``radius`` of each point, including the point itself.

    ``points`` has one row per integer position ``y``, ``x``, and is scanned once per grid level.
    ``y_step`` and ``x_step`` give the length of one unit on each axis. All arithmetic uses integers.
    """
    y_radius = radius // y_step
    x_radius = radius // x_step
    top_bits = max(y_radius, x_radius, 1).bit_length()
    levels = [top_bits, *range(top_bits - 2, 0, -_BITS_PER_LEVEL), 0]

    def is_within_radius(dy: str, dx: str) -> Column:
        y_dist = F.expr(dy) * y_step
        x_dist = F.expr(dx) * x_step
        return y_dist * y_dist + x_dist * x_dist <= radius**2

    intersects = is_within_radius(
        "greatest(min_y - y, y - max_y, 0)", "greatest(min_x - x, x - max_x, 0)"
    )
    contained = is_within_radius(
        "greatest(y - min_y, max_y - y)", "greatest(x - min_x, max_x - x)"
    )

    frontier = (
        repartition_for_compute(points.select("y", "x"), "y", "x")
        .withColumn(
            "parent_y",
            F.expr(
                f"explode(sequence((y - {y_radius}) >> {top_bits}, (y + {y_radius}) >> {top_bits}))"
            ),
        )
        .withColumn(
            "parent_x",
            F.expr(
                f"explode(sequence((x - {x_radius}) >> {top_bits}, (x + {x_radius}) >> {top_bits}))"
            ),
        )
    )
    partial_sums = []
    for parent_bits, bits in pairwise(levels):
        cells = frontier.join(
            _aggregate_cells(points, measures, bits, parent_bits),
            ["parent_y", "parent_x"],
        )
        partial_sums.append(cells.filter(contained).select("y", "x", *measures))
        frontier = cells.filter(intersects & ~contained).selectExpr(
            "y", "x", "cell_y AS parent_y", "cell_x AS parent_x"
        )
    return aggregate(
        stack(partial_sums), ["y", "x"], **{name: F.sum(name) for name in measures}
    )


def _aggregate_cells(
    points: DataFrame, measures: Sequence[str], bits: int, parent_bits: int
) -> DataFrame:
    """Return the non-empty cells of side ``2 ** bits``, with the totals and bounding box of their points."""
    return aggregate(
        points,
        [
            F.shiftright("y", bits).alias("cell_y"),
            F.shiftright("x", bits).alias("cell_x"),
        ],
        parent_y=F.shiftright(F.min("y"), parent_bits),
        parent_x=F.shiftright(F.min("x"), parent_bits),
        min_y=F.min("y"),
        max_y=F.max("y"),
        min_x=F.min("x"),
        max_x=F.max("x"),
        **{name: F.sum(name) for name in measures},
    )
