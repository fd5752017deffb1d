"""Single-linkage clustering of points that avoids all-pairs comparison in dense areas.

Each grid cell is a cube whose diagonal is within the radius, so its points share a cluster. Two
neighbouring cells are connected if any pair of their points is within the radius. Sample points often
confirm this and bounding boxes often rule it out; unresolved cells are subdivided until either does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from wayline.functions.geo import AXES, cartesian_coordinates
from wayline.operators.frames import union_all
from wayline.operators.graph.components import connected_components
from wayline.operators.graph.edges import vertices
from wayline.operators.joins import join_skewed
from wayline.operators.spatial.grid import (
    SUBDIVISIONS,
    MIN_CELL_SIDE_KM,
    SearchRadius,
    grid_cell,
)
from wayline.storage.scratch import materialize

# Points within the radius are at most this many cells apart along an axis.
RADIUS_CELLS = 2


def chained_groups(
    points: DataFrame, key: str, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each point's integer ``key`` and the smallest key in its cluster as ``group_id``.

    Two points are connected if they have the same ``by`` values and are at most ``radius_km`` apart.
    Each connected component forms a cluster.
    """
    reach = SearchRadius.of(radius_km)
    if not 0 < reach.chord_km < math.inf:
        raise ValueError(
            "the radius must be positive and less than half the way around the globe"
        )
    side_km = reach.chord_km / math.sqrt(3.0001)
    indexed_points = points.withColumns(cartesian_coordinates()).select(
        key, *by, *AXES, grid_cell(side_km).alias("cube")
    )
    indexed_points = materialize(indexed_points).frame
    cells = materialize(
        indexed_points.groupBy(*by, "cube").agg(
            F.min(key).alias("cell"), _bounding_box()
        )
    ).frame
    cell_points = materialize(
        join_skewed(indexed_points, cells.drop("outline"), [*by, "cube"]).drop(
            *by, "cube"
        )
    ).frame

    components = materialize(
        connected_components(
            _build_cell_edges(
                _candidate_cell_pairs(cells, by), cell_points, side_km, reach
            )
        )
    ).frame
    clustered = join_skewed(
        cell_points, components.withColumnRenamed("id", "cell"), ["cell"], "left"
    )
    return clustered.select(key, coalesce("component_id", "cell").alias("group_id"))


def _bounding_box() -> Column:
    """Aggregate a group's points into a bounding box and one representative ``sample`` point."""
    bounds = (
        expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for agg_name in ("min", "max")
        for axis in AXES
    )
    return struct(*bounds, F.min(struct(*AXES)).alias("sample")).alias("outline")


def _rename_for_endpoint(cells: DataFrame, endpoint: str) -> DataFrame:
    return cells.withColumnsRenamed(
        {"cell": endpoint, "cube": f"{endpoint}_cube", "outline": f"{endpoint}_outline"}
    )


def _candidate_cell_pairs(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair cells that may be within the radius by joining each to its eight surrounding blocks."""

    def block_index(axis: str, offset: int) -> Column:
        return floor((col(f"cube.{axis}") + offset) / (2 * RADIUS_CELLS))

    dst_cells = cells.withColumns({axis: block_index(axis, 0) for axis in AXES})
    src_cells = cells
    for axis in AXES:
        nearby_blocks = array(
            block_index(axis, -RADIUS_CELLS), block_index(axis, RADIUS_CELLS)
        )
        src_cells = src_cells.withColumn(axis, explode(nearby_blocks))
    return (
        _rename_for_endpoint(src_cells, "src")
        .join(_rename_for_endpoint(dst_cells, "dst"), [*by, *AXES])
        .filter("src < dst")
    )


def _build_cell_edges(
    pairs: DataFrame, cell_points: DataFrame, side_km: float, reach: SearchRadius
) -> DataFrame:
    """Return ``src``, ``dst`` edges for the cell ``pairs`` whose closest points are within the radius."""

    def within_radius(delta_template: str) -> Column:
        return (
            expr(" + ".join(f"pow({delta_template}, 2)".format(axis) for axis in AXES))
            <= reach.gap
        )

    boxes_in_range = within_radius(
        "greatest(src_outline.min_{0} - dst_outline.max_{0}, dst_outline.min_{0} - src_outline.max_{0}, 0)"
    )
    samples_in_range = within_radius("src_outline.sample.{0} - dst_outline.sample.{0}")
    edges = []
    while True:
        is_linked = (samples_in_range | lit(side_km < MIN_CELL_SIDE_KM)).alias(
            "is_linked"
        )
        parent_cols = [
            col(f"{endpoint}_cube").alias(f"{endpoint}_door")
            for endpoint in ("src", "dst")
        ]
        checked_pairs = materialize(
            pairs.filter(boxes_in_range).select("src", "dst", *parent_cols, is_linked)
        ).frame
        edges.append(checked_pairs.filter("is_linked").select("src", "dst"))
        unresolved = materialize(
            checked_pairs.join(edges[-1], ["src", "dst"], "left_anti").drop("is_linked")
        )
        if not unresolved.rows:
            return union_all(edges)

        unresolved_points = join_skewed(
            cell_points, vertices(unresolved.frame).toDF("cell"), ["cell"], "left_semi"
        )
        parent_cell = grid_cell(side_km).alias("door")
        side_km = side_km / SUBDIVISIONS
        subcells = materialize(
            unresolved_points.groupBy(
                "cell", parent_cell, grid_cell(side_km).alias("cube")
            ).agg(_bounding_box())
        ).frame
        pairs = unresolved.frame
        for endpoint in ("src", "dst"):
            endpoint_subcells = _rename_for_endpoint(
                subcells, endpoint
            ).withColumnRenamed("door", f"{endpoint}_door")
            pairs = pairs.join(endpoint_subcells, [endpoint, f"{endpoint}_door"])
