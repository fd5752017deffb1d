"""An adaptive grid of cubic cells covering the globe, subdivided where sites are dense."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from wayline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    arc_to_chord,
    cartesian_coordinates,
)
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import materialize

# A cell with more than CUBE_CAPACITY distinct positions is split into SUBDIVISIONS parts per axis,
# unless its side is already down to MIN_CELL_SIDE_KM (one micrometre).
CUBE_CAPACITY = 4096
SUBDIVISIONS = 4
MIN_CELL_SIDE_KM = 1e-9


def grid_cell(side_km: float) -> Column:
    """Return the grid cell with side ``side_km`` that contains the point ``x``, ``y``, ``z``."""
    return struct(*(floor(col(axis) / side_km).alias(axis) for axis in AXES))


@dataclass(frozen=True)
class SearchRadius:
    """A search radius, expressed as a chord (straight-line) distance."""

    chord_km: float

    @classmethod
    def of(cls, radius_km: float) -> SearchRadius:
        """Create a search radius from a great-circle distance, which may be infinite."""
        if radius_km < 0:
            raise ValueError("the radius must not be negative")
        covers_globe = radius_km >= math.pi * EARTH_RADIUS_KM
        return cls(math.inf if covers_globe else arc_to_chord(radius_km))

    @property
    def gap(self) -> float:
        """The maximum squared chord distance within the radius."""
        return self.chord_km**2

    @property
    def side(self) -> float:
        """The top-level cell side, chosen so that a search spans at most two cells per axis."""
        return min(2 * (self.chord_km + MIN_CELL_SIDE_KM), EARTH_RADIUS_KM + 1)

    def visits(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one Cartesian point per top-level ``cube`` its radius may overlap."""
        margin = self.chord_km + MIN_CELL_SIDE_KM
        points = probes.withColumns(cartesian_coordinates()).drop(*POSITION_COLUMNS)
        exploded = points
        for axis in AXES:
            low = floor(greatest(col(axis) - margin, lit(-EARTH_RADIUS_KM)) / self.side)
            high = floor(least(col(axis) + margin, lit(EARTH_RADIUS_KM)) / self.side)
            exploded = exploded.withColumn(f"cube_{axis}", explode(sequence(low, high)))
        cell = struct(*(col(f"cube_{axis}").alias(axis) for axis in AXES))
        return exploded.select(*points.columns, cell.alias("cube"))


@dataclass(frozen=True)
class GridLevel:
    """One grid level: its non-empty cells (``cubes``) and the ``sites`` in its leaf cells.

    Each cell has a total ``weight``, the bounding box of its sites, and a ``crowded`` flag that
    marks it for subdivision in the next level. ``door`` is the join key for traversal: the cell
    itself at the top level, and its parent at deeper levels.
    """

    cubes: DataFrame
    sites: DataFrame


def build_grid_levels(
    sites: DataFrame, side_km: float, *figures: Column
) -> Iterator[GridLevel]:
    """Yield successively finer grid levels, each covering only the previous level's overfull cells.

    Sites at the same position are aggregated into one point, with their count as ``weight`` and
    any additional aggregate expressions in ``figures``.
    """
    positions = sites.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("weight"), *figures
    )
    points = positions.withColumns(cartesian_coordinates()).drop(*POSITION_COLUMNS)
    join_key = col("cube")
    while True:
        points = materialize(points.withColumn("cube", grid_cell(side_km))).frame
        should_split = (count("*") > CUBE_CAPACITY) & lit(side_km > MIN_CELL_SIDE_KM)
        cells = materialize(
            points.groupBy("cube", join_key.alias("door")).agg(
                should_split.alias("crowded"),
                F.sum("weight").alias("weight"),
                *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
                *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
            ),
            crowded=count_if("crowded"),
        )
        if not cells.metrics["crowded"]:
            yield GridLevel(cells.frame, points)
            return
        cells_to_split = cells.frame.filter("crowded").select("cube")
        yield GridLevel(
            cells.frame, join_skewed(points, cells_to_split, ["cube"], "left_anti")
        )
        points = join_skewed(points, cells_to_split, ["cube"], "left_semi")
        join_key = grid_cell(side_km)
        side_km = side_km / SUBDIVISIONS
