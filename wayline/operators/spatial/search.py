"""Radius and nearest-neighbour searches that match probes (query points) to sites on a grid.

A uniform grid would pair every probe in a dense city with every site there. The adaptive grid
expands a cell only when necessary: a cell entirely within the radius contributes its precomputed
total, and is pruned if it cannot contain the nearest site. The cost per probe then grows with the
square root of the number of sites within its radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    expr,
    least,
    lit,
    rint,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from wayline.functions.geo import (
    AXES,
    POSITION_COLUMNS,
    cartesian_coordinates,
    chord_to_arc,
)
from wayline.functions.rows import sum_or_zero
from wayline.operators.frames import union_all
from wayline.operators.joins import SALT_COLUMN, SaltingPlan, join_skewed
from wayline.operators.spatial import blocks
from wayline.operators.spatial.grid import SearchRadius, grid_cell, build_grid_levels
from wayline.storage.scratch import materialize

cloudpickle.register_pickle_by_value(blocks)

# Distances that are equal when rounded to this precision count as tied.
TIE_TOLERANCE_KM = 1e-9
# Up to this many sites are captured in the UDF closure, which avoids shuffling the probes.
FEW_SITES = 4096


def pairs_within(probes: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Join each probe to every site within ``radius_km``, adding ``distance_km``.

    The result has the site's coordinates. Intended for a small set of probes: the output grows
    with the product of the two sides, so use :func:`count_within` when both are large.
    """
    reach = SearchRadius.of(radius_km)
    probe_axes = {axis: f"probe_{axis}" for axis in AXES}
    indexed_sites = sites.withColumns(cartesian_coordinates()).withColumn(
        "cube", grid_cell(reach.side)
    )
    sq_distance = _sum_of_squares("probe_{0} - {0}")
    return (
        join_skewed(
            indexed_sites, reach.visits(probes).withColumnsRenamed(probe_axes), ["cube"]
        )
        .filter(sq_distance <= reach.gap)
        .withColumn("distance_km", _squared_chord_to_km(sq_distance))
        .drop("cube", *AXES, *probe_axes.values())
    )


def count_within(
    probes: DataFrame, key: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Count the sites within ``radius_km`` of each probe, identified by ``key``.

    Returns ``key``, ``sites`` and ``nearest_km``, which is null where ``sites`` is 0.
    """
    matches = _search_sites(probes, key, sites, [], SearchRadius.of(radius_km))
    return matches.groupBy(key).agg(
        sum_or_zero("weight").alias("sites"),
        _squared_chord_to_km(F.min("gap")).alias("nearest_km"),
    )


def nearest(probes: DataFrame, key: str, sites: DataFrame, label: str) -> DataFrame:
    """Find each probe's nearest site at any distance, breaking ties by the smallest ``label``.

    Returns ``key``, ``label`` and ``distance_km``; the last two are null if there are no sites.
    """
    limited_sites = (
        sites.withColumns(cartesian_coordinates())
        .select(label, *AXES)
        .limit(FEW_SITES + 1)
    )
    collected_sites = limited_sites.toArrow()
    if 0 < collected_sites.num_rows <= FEW_SITES:
        site = _nearest_site_from_list(collected_sites, limited_sites.schema, label)
        closest = probes.withColumns(cartesian_coordinates()).withColumn("site", site)
    else:
        probes = materialize(probes.select(key, *POSITION_COLUMNS)).frame
        sort_key = when(
            col("gap").isNotNull(), _distance_sort_key(col("gap"), col(label))
        )
        matches = _search_sites(probes, key, sites, [label], SearchRadius.of(math.inf))
        closest = matches.groupBy(key).agg(F.min(sort_key).alias("site"))
    return closest.select(key, col("site.label").alias(label), "site.distance_km")


def _distance_sort_key(gap: Column, label: Column) -> Column:
    distance = _squared_chord_to_km(gap)
    return struct(
        rint(distance / TIE_TOLERANCE_KM),
        label.alias("label"),
        distance.alias("distance_km"),
    )


def _nearest_site_from_list(sites: pa.Table, schema: StructType, label: str) -> Column:
    """Return the site nearest to each row's point from a small in-memory table."""
    site_structs = sites.to_struct_array().combine_chunks()
    points = np.column_stack([sites[axis] for axis in AXES])
    find_nearest = blocks.nearest_sites
    tie_km = TIE_TOLERANCE_KM

    @arrow_udf(ArrayType(schema))
    def find_candidates(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        site_indices = find_nearest(np.column_stack([x, y, z]), points, tie_km)
        return pa.ListArray.from_arrays(
            site_indices.offsets, site_structs.take(site_indices.values)
        )

    def to_sort_key(site: Column) -> Column:
        return _distance_sort_key(
            sum((site[axis] - col(axis)) ** 2 for axis in AXES), site[label]
        )

    return array_min(transform(find_candidates(*AXES), to_sort_key))


def _sum_of_squares(expr_template: str) -> Column:
    """Sum the squares of a SQL expression over the axes, with ``{0}`` as the axis placeholder."""
    return expr(
        " + ".join(
            f"({expr_template}) * ({expr_template})".format(axis) for axis in AXES
        )
    )


def _squared_chord_to_km(gap: Column) -> Column:
    return chord_to_arc(sqrt(gap))


def _search_sites(
    probes: DataFrame,
    key: str,
    sites: DataFrame,
    labels: Sequence[str],
    reach: SearchRadius,
) -> DataFrame:
    """Return each probe's matches, plus a key-only row so that unmatched probes are retained.

    ``weight`` sums over a probe's matches to the total weight of the sites within its radius. The
    match with the smallest ``gap`` (squared chord distance) is the nearest site.
    """
    cell_totals, block_inputs = _traverse_grid(probes, key, sites, labels, reach)
    block_keys = ("depth", "cube", SALT_COLUMN)
    sorted_blocks = (
        union_all(block_inputs)
        .repartition(*block_keys)
        .withColumn("block", xxhash64(*block_keys))
        .sortWithinPartitions("block", *block_keys, "is_probe")
        .drop(*block_keys)
    )
    matches = sorted_blocks.mapInArrow(
        partial(
            blocks.measure_blocks,
            key=key,
            labels=labels,
            reach=reach.gap,
            tie_km=TIE_TOLERANCE_KM,
        ),
        sorted_blocks.select(key, *labels, col("x").alias("gap"), "weight").schema,
    )
    return union_all([probes.select(key), *cell_totals, matches])


def _traverse_grid(
    probes: DataFrame,
    key: str,
    sites: DataFrame,
    labels: Sequence[str],
    reach: SearchRadius,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Traverse the grid top-down; return totals for fully covered cells and leaf rows to compare.

    ``bound`` is an upper bound on the squared distance to the probe's nearest site, capped at the
    squared radius. ``counted`` marks an already counted cell, expanded only to find the nearest site.
    """
    min_sq_distance, max_sq_distance, bound, is_counted = map(
        col, ("near", "far", "bound", "counted")
    )
    box_sq_distances = {
        "near": _sum_of_squares("greatest(min_{0} - {0}, {0} - max_{0}, 0D)"),
        "far": _sum_of_squares("greatest({0} - min_{0}, max_{0} - {0})"),
    }
    is_covered = max_sq_distance <= reach.gap
    should_expand = (min_sq_distance <= bound) | (
        ~is_counted & (min_sq_distance <= reach.gap)
    )
    probe_cols = (key, *AXES, "bound", "counted")

    cell_totals, block_inputs = [], []
    frontier = reach.visits(probes.select(key, *POSITION_COLUMNS)).withColumns(
        {"bound": lit(reach.gap), "counted": lit(False)}
    )
    min_labels = (F.min(label).alias(label) for label in labels)
    for depth, level in enumerate(build_grid_levels(sites, reach.side, *min_labels)):
        candidates = materialize(
            join_skewed(
                frontier.select(*probe_cols, col("cube").alias("door")),
                level.cubes,
                ["door"],
            )
            .withColumns(box_sq_distances)
            .filter(should_expand)
            .withColumn(
                "bound",
                least(bound, F.min(max_sq_distance).over(Window.partitionBy(key))),
            )
            .withColumn("weight", when(is_covered & ~is_counted, col("weight")))
            .withColumn("counted", is_counted | is_covered)
            .select(
                *probe_cols, "cube", "crowded", "weight", should_expand.alias("opened")
            )
        )
        cell_totals.append(
            candidates.frame.filter(col("weight").isNotNull()).select(key, "weight")
        )
        frontier = candidates.frame.filter("opened AND crowded")

        leaf_probes = candidates.frame.filter("opened AND NOT crowded").select(
            key, *AXES, "cube", (~is_counted).cast("bigint").alias("weight")
        )
        salting = SaltingPlan.detect(leaf_probes, ["cube"], at_most=candidates.rows)
        salted_inputs = (
            salting.replicate(level.sites).withColumn("is_probe", lit(False)),
            salting.spread(leaf_probes, F.hash(key)).withColumn("is_probe", lit(True)),
        )
        block_inputs.append(union_all(salted_inputs).withColumn("depth", lit(depth)))
    return cell_totals, block_inputs
