"""Triangle counts and friend suggestions, computed without enumerating all neighbour pairs of a hub."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    zeroifnull,
)

from wayline.functions.rows import explode_rows, sum_or_zero
from wayline.operators.cumulative import number_rows
from wayline.operators.frames import union_all
from wayline.operators.joins import SALT_COLUMN, SaltingPlan, join_skewed
from wayline.operators.ranking import top_per_group
from wayline.session import choose_partition_count
from wayline.storage.output import WrittenTable
from wayline.storage.scratch import materialize

# A task holds up to three copies of each pair: in the partial and final aggregations, and in the sort.
PAIRS_PER_TASK = 400_000


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate edges into unordered pairs ``low``, ``high``, flagged ``mutual`` if linked both ways."""
    pairs = edges.groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    )
    return pairs.agg(expr("bool_or(src < dst) AND bool_or(src > dst) AS mutual"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    low, high = col("low"), col("high")
    return pairs.select(
        explode_rows({"id": low, "other": high}, {"id": high, "other": low})
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its number of ``neighbours`` and of ``triangles``, ignoring direction.

    Each edge is oriented towards its higher-degree endpoint. With ``m`` undirected edges, this bounds
    out-degree by ``sqrt(2m)``, and each triangle is found once, by intersecting two adjacency
    lists (Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011).
    """
    pairs = materialize(_undirected_pairs(edges).drop("mutual")).frame
    neighbour_count = expr("count_if(id != other) AS neighbours")
    degrees = materialize(
        _symmetrize_pairs(pairs).groupBy("id").agg(neighbour_count)
    ).frame
    with_degrees = pairs.filter("low < high")
    for endpoint in ("low", "high"):
        with_degrees = join_skewed(
            with_degrees, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    oriented = with_degrees.withColumn(
        "rises", expr("low_degree <= high_degree")
    ).selectExpr("if(rises, low, high) AS src", "if(rises, high, low) AS dst")
    adjacency = materialize(
        oriented.groupBy("src").agg(collect_list("dst").alias("ahead"))
    ).frame

    joined = join_skewed(
        adjacency.withColumn("dst", explode("ahead")),
        adjacency.toDF("dst", "beyond"),
        ["dst"],
    )
    triples = joined.select(
        "src", "dst", explode(array_intersect("ahead", "beyond")).alias("third")
    )
    triangle_vertices = triples.selectExpr(
        "explode(array(src, dst, third)) AS id", "1 AS triangles"
    )
    totals = (sum_or_zero(name).alias(name) for name in ("neighbours", "triangles"))
    return union_all([degrees, triangle_vertices]).groupBy("id").agg(*totals)


def suggest_friends(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``other`` vertices for each ``id`` by friends in ``common``, with their ``rank``.

    Friends are vertices linked in both directions. A vertex is not suggested to itself or to one that
    links to it, and ties go to the smaller id. ``edges`` should be a materialized table of distinct pairs.

    Only paths through non-hub friends are enumerated. Vertices with the same set of hub friends
    share one ranking of those hubs' friends, and each reads only as many entries as its own links
    could exclude, plus ``k``.

    Paths far outnumber friendships, so tasks are sized by path count. A vertex's paths are counted
    and reduced to the top ``k`` in one task, or salted across several if the vertex is skewed.
    """
    friendships = materialize(
        _symmetrize_pairs(_undirected_pairs(edges).filter("mutual")).toDF(
            "friend", "id"
        )
    )
    friends = friendships.frame
    is_hub = col("count") > math.sqrt(friendships.rows)
    hubs = materialize(
        friends.groupBy("friend").count().filter(is_hub).select("friend")
    ).frame
    hub_edges = materialize(join_skewed(friends, hubs, ["friend"], "left_semi")).frame
    sorted_hubs = sort_array(collect_list("friend")).alias("hubs")
    hub_sets = materialize(hub_edges.groupBy("id").agg(sorted_hubs))

    non_hub_edges = join_skewed(friends, hubs, ["friend"], "left_anti")
    members = join_skewed(non_hub_edges, hub_sets.frame, ["id"], "left")
    size = count("*").over(Window.partitionBy("friend"))
    neighbourhoods = materialize(
        members.withColumn("size", size), paths=sum_or_zero("size")
    )
    excluded = edges.selectExpr("src AS id", "dst AS other", "true AS is_linked")
    pairs = union_all(
        [
            _two_hop_pairs(neighbourhoods),
            _top_hub_candidates(hub_edges, hub_sets.frame, edges, k),
            excluded,
        ]
    )

    # Each edge adds one excluded pair and at most one extra candidate from the hub ranking.
    max_pairs = (
        neighbourhoods.metrics["paths"] + 2 * edges.count() + (k + 1) * hub_sets.rows
    )
    partitions = max(
        choose_partition_count(edges.sparkSession, max_pairs),
        math.ceil(max_pairs / PAIRS_PER_TASK),
    )
    path_starts = neighbourhoods.frame.selectExpr("id", "explode(sequence(1, size))")
    salting = SaltingPlan.detect(
        union_all([path_starts, excluded]), ["id"], partitions, at_most=max_pairs
    )
    return _rank_candidates(pairs.filter("id != other"), k, partitions, salting)


def _two_hop_pairs(neighbourhoods: WrittenTable) -> DataFrame:
    """Pair each ``id`` with every ``other`` neighbour of a ``friend``, and count their ``shared_hubs``.

    A neighbourhood whose ``size`` yields too many pairs for one task is salted across several.
    """
    partitions = choose_partition_count(
        neighbourhoods.spark, neighbourhoods.metrics["paths"]
    )
    keys = ["friend", "part"]
    num_salts = ceil(col("size") * col("size") / PAIRS_PER_TASK)
    left = neighbourhoods.frame.withColumn("part", pmod(F.hash("id"), num_salts))
    right = neighbourhoods.frame.withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    right = right.selectExpr(*keys, "id AS other", "hubs AS other_hubs")
    pairs = left.repartition(partitions, *keys).join(
        right.repartition(partitions, *keys), keys
    )
    shared_hubs = zeroifnull(array_size(array_intersect("hubs", "other_hubs")))
    return pairs.select(
        "id", "other", lit(1).alias("common"), shared_hubs.alias("shared_hubs")
    )


def _rank_candidates(
    pairs: DataFrame, k: int, partitions: int, salting: SaltingPlan
) -> DataFrame:
    """Aggregate ``pairs`` in one shuffle, drop those already linked, and keep the top ``k`` per ``id``."""
    keys = ["id"]
    sort_order = [desc("common"), "other"]
    if salting.hot:
        pairs = salting.spread(pairs, F.hash("other"))
        keys.append(SALT_COLUMN)
    common_count = sum_or_zero("common") + F.max("shared_hubs")
    candidates = (
        pairs.repartition(partitions, *keys)
        .groupBy(*keys, "other")
        .agg(common_count.alias("common"), count("is_linked").alias("links"))
        .filter("links = 0")
    )
    top_k = top_per_group(candidates.drop("links"), keys, sort_order, k, "rank")
    return (
        top_per_group(top_k.drop(SALT_COLUMN), ["id"], sort_order, k, "rank")
        if salting.hot
        else top_k
    )


def _top_hub_candidates(
    hub_edges: DataFrame, hub_sets: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Return the top ``other`` vertices per ``id`` by ``shared_hubs``, enough to leave ``k`` after exclusions."""
    members = hub_sets.select("hubs").distinct().withColumn("friend", explode("hubs"))
    candidates = join_skewed(
        hub_edges.toDF("friend", "other"), materialize(members).frame, ["friend"]
    )
    sorted_counts = (
        candidates.groupBy("hubs", "other")
        .count()
        .orderBy("hubs", desc("count"), "other")
    )
    ranking = number_rows(
        sorted_counts.withColumnRenamed("count", "shared_hubs"), "place"
    )
    bounds = F.min("place").alias("first"), F.max("place").alias("last")
    ranges = materialize(ranking.groupBy("hubs").agg(*bounds))

    out_degrees = edges.groupBy(col("src").alias("id")).count()
    required_positions = sequence(
        "first", least("last", col("first") + col("count") + k)
    )
    vertex_ranges = join_skewed(hub_sets, ranges.frame, ["hubs"]).join(
        out_degrees, "id"
    )
    positions = materialize(
        vertex_ranges.select("id", explode(required_positions).alias("place"))
    ).frame
    return join_skewed(positions, ranking.drop("hubs"), ["place"]).drop("place")
