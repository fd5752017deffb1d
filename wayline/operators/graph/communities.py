"""Community detection using the Louvain method with synchronous moves.

Vertices move to the neighbouring community with the largest modularity gain. Each community is then
contracted to one vertex, and the process repeats on the smaller graph (Blondel et al., "Fast
unfolding of communities in large networks", 2008).

All vertices move at once, so two of them could swap communities indefinitely. Each pass therefore orders
the communities by a hash and allows moves in one direction only, and the next pass reverses the direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from wayline.operators.frames import union_all
from wayline.operators.graph.adjacency import Adjacency
from wayline.operators.graph.components import connected_components
from wayline.operators.graph.edges import symmetrize_with_self_loops
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import ScratchTable, materialize

# Modularity is summed in fixed-point arithmetic so that the result does not depend on row order.
FIXED_POINT_SCALE = 2**52


def communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return ``id``, ``community_id`` (the smallest member id) and ``community_size``.

    Ids must be integers. Edge direction, duplicate edges and self-loops are ignored, and the result
    does not depend on row order or partitioning. Every community is internally connected.

    Local moving stops once a pass in each direction has raised modularity by less than ``min_gain``,
    or the estimated gain of all moves is below it. Contraction stops once a whole level gains less.
    Modularity is below 1, which bounds the number of passes for any graph size. The search is
    greedy and may not find the global optimum.
    """
    if not isinstance(edges.schema["src"].dataType, IntegralType):
        raise TypeError("communities need integer ids")
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")

    original = materialize(
        symmetrize_with_self_loops(edges).withColumn(
            "weight", expr("bigint(src != dst)")
        )
    )
    graph, levels, gain = original, [], min_gain
    scratch_tables = [original]
    while gain >= min_gain:
        # Messages from one vertex differ only in destination, so sorting by src improves compression.
        with Adjacency(graph, order="src") as adjacency:
            assignments, gain = _optimize_communities(adjacency, min_gain)
            scratch_tables.append(assignments)
            levels.append(
                assignments.read(edges.sparkSession).select("id", "community")
            )
            if gain >= min_gain:
                graph = materialize(_merged(adjacency, assignments))
                scratch_tables.append(graph)

    members = levels.pop()
    for level in reversed(levels):
        with_parent = join_skewed(
            level, members.toDF("community", "merged"), ["community"]
        )
        scratch_tables.append(
            materialize(with_parent.selectExpr("id", "merged AS community"))
        )
        members = scratch_tables[-1].frame

    # A move can disconnect a community; splitting it into components raises modularity.
    internal_edges = _with_communities(
        original.frame.filter("src <= dst"), members
    ).filter("of_src = of_dst")
    result = connected_components(internal_edges).toDF(
        "id", "community_id", "community_size"
    )
    for table in scratch_tables:
        table.discard()
    return result


def _optimize_communities(
    adjacency: Adjacency, min_gain: float
) -> tuple[ScratchTable, float]:
    """Return the best ``community`` found for each ``id``, and the modularity gain over singletons."""
    singletons = adjacency.degrees().selectExpr("*", "id AS community", "id AS next")
    initial_state = materialize(singletons, total=F.sum("degree"))
    total = initial_state.metrics["total"]
    if not total:
        return initial_state, 0.0

    metrics = (
        _exact_sum(f"surplus / {total}", "modularity"),
        _exact_sum(f"2 * lure / {total}", "hoped"),
    )
    state, best, best_scores = initial_state, initial_state, []
    while len(best_scores) < 3 or best_scores[-1] - best_scores[-3] >= min_gain:
        previous_tables = {table.path: table for table in (state, best)}
        observation = Observation()
        moves = _choose(state, adjacency, total, len(best_scores)).observe(
            observation, *metrics
        )
        state = materialize(moves.drop("surplus", "lure"))
        if not best_scores or observation.get["modularity"] > best_scores[-1]:
            best = state
        best_scores.append(max([*best_scores, observation.get["modularity"]]))
        for path in previous_tables.keys() - {best.path}:
            previous_tables[path].discard()
        if observation.get["hoped"] < min_gain:
            break
    if state is not best:
        state.discard()
    return best, best_scores[-1] - best_scores[0]


def _exact_sum(share: str, name: str) -> Column:
    return expr(
        f"sum(bigint({share} * {FIXED_POINT_SCALE})) / {FIXED_POINT_SCALE} AS {name}"
    )


def _choose(
    state: ScratchTable, adjacency: Adjacency, total: int, number: int
) -> DataFrame:
    """Assign each vertex to its previously selected ``community`` and select the ``next`` one.

    ``surplus`` is the vertex's edge weight to its community minus the weight expected at random,
    and ``lure`` is the gain from moving to the best community. Each message is shuffled once, to
    its destination vertex. For hubs, weights and candidates are instead aggregated map-side before
    each shuffle, so no single task receives all of a hub's messages.
    """
    members = state.read(adjacency.session).selectExpr(
        "id", "next AS community", "degree"
    )
    volumes = members.groupBy("community").agg(expr("sum(degree) AS volume"))
    messages = adjacency.outgoing(
        join_skewed(members.drop("degree"), volumes, ["community"])
    )
    messages = messages.selectExpr(
        "dst AS id", "community", "volume", "weight", "src = dst AS is_loop"
    )
    received = adjacency.deliver(messages, adjacency.degrees())
    return union_all(_choose_moves(df, total, number) for df in received)


def _choose_moves(messages: DataFrame, total: int, number: int) -> DataFrame:
    """Aggregate the messages to each ``id`` and select its move for pass ``number``."""
    candidates = messages.groupBy("id", "degree", "community", "volume").agg(
        expr("sum(weight) AS ties"), expr("max(if(is_loop, weight, NULL)) AS loop")
    )

    is_current = "loop IS NOT NULL"
    excess_weight = f"ties - degree / {total} * volume"
    # Exclude the vertex's own contribution, which is the same in every community.
    score = f"{excess_weight} - coalesce(loop - degree / {total} * degree, 0)"
    priority = f"xxhash64({number // 2}, community) ^ {-(number % 2)}L AS priority"
    candidate = f"struct({score} AS appeal, {is_current}, {priority}, community)"
    selected = candidates.groupBy("id", "degree").agg(
        expr(f"max({candidate}) AS best"),
        expr(f"max(if({is_current}, {candidate}, NULL)) AS own"),
        expr(f"max(if({is_current}, {excess_weight}, NULL)) AS surplus"),
    )
    next_community = (
        "if(best.priority > own.priority, best.community, own.community) AS next"
    )
    potential_gain = "best.appeal - own.appeal AS lure"
    return selected.selectExpr(
        "id", "degree", "own.community", "surplus", potential_gain, next_community
    )


def _with_communities(graph: DataFrame, members: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        graph = join_skewed(graph, members.toDF(endpoint, f"of_{endpoint}"), [endpoint])
    return graph


def _merged(adjacency: Adjacency, assignments: ScratchTable) -> DataFrame:
    """Contract each community to one vertex whose self-loop carries the weight of its internal edges.

    Each edge is shuffled in one direction only, with the ``mutual`` weight of both, and then mirrored.
    """
    members = assignments.read(adjacency.session).select("id", "community")
    messages = adjacency.outgoing(members).filter("src <= dst")
    messages = messages.selectExpr(
        "dst AS id", "community AS other", "if(src = dst, 1, 2) * weight AS mutual"
    )
    endpoints = (
        expr("least(community, other) AS low"),
        expr("greatest(community, other) AS high"),
    )
    pairs = (
        union_all(adjacency.deliver(messages, members))
        .groupBy(*endpoints)
        .agg(F.sum("mutual").alias("mutual"))
    )
    mirrored = pairs.selectExpr("*", "explode(array_distinct(array(low, high))) AS src")
    weight = "mutual div if(low = high, 1, 2) AS weight"
    return mirrored.selectExpr("src", "if(src = low, high, low) AS dst", weight)
