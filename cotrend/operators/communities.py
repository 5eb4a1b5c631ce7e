"""Community detection on a weighted graph by greedy modularity optimization.

In each pass, every community selects the neighbour with the highest modularity gain, normalized by
that neighbour's size, and merges into it if the neighbour has the higher degree (ties go to the higher
ID). This ordering prevents cycles, so all moves can be applied in parallel. The graph is then contracted.

A final refinement step reassigns individual nodes to their best community to correct poor early merges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize, release_materialized

MAX_REFINEMENT_PASSES = 2


def _apply_moves(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``moves``, if it has one."""
    joined = salted_join(
        df, moves.toDF(column, "moved_to"), [column], df.columns, "left"
    )
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").alias("degree"))


def _find_best_moves(edges: DataFrame, resolution: float, cohesive: bool) -> DataFrame:
    """Return the merge ``target`` of each ``node`` that should move, resolving chained moves to their root."""
    degrees = _compute_degrees(edges)
    candidates = salted_join(edges, degrees, ["node"], ["other"])
    if cohesive:
        self_loops = edges.filter("node = other").selectExpr(
            "node", "weight AS inner_weight"
        )
        candidates = salted_join(
            candidates, self_loops, ["node"], ["other"], "left"
        ).filter("weight >= coalesce(inner_weight, 0)")
    candidates = salted_join(
        candidates, degrees.toDF("other", "other_degree"), ["other"], ["node"]
    )
    expected_weight = (
        F.col("degree") / edges.select(F.sum("weight")).scalar() * F.col("other_degree")
    )
    gains = candidates.withColumn(
        "gain", F.col("weight") - resolution * expected_weight
    )
    ranking_key = F.struct(
        F.col("gain") / F.sqrt("other_degree"), "other", "other_degree"
    )
    best = (
        gains.filter("gain > 0 AND node != other")
        .groupBy("node", "degree")
        .agg(F.max(ranking_key).alias("best"))
    )
    acyclic_moves = best.filter(
        "best.other_degree > degree OR best.other_degree = degree AND best.other > node"
    )
    moves = materialize(acyclic_moves.selectExpr("node", "best.other AS target"))
    while (
        not moves.select("target")
        .distinct()
        .join(moves.selectExpr("node AS target"), "target")
        .isEmpty()
    ):
        previous_moves = moves
        moves = materialize(_apply_moves(moves, "target", moves))
        release_materialized(previous_moves)
    return moves


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )


def _score_memberships(
    edges: DataFrame, members: DataFrame, resolution: float
) -> DataFrame:
    """Add each node's ``fit`` (actual minus expected edge weight to its own community) and ``best`` community."""
    targets = members.selectExpr("node AS other", "community AS target")
    weights = salted_join(edges, targets, ["other"], ["node"]).select(
        "node", "target", "weight"
    )
    weights = (
        weights.union(members.selectExpr("node", "community", "0"))
        .groupBy("node", "target")
        .sum("weight")
    )
    community_degrees = members.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("total")
    )
    weights = salted_join(
        weights.toDF("node", "target", "weight"), members, ["node"], ["target"]
    )
    degree_without_node = F.expr("total - if(target = community, degree, 0)")
    fit = (
        F.col("weight")
        - resolution
        * F.col("degree")
        / members.select(F.sum("degree")).scalar()
        * degree_without_node
    )
    candidates = salted_join(
        weights, community_degrees, ["target"], ["node"]
    ).withColumn("fit", fit)
    fit_sql = "max(if(target = community, fit, NULL))"
    best_sql = "max(struct(fit, target = community, target)).target"
    return materialize(
        candidates.groupBy(*members.columns).agg(
            F.expr(f"{fit_sql} AS fit"), F.expr(f"{best_sql} AS best")
        )
    )


def _refine_communities(
    edges: DataFrame, members: DataFrame, resolution: float
) -> DataFrame:
    """Reassign all nodes to their best communities in parallel while the total fit, and thus modularity, improves."""
    scores = _score_memberships(edges, members, resolution)
    for _ in range(MAX_REFINEMENT_PASSES):
        total_fit, num_moves = scores.agg(
            F.sum("fit"), F.count_if(F.expr("best != community"))
        ).first()
        if not num_moves:
            break
        new_scores = _score_memberships(
            edges, scores.selectExpr("node", "degree", "best AS community"), resolution
        )
        if new_scores.agg(F.sum("fit")).first()[0] <= total_fit:
            break
        scores = new_scores
    return scores.select(*members.columns)


def detect_communities(
    links: DataFrame, resolution: float = 1.0, cohesive: bool = False
) -> DataFrame:
    """Return the ``degree`` and ``community`` of each ``node`` in the edge list ``(node, other, weight)``.

    A community's ID is one of its node IDs. A higher ``resolution`` gives smaller communities. If ``cohesive``
    is set, a community does not merge into a neighbour when its internal weight exceeds the weight between them.
    """
    links = links.toDF("a", "b", "weight")
    edges = original_edges = _sum_edge_weights(
        links.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
    )
    members = materialize(
        _compute_degrees(edges).withColumn("community", F.col("node"))
    )
    while not (moves := _find_best_moves(edges, resolution, cohesive)).isEmpty():
        previous_dfs = edges, members, moves
        members = materialize(_apply_moves(members, "community", moves))
        edges = _sum_edge_weights(
            _apply_moves(_apply_moves(edges, "node", moves), "other", moves)
        )
        release_materialized(*[df for df in previous_dfs if df is not original_edges])
    return _refine_communities(original_edges, members, resolution)
