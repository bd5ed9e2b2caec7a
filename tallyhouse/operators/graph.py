"""Connected components and PageRank for undirected graphs, given as edge lists with node columns `a` and `b`.

Neighbours are aggregated rather than collected into lists, so the cost of a high-degree node is linear in its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace, materialize

_STEPS_PER_CHECK = 5
_MAX_STEPS = 500


def connected_components(
    undirected_edges: DataFrame, output_scratch: ScratchSpace | None = None
) -> DataFrame:
    """Label each connected `node` with its `component`, identified by the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths
    geometrically, until each component is a star around its smallest node. If the result is only needed
    temporarily, pass `output_scratch` to store it in the caller's scratch space.
    """
    # Edges are always directed from the larger node to the smaller one.
    edges = undirected_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS target"
    )
    with ScratchSpace(undirected_edges.sparkSession) as scratch:
        edges = scratch.store(edges)
        while not _is_forest_of_stars(edges):
            edges = scratch.store(_small_star(_large_star(edges)))
        components = edges.selectExpr(
            "explode(array(node, target)) AS node", "target AS component"
        )
        return (output_scratch.store if output_scratch else materialize)(
            components.distinct()
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = edges.groupBy(expr("node AS target")).agg(
        expr("min(target) AS smallest")
    )
    return lookup_join(edges, min_neighbours, "target", "left").selectExpr(
        "node", "coalesce(smallest, target) AS target"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(expr("min(target) AS smallest"))
    joined = lookup_join(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(target = smallest, node, target) AS node", "smallest AS target"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS outgoing), struct(target AS node, false AS outgoing)))"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("any(outgoing) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def compute_pagerank(
    undirected_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with its `degree` and weighted PageRank `score`. Each edge `weight` must be positive.

    Iteration stops once every score is guaranteed to be within the relative `tolerance` of its exact value.
    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration applies and
    cuts the number of iterations by about two thirds.
    """
    if not (0 < damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must lie between 0 and 1, and the tolerance must be at least 1e-9"
        )
    bidirectional_expr = (
        "inline(array(struct(a AS node, b AS target), struct(b AS node, a AS target)))"
    )
    with ScratchSpace(undirected_edges.sparkSession) as scratch:
        edges = scratch.store(
            undirected_edges.selectExpr(bidirectional_expr, "double(weight) AS weight")
        )
        nodes = edges.groupBy("node").agg(
            *exprs("count(*) AS degree", "sum(weight) AS strength")
        )
        nodes = scratch.store(nodes)
        node_count, total_strength = nodes.selectExpr(
            "count(*)", "sum(strength)"
        ).first()
        restart_prob = (1 - damping) / max(node_count, 1)
        initial_score = (
            f"{restart_prob}D + strength * {damping / (total_strength or 1)}D"
        )
        state = nodes.selectExpr(
            "node",
            "strength",
            f"{initial_score} AS score",
            f"{initial_score} AS earlier",
        )
        # Null-weight self-loops carry each node's own state through the aggregation.
        edges_with_loops = edges.union(nodes.selectExpr("node", "node", "double(NULL)"))
        chebyshev_weights = _chebyshev_weights(damping)
        for _ in range(_MAX_STEPS // _STEPS_PER_CHECK):
            for chebyshev_weight in islice(chebyshev_weights, _STEPS_PER_CHECK):
                state = _run_pagerank_step(
                    state, edges_with_loops, damping, restart_prob, chebyshev_weight
                )
            state = scratch.store(state)
            if _compute_error_bound(state, damping, restart_prob) <= tolerance / (
                1 + tolerance
            ):
                return materialize(
                    state.selectExpr("node", "degree", "walked AS score")
                )
    raise RuntimeError(
        f"PageRank did not reach its tolerance in {_MAX_STEPS} steps; are all weights positive?"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _run_pagerank_step(
    state: DataFrame,
    edges: DataFrame,
    damping: float,
    restart_prob: float,
    chebyshev_weight: float,
) -> DataFrame:
    """Run one iteration. `walked` is the plain power iteration update and `score` is its Chebyshev extrapolation."""
    return (
        lookup_join(edges, state, "node")
        .groupBy(expr("target AS node"))
        .agg(
            *exprs(
                "count(weight) AS degree",
                "sum(weight) AS strength",
                f"{restart_prob}D + {damping}D * sum(score * weight / strength) AS walked",
                "max(if(weight IS NULL, score, NULL)) AS score",
                "max(if(weight IS NULL, earlier, NULL)) AS earlier",
            )
        )
        .selectExpr(
            "node",
            "degree",
            "strength",
            "walked",
            f"earlier + {chebyshev_weight}D * (walked - earlier) AS score",
            "score AS earlier",
        )
    )


def _compute_error_bound(
    state: DataFrame, damping: float, restart_prob: float
) -> float:
    """Return an upper bound on the relative error of every `walked` score, based on the last step's residuals.

    Takes the tighter of two bounds. First, each step shrinks the largest strength-normalized error by the
    damping factor. Second, the exact scores are linear in the restart term, so residuals within a fraction of
    `restart_prob` change the scores by at most that fraction.
    """
    residual = "abs(walked - earlier)"
    scaled_residual = f"max({residual} / strength) * max(strength / greatest(walked, {restart_prob}D))"
    bound = f"least({scaled_residual} * {damping / (1 - damping)}D, max({residual}) / {restart_prob}D)"
    return state.selectExpr(f"coalesce({bound}, 0D)").first()[0]
