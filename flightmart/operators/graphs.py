"""Graph algorithms on edge tables with the columns ``source`` and ``destination``.

Each algorithm runs to convergence with no iteration limit and checkpoints its state to shared storage.
This keeps query plans short and limits recomputation after an executor loss to the current iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import sum_or_zero
from flightmart.operators.joins import find_hot_keys, lookup_join, union_all
from flightmart.operators.sizing import fits_broadcast, materialize_for_reuse
from flightmart.sources.scratch import materialize, release

ENDPOINT_COLUMNS = ("source", "destination")

HOPS_PER_PASS = 4
PATH_SLICES = 32
STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the id of one member node.

    Each iteration contracts every node into the highest-priority node among itself and its neighbours, then
    drops the resulting self-loops. Priority alternates between lowest id, which collapses a star at once,
    and lowest hash, which halves a chain regardless of its numbering. The graph therefore shrinks
    geometrically (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(
        edges.select(*ENDPOINT_COLUMNS).filter(F.col("source") != F.col("destination"))
    )
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_best_neighbours(edges, len(mappings))))
        edges = _checkpoint_iteration(edges, _contract_edges(edges, mappings[-1]))
    release(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = materialize_for_reuse(labels).select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = lookup_join(
            mapping, final_labels, "component", spread_by=["node"]
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _checkpoint_iteration(
    previous_state: DataFrame, next_state: DataFrame
) -> DataFrame:
    """Materialize the next state and release the previous checkpoint."""
    checkpoint = materialize(next_state)
    release(previous_state)
    return checkpoint


def _best_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(node: str) -> Column:
        return F.xxhash64(F.lit(iteration), node) if iteration % 2 else F.col(node)

    preferred_endpoint = F.when(
        priority("source") < priority("destination"), F.col("source")
    ).otherwise(F.col("destination"))
    candidates = edges.select(
        F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node"),
        preferred_endpoint.alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for end in ENDPOINT_COLUMNS:
        edges = lookup_join(
            edges,
            mapping.toDF(end, f"new_{end}"),
            end,
            "inner",
            spread_by=ENDPOINT_COLUMNS,
        )
    new_endpoints = [f"new_{end}" for end in ENDPOINT_COLUMNS]
    new_edges = edges.select(
        F.least(*new_endpoints).alias("source"),
        F.greatest(*new_endpoints).alias("destination"),
    )
    return new_edges.filter(F.col("source") != F.col("destination")).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and minimum ``length`` for every reachable ordered pair of distinct nodes.

    ``edges`` must have one row per directed pair, with a non-negative ``length``. Each hop takes one
    shuffle and extends only the paths improved by the previous hop.
    """
    edges = materialize(
        edges.select(*ENDPOINT_COLUMNS, F.lit(1).alias("hops"), "length")
    )
    # Zero-hop self-loops preserve the known paths through the same join.
    self_loops = edges.select(
        "destination", "destination", F.lit(0), F.lit(0.0)
    ).distinct()
    steps = edges.union(self_loops).toDF(
        "destination", "next", "step_hops", "step_length"
    )
    # If the steps are too large to broadcast, salt the join to avoid skew from high-degree nodes.
    num_salts = 1 if fits_broadcast(steps) else PATH_SLICES
    steps = steps.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )

    paths = edges.withColumn("improved", F.lit(True))
    while not paths.filter("improved").isEmpty():
        new_paths = paths
        for _ in range(HOPS_PER_PASS):
            new_paths = _extend_paths(
                new_paths.withColumn(
                    "slice", F.pmod(F.hash("source"), F.lit(num_salts))
                ),
                steps,
            )
        paths = _checkpoint_iteration(paths, new_paths)
    return paths.drop("improved")


def _extend_paths(paths: DataFrame, steps: DataFrame) -> DataFrame:
    candidates = (
        paths.join(steps, ["destination", "slice"])
        .filter("source != next AND (improved OR step_hops = 0)")
        .selectExpr(
            "source",
            "next AS destination",
            "hops + step_hops AS hops",
            "length + step_length AS length",
            "IF(step_hops = 0, length, double('inf')) AS known_length",
        )
    )
    # A pair is first reached with its minimum hop count, so only its length can improve afterwards.
    return candidates.groupBy(*ENDPOINT_COLUMNS).agg(
        F.expr("min(hops) AS hops"),
        F.expr("min(length) AS length"),
        F.expr("min(length) < min(known_length) AS improved"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``out_weight``, ``in_weight`` and ``score``. Scores sum to 1.

    ``edges`` must have one row per directed pair, with a positive ``weight``. Dangling nodes distribute their
    score uniformly across all nodes. That only scales the solution, so the final normalization accounts for it.

    Each node has a score and a residual: rank received but not yet accumulated or propagated. Each step propagates
    all residuals with one join and one aggregation. Every few steps, the state is checkpointed and the iterates
    are linearly combined to minimize the residual, which takes far fewer steps than plain power iteration.
    Iteration stops when the residuals bound the total error below ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(
        union_all(
            edges.select(F.col(end).alias("node"), F.col("weight").alias(name))
            for end, name in zip(ENDPOINT_COLUMNS, ("out_weight", "in_weight"))
        )
        .groupBy("node")
        .agg(
            sum_or_zero("out_weight").alias("out_weight"),
            sum_or_zero("in_weight").alias("in_weight"),
        )
    )
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"),
        nodes,
        "node",
        spread_by=["destination"],
    )
    damped_edges = out_edges.select(
        "node",
        "destination",
        damping * F.col("weight") / F.col("out_weight"),
        F.lit(0.0),
    )
    # Self-loops preserve each node's score and earlier residuals through the same join.
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(1.0))
    transitions = _checkpoint_iteration(
        edges,
        damped_edges.union(self_loops).toDF("node", "destination", "share", "stays"),
    )
    hot_keys = materialize_for_reuse(find_hot_keys(transitions, ["node"]))

    state, checkpoints = (
        nodes.select("node", F.lit(0.0).alias("score"), F.lit(1.0).alias("residual_0")),
        [],
    )
    while True:
        for step in range(STEPS_PER_PASS):
            passthrough_aggs = [
                F.expr(f"sum(stays * {name}) AS {name}") for name in state.columns[1:]
            ]
            state = (
                lookup_join(
                    transitions,
                    state,
                    "node",
                    "inner",
                    spread_by=["destination"],
                    hot=hot_keys,
                )
                .groupBy(F.col("destination").alias("node"))
                .agg(
                    *passthrough_aggs,
                    F.expr(f"sum(share * residual_{step}) AS residual_{step + 1}"),
                )
            )
        previous_checkpoints = checkpoints
        checkpoints = [materialize(state)]
        release(*previous_checkpoints)
        state, score_sum, residual_sum = _extrapolate(*checkpoints)
        if residual_sum <= tolerance * (1 - damping) * score_sum:
            release(transitions, hot_keys)
            return nodes.join(
                state.select("node", (F.col("score") / score_sum).alias("score")),
                "node",
            )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next state, the sum of its scores and the sum of its absolute residuals.

    Any combination of iterates with weights summing to 1 is a valid state. Use the one that minimizes the squared
    residual (reduced rank extrapolation), falling back to the last iterate if it is better to guarantee progress.
    """
    residuals = iterates.columns[2:]
    dot_products = iterates.selectExpr(
        *[f"coalesce(sum({a} * {b}), 0)" for a in residuals for b in residuals]
    ).first()
    gram = np.reshape(dot_products, (len(residuals), -1))
    norms = np.sqrt(np.maximum(gram.diagonal(), 1e-200))
    cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(residuals))
    optimal_weights = np.linalg.solve(cosines, 1 / norms) / norms

    def combine_iterates(weights: np.ndarray) -> tuple[Column, Column]:
        def combine_residuals(factors: np.ndarray) -> Column:
            return sum(
                factor * F.col(name)
                for factor, name in zip(factors.tolist(), residuals)
            )

        return F.col("score") + combine_residuals(
            1 - np.cumsum(weights)
        ), combine_residuals(weights)

    candidates = [
        combine_iterates(np.eye(len(residuals))[-1]),
        combine_iterates(optimal_weights / optimal_weights.sum()),
    ]
    sums = iterates.agg(
        *[
            F.struct(sum_or_zero(score), sum_or_zero(F.abs(residual)))
            for score, residual in candidates
        ]
    ).first()
    (score, residual), best_sums = min(
        zip(candidates, sums), key=lambda pair: pair[1][1]
    )
    return (
        iterates.select("node", score.alias("score"), residual.alias("residual_0")),
        *best_sums,
    )
