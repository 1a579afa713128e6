"""Weighted PageRank on the undirected word co-occurrence graph (TextRank)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from lexitally.operators.lookups import (
    find_hot_keys,
    join_lookup,
    explode_salts,
    with_one_salt,
)
from lexitally.session import (
    CODEGEN_CACHE_SETTINGS,
    scoped_settings,
    get_shuffle_partitions,
)
from lexitally.storage.scratch import materialize, estimate_task_count

# Iterations to run as one query plan before materializing the scores and checking convergence.
_CONVERGENCE_CHECK_INTERVAL = 7


def _transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``target`` and the transition probability (``share``) for each edge.

    Each node also gets a self-loop with a null share, which carries its previous scores forward.
    """
    targets = nodes.selectExpr(
        "word AS partner", "node AS target", "neighbours AS sources"
    )
    indexed_edges = join_lookup(edges, nodes, "word", sizes="neighbours").drop(
        "word", "neighbours"
    )
    normalized_edges = join_lookup(
        indexed_edges, targets, "partner", sizes="sources"
    ).select("node", "target", (col("pair_cnt") / col("strength")).alias("share"))
    self_loops = nodes.select("node", col("node").alias("target"))
    return materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )


class _TransitionGraph:
    """Cached transitions, partitioned by node so that each iteration shuffles only the scores.

    High-degree nodes are salted across several tasks to avoid skew.
    """

    def __init__(self, transitions: DataFrame):
        hot_keys = find_hot_keys(transitions, "node")
        self._hubs = None if hot_keys.isEmpty() else hot_keys
        self._key = ["node"]
        if self._hubs is not None:
            transitions = with_one_salt(transitions, hot_keys, "node")
            self._key.append("_salt")
        num_partitions = get_shuffle_partitions(transitions.sparkSession)
        # Sort by target so the aggregation updates each sum in turn, avoiding random access
        # across a large hash table.
        partitioned = transitions.repartition(num_partitions, *self._key)
        self._transitions = partitioned.sortWithinPartitions("target")

    def __enter__(self) -> _TransitionGraph:
        self._transitions.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        return self

    def __exit__(self, *_: object) -> None:
        self._transitions.unpersist()

    def step(self, state: DataFrame, aggregates: list[Column]) -> DataFrame:
        """Propagate each node's state along its transitions and aggregate by target node."""
        if self._hubs is not None:
            state = explode_salts(state, self._hubs, "node")
        messages = self._transitions.join(state.hint("shuffle_hash"), self._key)
        return messages.groupBy(col("target").alias("node")).agg(*aggregates)


def _next_state_aggregates(damping: float, uniform_score: float) -> list[Column]:
    """Build the aggregates for a node's next ``score``, ``previous`` score and ``boost``.

    Power iteration is accelerated by the Chebyshev factor ``boost``, which needs 3.6 times fewer
    iterations at damping 0.85. This is valid because an undirected graph has only real
    eigenvalues. The factor is stored in a column so every iteration reuses the same generated code.
    """
    is_self_loop = col("share").isNull()
    boost = col("boost")
    self_term = boost * ((1 - damping) * uniform_score) + (1 - boost) * col("previous")
    neighbour_term = boost * damping * col("share") * col("score")
    # The first iteration is unaccelerated, after which the recurrence is seeded with 2.
    previous_boost = when(F.max(boost) == 1, 2.0).otherwise(F.max(boost))
    return [
        F.sum(when(is_self_loop, self_term).otherwise(neighbour_term)).alias("score"),
        F.max(when(is_self_loop, col("score"))).alias("previous"),
        (1 / (1 - damping**2 / 4 * previous_boost)).alias("boost"),
    ]


def compute_centrality(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_steps: int = 500,
) -> DataFrame:
    """Return each ``word`` with its degree (``neighbours``) and PageRank ``score``.

    ``edges`` has ``word``, ``partner`` and the weight ``pair_cnt``, with every edge listed in both
    directions. Iteration stops once no score's relative change exceeds ``tolerance``. Scores sum
    to 1.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("word")
        .agg(count("*").alias("neighbours"), F.sum("pair_cnt").alias("strength"))
        .withColumn("node", monotonically_increasing_id())
    )
    uniform_score = 1 / max(nodes.count(), 1)
    initial_cols = {
        "score": lit(uniform_score),
        "previous": lit(uniform_score),
        "boost": lit(1.0),
    }
    state = materialize(nodes.select("node").withColumns(initial_cols))
    aggregates = _next_state_aggregates(damping, uniform_score)
    transitions = _transitions(edges, nodes)
    # A fixed partition count keeps the scores co-partitioned with the cached transitions.
    settings = {
        "spark.sql.shuffle.partitions": str(estimate_task_count(transitions)),
        **CODEGEN_CACHE_SETTINGS,
    }
    not_converged = F.abs(col("score") - col("previous")) > tolerance * col("score")
    with scoped_settings(edges.sparkSession, settings), _TransitionGraph(
        transitions
    ) as graph:
        for _ in range(0, max_steps, _CONVERGENCE_CHECK_INTERVAL):
            for _ in range(_CONVERGENCE_CHECK_INTERVAL):
                state = graph.step(state, aggregates)
            state = materialize(state)
            if state.where(not_converged).isEmpty():
                return nodes.join(state, "node").select("word", "neighbours", "score")
    raise ArithmeticError(f"centrality scores did not settle within {max_steps} steps")
