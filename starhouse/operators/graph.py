"""Algorithms on undirected graphs, represented as edge lists with node columns ``a`` and ``b``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from starhouse.operators.skew import SALT, Probe, lookup
from starhouse.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the minimum node ID) and the component's ``size``.

    Uses randomized contraction until no edges remain. Each iteration merges every node into the member of its
    neighbourhood with the lowest priority value, which removes a constant fraction of the nodes. Even a long
    path therefore takes a logarithmic number of iterations, each on a smaller graph (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    adjacency = materialize(
        _symmetrize_edges(edges.select("a", "b").filter("a != b")).distinct()
    )
    mappings = []
    while not mappings or not adjacency.isEmpty():
        min_priority = least(
            _node_priority("node", len(mappings)),
            F.min(_node_priority("neighbour", len(mappings))),
        )
        labels = materialize(
            adjacency.groupBy("node").agg(min_priority["node"].alias("leader"))
        )
        mappings.append(labels)
        contracted = _relabel(
            _relabel(adjacency, "node", labels), "neighbour", labels, Probe(adjacency)
        )
        adjacency = materialize(contracted.filter("node != neighbour").distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "leader", labels)
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, "leader").drop("leader")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and PageRank ``score``, weighted by edge ``weight``."""
    adjacency = materialize(_symmetrize_edges(edges))
    nodes = materialize(
        adjacency.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("total")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)

    # Salt high-degree nodes once, so Spark can reuse the shuffled edges for every iteration within a plan.
    hot_keys = Probe(adjacency).hot_keys(["node"])
    probability = (col("weight") / col("total")).alias("share")
    transitions = materialize(
        hot_keys.scatter(
            lookup(adjacency, nodes, "node").select("node", "neighbour", probability)
        )
    )
    new_score = (
        (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    ).alias("score")

    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(hot_keys.replicate(scores), ["node", SALT])
        scores = contributions.groupBy(col("neighbour").alias("node")).agg(new_score)
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "neighbours", "score")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"), "*"
    ).drop("a", "b")


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a hash-based sort key. Iteration 0 uses the node ID, so a star around its minimum collapses at once."""
    priority = xxhash64(lit(iteration), node_col) if iteration else lit(0)
    return struct(priority.alias("number"), col(node_col).alias("node"))


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, sampler: Probe | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative in ``labels``, if it has one."""
    mapping = labels.select(col("node").alias(node_col), col("leader").alias("_leader"))
    joined = lookup(df, mapping, node_col, probe=sampler)
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")
