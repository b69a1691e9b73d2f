"""Connected components by iterative graph contraction, using only DataFrame operations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from hazeline.llm.frames import broadcast_ids
from hazeline.sources.workspace import materialize, scratch_tables


def _min_neighbour_labels(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    Even steps rank by id, which contracts a star centred on its smallest node in one step. Odd steps rank by a
    per-step hash, which shrinks any graph, including long chains, by a constant fraction on average.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")

    def hash_rank(name: str):
        return struct(xxhash64(lit(step), name).alias("rank"), col(name).alias("id"))

    label = (
        F.min(least(hash_rank("node"), hash_rank("other")))["id"]
        if step % 2
        else F.min(least("node", "other"))
    )
    return directed_edges.groupBy("node").agg(label.alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(labels.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) a", "greatest(new_a, new_b) b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node, where ``component`` is the smallest reachable node.

    ``edges`` has two columns of the same fixed-size, orderable type. Self-loops, duplicates and edges with a null
    endpoint are ignored. The number of iterations is logarithmic in component size. Each is a partial aggregation
    and two joins, so no task collects all neighbours of a high-degree node. Each is also materialized in the shared
    directory to avoid recomputation.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.toDF("a", "b").filter("a != b"))
        labels_by_step = []
        for step in count():
            labels_by_step.append(checkpoint(_min_neighbour_labels(edges, step)))
            edges = checkpoint(
                _contract_edges(edges, broadcast_ids(labels_by_step[-1]))
            )
            if edges.isEmpty():
                break
        if len(labels_by_step) == 1:
            return materialize(labels_by_step[0].toDF("node", "component"))
        labels = labels_by_step.pop()
        for previous_labels in reversed(labels_by_step):
            joined = previous_labels.join(
                broadcast_ids(labels).toDF("label", "last"), "label", "left"
            )
            labels = checkpoint(
                joined.selectExpr("node", "coalesce(last, label) AS label")
            )
        component_ids = checkpoint(
            labels.groupBy("label").agg(F.min("node").alias("component"))
        )
        return materialize(
            labels.join(broadcast_ids(component_ids), "label").select(
                "node", "component"
            )
        )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``; isolated nodes use their own id."""
    joined = df.join(
        broadcast_ids(components).toDF(node_col, "reached"), node_col, "left"
    )
    return joined.withColumn(output_col, coalesce("reached", node_col)).drop("reached")
