"""Connected components of ids linked through shared contact values.

Ids and contact values form a bipartite graph (an id is linked to each
non-empty phone and website it was listed with). Components are found by
alternating min-label propagation: every value takes the smallest label of
its ids, every id the smallest label of its values, until no id changes.
Each step is a grouped min with a partial phase, so a value shared by a huge
number of ids is reduced per task; pairs of ids are never materialised.
After each step every id also takes the label of its label (pointer
jumping), which shortens long chains geometrically. Lineage is cut every
iteration with a reliable checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import ID_COLUMN
from .conform import key_present


def contact_edges(df: DataFrame, link_columns: Sequence[str] = ("phone", "website_url")) -> DataFrame:
    """Distinct (id, node) edges; a node is a tagged contact value."""
    parts = [
        df.where(F.col(ID_COLUMN).isNotNull() & key_present(c)).select(
            ID_COLUMN, F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")).alias("node")
        )
        for c in link_columns
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return edges.distinct()


def connected_ids(edges: DataFrame, max_iterations: int | None = None) -> DataFrame:
    """(id, label): label is the smallest id of the id's component.

    Runs until no label changes (``max_iterations`` only guards against a
    runaway loop when set)."""
    edges = edges.checkpoint()
    labels = edges.select(ID_COLUMN).distinct().withColumn("label", F.col(ID_COLUMN)).checkpoint()
    iteration = 0
    while max_iterations is None or iteration < max_iterations:
        iteration += 1
        labelled = edges.join(labels, ID_COLUMN)
        node_label = labelled.groupBy("node").agg(F.min("label").alias("nl"))
        step = labelled.join(node_label, "node").groupBy(ID_COLUMN).agg(F.min("nl").alias("label"), F.min("label").alias("old"))
        hop = step.select(F.col(ID_COLUMN).alias("label"), F.col("label").alias("hop"))
        new = (
            step.join(hop, "label", "left")
            .select(ID_COLUMN, F.least("label", F.coalesce("hop", "label")).alias("label"), "old")
            .checkpoint()
        )
        labels = new.drop("old")
        if new.where("label != old").isEmpty():
            return labels
    raise RuntimeError(f"components did not converge in {max_iterations} iterations")


def duplicate_clusters(df: DataFrame, link_columns: Sequence[str] = ("phone", "website_url")) -> DataFrame:
    """Ids in components of two or more ids, with the component's smallest id
    (code-point order) as cluster_id and its size."""
    labels = connected_ids(contact_edges(df, link_columns))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select(ID_COLUMN, F.col("label").alias("cluster_id"), "cluster_size")
    )
