"""Identity resolution: connected components of accounts that share email addresses."""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import folded
from tillroll.operators.joins import lookup_join
from tillroll.workspace import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` with an edge to a different ``neighbour``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to
    whichever of itself and its neighbours has the lowest hash, then rewrites the edges between
    these representatives. The graph shrinks by a constant factor each time, so even a long chain
    takes only O(log n) iterations, and no component has to be collected into a single task.
    """
    label_stack = []
    with ExitStack() as scratch:
        for seed in count():
            edges = scratch.enter_context(ScratchTable(_symmetrize_edges(edges)))
            if label_stack and edges.isEmpty():
                break
            parents = _min_hash_labels(edges, seed)
            label_stack.append(parents)
            edges = _relabel_nodes(
                _relabel_nodes(edges, "node", parents), "neighbour", parents
            )
        labels = label_stack.pop()
        for parents in reversed(label_stack):
            labels = _relabel_nodes(parents, "component", labels)
        return materialize(labels)


def _min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with whichever of itself and its neighbours has the lowest seeded hash."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("hash"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("node", "neighbour")
        )
    )
    return edges.groupBy("node").agg(F.min(min_endpoint)["id"].alias("component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    non_loops = edges.where(F.col("node") != F.col("neighbour"))
    return non_loops.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse))
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def identity_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts that share an email, directly or transitively, under their smallest id.

    ``accounts`` has a row for every ``email`` that a ``customer_id`` has ever had. Each account is
    linked only to the smallest id using the same address, so a shared mailbox adds at most one
    edge per account.
    """
    address = F.when(F.col("email").contains("@"), folded("email"))
    account_emails = materialize(
        accounts.where(F.col("customer_id").isNotNull())
        .select(F.col("customer_id").alias("node"), address.alias("address"))
        .distinct()
    )
    shared_emails = (
        account_emails.groupBy("address")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    labels = connected_components(
        lookup_join(account_emails, shared_emails, "address").select(
            "node", "neighbour"
        )
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        account_emails.select("node")
        .distinct()
        .join(lookup_join(labels, groups, "component"), "node", "left")
        .select(
            F.col("node").alias("customer_id"),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
