"""Pointer chain resolution and connected components in a logarithmic number of iterations.

Every iteration is materialized to shared storage, so a lost executor costs at most one iteration.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwright.operators.lookup import Lookup
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one per node, to their terminal nodes.

    Returns node, final (the node with no outgoing pointer), n_steps and loops. For a node in or
    leading into a cycle, loops is true and both final and n_steps are null.

    Uses pointer jumping, so k iterations resolve all chains shorter than 2**k steps. If no resolved
    chain reaches that maximum length, no longer one exists and the remaining nodes lead to cycles.
    """
    is_resolved = F.col("ended")
    paths = pointers.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("n_steps"),
        F.lit(False).alias("ended"),
    )
    max_resolved_steps = F.zeroifnull(
        F.max(F.when(F.col("next_ended"), F.col("next_steps")))
    )
    stale_tables = []
    for iteration in count():
        next_hops = paths.toDF("node", "next_target", "next_steps", "next_ended")
        hop_lookup = Lookup(next_hops, ["node"], longest=max_resolved_steps)
        release_materialized(*stale_tables)
        paths = hop_lookup.table.toDF(*paths.columns)
        stale_tables = [hop_lookup.table]
        if hop_lookup.measured["longest"] < 2**iteration - 1:
            break
        extended_paths = hop_lookup.attach(
            paths.filter(~is_resolved), on=[F.col("target")]
        ).select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("n_steps") + F.zeroifnull("next_steps")).alias("n_steps"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        paths = paths.filter(is_resolved).unionByName(extended_paths)
    return paths.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("final"),
        F.when(is_resolved, F.col("n_steps")).cast("int").alias("n_steps"),
        (~is_resolved).alias("loops"),
    )


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row, materializing the result to keep the IDs stable."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()))


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given ``(a, b)`` edges.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every node into the neighbour with the smallest hash, which
    shrinks the graph by a constant fraction. This repeats until no edges remain, so no task ever
    has to hold the whole graph.
    """
    contractions: list[Lookup] = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges:
        log.info("contracting a graph of %d links", n_edges)
        contraction = Lookup(
            _min_hash_neighbours(edges, salt=len(contractions)), ["merged"]
        )
        contractions.append(contraction)
        stale_table = edges
        partly_relabelled = materialize(_relabel_nodes(edges, "a", contraction))
        edges, n_edges = _deduplicate_edges(
            _relabel_nodes(partly_relabelled, "b", contraction)
        )
        release_materialized(stale_table, partly_relabelled)
    release_materialized(edges)
    singletons = nodes.withColumn("component", F.col("node"))
    if not contractions:
        return singletons

    # Compose the contractions in reverse, smallest first, to keep the total work linear.
    roots = contractions.pop()
    for contraction in reversed(contractions):
        composed = _relabel_nodes(
            contraction.table.toDF("merged", "component"), "component", roots
        )
        stale_table = roots.table
        roots = Lookup(composed.toDF("merged", "merged_into"), ["merged"])
        release_materialized(stale_table, contraction.table)
    labelled = _relabel_nodes(singletons, "component", roots)
    return labelled if roots.is_small else materialize(labelled)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    unique_edges, metrics = materialize_with_metrics(
        canonical.distinct(), n_links=F.count("*")
    )
    return unique_edges, metrics["n_links"]


def _min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each endpoint to the node with the lowest salted hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(salt), endpoint) for endpoint in "ab")
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("merged"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("lesser"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return endpoints.groupBy("merged").agg(
        F.min_by("lesser", "hash").alias("merged_into")
    )


def _relabel_nodes(df: DataFrame, column: str, node_mapping: Lookup) -> DataFrame:
    joined = node_mapping.attach(df, on=[F.col(column)])
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )
