"""Exact text similarity self-join using the Jaccard distance metric.

``islands`` provides the initial regions. Regions too large for one task are split around pivots in
parallel, one level at a time, as described in ``voronoi``. Regions that fit continue the recursion
within a task. Regions that pivots fail to shrink fall back to tiling, so no pair is missed.
Identical texts are deduplicated first, and tasks return one row per text rather than per pair.

Each step materializes its result and deletes its shuffle files, so only one step's shuffle data is
on disk at a time.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.llm.arrays import is_run_start
from gapwright.llm.corpus import Corpus
from gapwright.llm.islands import find_isolated_documents, compute_prefix_anchors
from gapwright.llm.shingles import SimilarityConfig
from gapwright.llm.voronoi import LEFT, N_PIVOTS, RIGHT, WHOLE, RegionJoin
from gapwright.operators.graph import with_connected_components
from gapwright.operators.lookup import Lookup
from gapwright.session import session_settings
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Fixed per-text overhead added to a task's load, measured in shingles.
_TEXT_LOAD = 50
_LINKS = "doc_id bigint, root bigint, n_links bigint"

# Tiling replicates texts, so tiles are shuffled in waves. Each wave's budget is one shingle per
# _WAVE_BYTES_PER_SHINGLE corpus bytes, and at least _MIN_WAVE_LOADS times the task capacity.
_WAVE_BYTES_PER_SHINGLE = 16
_MIN_WAVE_LOADS = 256

# Without this setting, shuffle files remain on disk until JVM garbage collection runs.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    task_shingles: int = 300_000,
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, n_shingles and component_id for each document.

    component_id is the minimum doc_id in the document's connected component. Words are compared by
    64-bit hash after ASCII lowercasing. Null texts and texts without words have no shingles and
    match nothing. IDs are handled as in ``Corpus.of``, and other columns are ignored.
    ``task_shingles`` limits the size of each side of a task's region without affecting the result.

    ``count_links`` adds n_links, the number of other documents each document matches. This requires
    checking every pair within a group of near-duplicates, although the pairs are never stored.
    """
    with session_settings(docs.sparkSession, _FREE_SHUFFLES):
        isolated, clustered = _compute_clusters(
            Corpus.of(docs), similarity, count_links, task_shingles
        )
    singleton_columns = {
        "component_id": F.col("doc_id"),
        "n_links": F.lit(0).cast("bigint"),
    }
    clusters = isolated.withColumns(singleton_columns).unionByName(clustered)
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_shingles: int = 300_000,
) -> DataFrame:
    """Keep the rows with the minimum doc_id in each cluster from ``cluster_near_duplicates``.

    Only the IDs to drop remain on disk, which frees the join's working space for later stages.
    """
    corpus = Corpus.of(docs)

    def find_duplicate_ids() -> DataFrame:
        _, clustered = _compute_clusters(corpus, similarity, False, task_shingles)
        return clustered.filter(F.col("doc_id") != F.col("component_id")).select(
            "doc_id"
        )

    with session_settings(docs.sparkSession, _FREE_SHUFFLES):
        duplicate_ids = materialize_with_cleanup(find_duplicate_ids)
    duplicate_lookup = Lookup(duplicate_ids, ["doc_id"])
    release_materialized(duplicate_ids)
    return duplicate_lookup.unmatched(corpus.rows)


def _compute_clusters(
    corpus: Corpus, similarity: SimilarityConfig, count_links: bool, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the provably isolated documents and the cluster assignments of the rest."""
    isolated = materialize(find_isolated_documents(corpus, similarity))
    # Most documents are isolated, so broadcasting the remaining IDs scales to a much larger corpus.
    candidates = Lookup(
        corpus.texts.select("doc_id").join(isolated, "doc_id", "left_anti"), ["doc_id"]
    )
    hashed = materialize(
        candidates.matched(corpus.texts).withColumn("digest", F.sha2("text", 256))
    )
    distinct, metrics = materialize_with_metrics(
        hashed.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        ),
        n_bytes=F.zeroifnull(F.sum(F.octet_length("text"))),
    )
    doc_digests = materialize(hashed.drop("text"))
    release_materialized(hashed)
    doc_anchors = materialize(
        compute_prefix_anchors(Corpus(distinct, metrics["n_bytes"]), similarity)
    )
    component_lookup = Lookup(_find_anchor_components(doc_anchors), ["doc_id"])
    members = (
        component_lookup.attach_for_reuse(distinct)
        .dropna(subset="component")
        .select(
            F.col("component").cast("string").alias("region"),
            F.lit(WHOLE).alias("side"),
            *("doc_id", "copies", "text"),
            (F.col("n_shingles") + _TEXT_LOAD).alias("load"),
            F.lit(float("inf")).alias("parent_pairs"),
        )
    )
    wave_load = max(
        corpus.n_bytes // _WAVE_BYTES_PER_SHINGLE, _MIN_WAVE_LOADS * capacity
    )
    links = _join_regions(members, similarity, count_links, capacity, wave_load)

    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    link_counts = _assign_components(link_counts, links.select("doc_id", "root"))
    min_ids = Lookup(
        link_counts.groupBy("component").agg(F.min("doc_id").alias("least")),
        ["component"],
    )
    texts = distinct.join(doc_anchors, "doc_id").join(
        min_ids.attach(link_counts), "doc_id", "left"
    )
    has_words = F.col("n_shingles") > 0
    text_clusters = texts.select(
        "digest",
        "n_shingles",
        F.when(has_words, F.coalesce("least", "doc_id")).alias("least"),
        F.when(has_words, F.zeroifnull("n_links") + F.col("copies") - 1).alias(
            "n_links"
        ),
    )
    return isolated, Lookup(text_clusters, ["digest"]).attach(doc_digests).select(
        "doc_id",
        "n_shingles",
        F.coalesce("least", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _find_anchor_components(doc_anchors: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component for texts with anchors, linked by shared anchors."""
    postings = doc_anchors.select("doc_id", F.explode("anchors").alias("anchor"))
    anchor_stats = postings.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    shared_anchors = Lookup(anchor_stats.filter("n > 1").drop("n"), ["anchor"])
    texts = doc_anchors.filter(F.size("anchors") > 0).drop("anchors")
    return _assign_components(
        texts, shared_anchors.attach(postings).select("doc_id", "first")
    ).drop("node")


def _assign_components(docs: DataFrame, edges: DataFrame) -> DataFrame:
    return with_connected_components(
        docs.withColumn("node", F.col("doc_id")), edges.toDF("a", "b")
    )


def _join_regions(
    members: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    capacity: int,
    wave_load: int,
) -> DataFrame:
    """Join each region and return its connectivity and link counts as doc_id, root and n_links."""
    links, tiles, total_load = [], [], 0
    while True:
        region_stats = _compute_region_stats(members, capacity)
        with_stats = region_stats.attach(members)
        tiles.append(_tile_regions(with_stats.filter(~F.col("splits"))))
        total_load += region_stats.measured["tiled_load"]
        if not region_stats.measured["n_split"]:
            break
        assignments = materialize(
            _split_by_pivots(with_stats.filter("splits"), similarity, count_links)
        )
        links.append(assignments.select("doc_id", "root", "n_links"))
        members = assignments.withColumn("place", F.explode("places")).select(
            F.concat_ws("/", "region", "place.region").alias("region"),
            *("place.side", "doc_id", "copies", "text", "load"),
            F.col("n_pairs").alias("parent_pairs"),
        )

    def join_bucket(table: pa.Table) -> pa.Table:
        rows = table.sort_by("region")
        region_join = RegionJoin(rows, similarity, count_links)
        sides = rows["side"].to_numpy()
        region_starts = np.flatnonzero(is_run_start(rows["region"].to_numpy()))
        for start, stop in pairwise([*region_starts, len(rows)]):
            region_join.join(np.arange(start, stop), sides[start:stop])
        return region_join.links()

    # Most regions contain only two or three texts, so bucket them to reduce Python UDF calls.
    bucket_id = F.pmod(F.xxhash64("region"), F.lit(4 * total_load // capacity + 1))
    bucketed = reduce(DataFrame.union, tiles).withColumn("bundle", bucket_id)
    n_waves = max(math.ceil(total_load / wave_load), 1)
    for wave in range(n_waves):
        buckets = bucketed.filter(F.col("bundle") % n_waves == wave).groupBy("bundle")
        grouped_links = buckets.applyInArrow(join_bucket, _LINKS).groupBy(
            "doc_id", "root"
        )
        links.append(materialize(grouped_links.agg(F.sum("n_links").alias("n_links"))))
    return reduce(DataFrame.union, links)


def _compute_region_stats(members: DataFrame, capacity: int) -> Lookup:
    """Compute per-side partition counts and a split flag for each region with candidate pairs.

    A region is split again only if it has at most half its parent's pairs, which limits the depth.
    """
    on_left = F.col("side") != RIGHT
    on_right = F.col("side") != LEFT
    sizes = members.groupBy("region").agg(
        F.sum(F.when(on_left, F.col("load"))).alias("left_load"),
        F.sum(F.when(on_right, F.col("load"))).alias("right_load"),
        F.count_if(on_left).alias("left_texts"),
        F.count_if(on_right).alias("right_texts"),
        F.bool_and(on_left & on_right).alias("is_whole"),
        F.max("parent_pairs").alias("parent_pairs"),
    )
    left = F.col("left_texts").cast("double")
    right = F.col("right_texts")
    n_pairs = F.when(F.col("is_whole"), left * (right - 1) / 2).otherwise(left * right)
    n_left, n_right = (
        F.least(F.ceil(F.col(f"{side}_load") / capacity), f"{side}_texts")
        for side in ("left", "right")
    )
    should_split = (F.least(n_left, n_right) > 1) & (
        2 * n_pairs <= F.col("parent_pairs")
    )
    regions = sizes.filter(n_pairs > 0).select(
        "region",
        n_pairs.alias("n_pairs"),
        n_left.alias("n_left"),
        n_right.alias("n_right"),
        should_split.alias("splits"),
        (F.col("left_load") * n_right + F.col("right_load") * n_left).alias(
            "tiled_load"
        ),
    )
    tiled_load = F.zeroifnull(F.sum(F.when(~F.col("splits"), F.col("tiled_load"))))
    return Lookup(
        regions, ["region"], n_split=F.count_if("splits"), tiled_load=tiled_load
    )


def _split_by_pivots(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Split large regions by one level, cogrouping each chunk with its region's pivots."""
    n_chunks = F.col("n_left") + F.col("n_right")
    sample_window = Window.partitionBy("region").orderBy(
        F.xxhash64("doc_id", "region"), "doc_id"
    )
    pivots = members.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= N_PIVOTS
    )
    pivots = pivots.drop("draw").withColumn("chunk", _explode_partition_ids(n_chunks))
    chunks = members.withColumn("chunk", _hash_partition_id(n_chunks))
    passthrough_columns = ("region", "copies", "text", "load", "n_pairs")

    def split_chunk(chunk: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        rows = pa.concat_tables(
            [chunk, pivot_rows.sort_by("doc_id")], promote_options="permissive"
        )
        region_join = RegionJoin(rows, similarity, count_links)
        sides = rows["side"].to_numpy()
        chunk_idx, pivot_idx = np.split(np.arange(len(rows)), [len(chunk)])
        assignments = region_join.step(
            chunk_idx, sides[chunk_idx], pivot_idx, sides[pivot_idx]
        )
        offsets = np.searchsorted(assignments.rows, np.arange(len(rows) + 1)).astype(
            np.int32
        )
        fields = [
            assignments.regions.astype(np.int32),
            assignments.sides.astype(np.int32),
        ]
        assignment_structs = pa.StructArray.from_arrays(fields, ["region", "side"])
        assignment_lists = pa.ListArray.from_arrays(offsets, assignment_structs)
        links = region_join.links().append_column("places", assignment_lists)
        return reduce(
            lambda table, name: table.append_column(name, rows[name]),
            passthrough_columns,
            links,
        )

    # Re-alias the columns so each side has distinct attributes, which Spark needs to prune correctly.
    groups = [
        side.toDF(*side.columns).groupBy("region", "chunk") for side in (chunks, pivots)
    ]
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(
            split_chunk,
            f"{_LINKS}, places array<struct<region: int, side: int>>, "
            "region string, copies bigint, text string, load bigint, n_pairs double",
        )
    )


def _tile_regions(members: DataFrame) -> DataFrame:
    """Split each side of a region into task-sized partitions, with one tile per partition pair."""
    side = F.col("side")
    own = F.col("own")
    other = F.col("other")
    n_own = F.when(side == RIGHT, F.col("n_right")).otherwise(F.col("n_left"))
    n_other = F.col("n_left") + F.col("n_right") - n_own
    replicated = members.withColumn("own", _hash_partition_id(n_own)).withColumn(
        "other", _explode_partition_ids(n_other)
    )
    new_side = (
        F.when(side != WHOLE, side).when(own < other, LEFT).when(own > other, RIGHT)
    )
    tile = F.when(side == RIGHT, F.array(other, own)).otherwise(F.array(own, other))
    return replicated.withColumn("side", new_side.otherwise(WHOLE)).select(
        F.concat("region", tile.cast("string")).alias("region"),
        "side",
        "doc_id",
        "copies",
        "text",
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("region", "doc_id"), n_partitions)


def _explode_partition_ids(n_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n_partitions - 1))
