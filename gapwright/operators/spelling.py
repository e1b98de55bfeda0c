"""Exact matching of names within edit distance one or two, without an all-pairs comparison.

An edit inserts, deletes or replaces one code point, anywhere in the name.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.sql import constant_array
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import spread
from gapwright.session import map_concurrently
from gapwright.storage.workspace import materialize

MAX_EDITS = 2

# Change in name length ("gain") caused by a deletion, a substitution and an insertion.
_GAINS = (-1, 0, 1)

# Maximum number of candidates per signature that a name is compared with directly.
MAX_DIRECT_CANDIDATES = 32

# Masked text this short cannot be narrowed further, since the edits may affect every character.
_SHORT_CUT = MAX_EDITS


def one_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all distinct ``(node, name)`` rows one edit apart.

    Generates the single-character deletion variants of each name. Names with the same variant at
    the same position differ by one substitution, and a variant that is itself a name is one
    deletion away. Each such group is connected through one representative rather than pairwise.
    A group has at most one name per position and character, regardless of table size.

    Most names have no such neighbour, so variants are only generated for the ranges returned by
    ``_find_candidate_quarters``.
    """
    name, position = F.col("name"), F.col("position")
    # Position 0 yields the unmodified name.
    positions = F.array_prepend(F.sequence(F.col("start") + 1, "end"), 0)
    variant = F.concat(F.left(name, position - 1), F.substr(name, position + 1))
    # Replace each variant with a 128-bit digest to keep shuffle size linear in name length.
    digest = (
        F.xxhash64(F.lit(half), variant).alias(half) for half in ("upper", "lower")
    )
    variants = (
        _find_candidate_quarters(names)
        .withColumn("position", F.explode(positions))
        .select("node", "position", *digest)
    )
    window = Window.partitionBy("upper", "lower").orderBy("position")
    full_name_node = F.min(F.when(position == 0, F.col("node"))).over(window)
    min_peer_node = F.min("node").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    edges = variants.select("node", F.coalesce(full_name_node, min_peer_node)).toDF(
        "a", "b"
    )
    return edges.filter(F.col("a") != F.col("b"))


def nearest_names(
    queries: DataFrame, reference: DataFrame, max_direct: int = MAX_DIRECT_CANDIDATES
) -> DataFrame:
    """Match each query ``name`` to the nearest reference ``name`` within two edits.

    Returns name, nearest and n_edits. Ties go to the reference name that sorts first. Both tables
    are scanned more than once.

    A signature is a blocking key: the name with the segments containing its two edits masked out.
    Matching names must share one. Each reference name starts with three signatures, each retaining
    a third of it. Varying segments are split again only when more than ``max_direct`` reference
    names share a signature, as with a common prefix. Once those segments are short, their text is
    added to the join key with up to two characters deleted. A name therefore only fans out further
    when it resembles many others, and no match is missed.
    """
    index = _initial_edit_ranges(reference, gains=[0])
    probes = _initial_edit_ranges(
        spread(queries.select("name"), ["name"]), range(-MAX_EDITS, MAX_EDITS + 1)
    )
    # Join on a hash of the signature. Collisions only add pairs that are filtered out later.
    key = F.xxhash64("signature", "remainder").alias("key")
    needs_split = F.col("is_long").eqNullSafe(True)
    # Use few hash buckets to keep the shuffle small. Again, collisions only add candidate pairs.
    buckets = {i: F.pmod(F.hash(f"cut{i}"), 16) for i in (1, 2)}
    varies = {i: F.min(bucket) < F.max(bucket) for i, bucket in buckets.items()}
    n_varying = sum(
        F.when(varies[i], F.max(F.length(f"cut{i}"))).otherwise(0) for i in varies
    )
    counts = {"n_long": F.count_if(needs_split), "n_short": F.count_if(~needs_split)}
    candidate_dfs, probe_dfs = [], []
    while True:
        index, probes = _narrow_edit_ranges(index, gains=[0]), _narrow_edit_ranges(
            probes, _GAINS
        )
        block_stats = index.groupBy("signature").agg(
            (F.count("*") > max_direct).alias("crowded"),
            (n_varying > _SHORT_CUT).alias("is_long"),
            *(varies[i].alias(f"varies{i}") for i in varies),
        )
        large_blocks = Lookup(block_stats.filter("crowded"), ["signature"], **counts)
        index, probes = large_blocks.attach(index), large_blocks.attach(probes)

        if large_blocks.measured["n_short"]:
            # Names that differ only at deleted positions are equidistant, so keep the smallest.
            variants = _with_remainders(index.filter(F.col("crowded") & ~needs_split))
            common_text = _masked_text(varying=False)
            groups = variants.groupBy(
                key, "signature", common_text, "remainder", "first", "second"
            )
            candidate_dfs.append(
                groups.agg(F.min("name").alias("name")).select("key", "name")
            )
        candidate_dfs.append(
            _with_remainders(index.filter(F.isnull("crowded"))).select(key, "name")
        )
        probe_dfs.append(
            _with_remainders(probes.filter(~needs_split)).select(key, "name")
        )
        if not large_blocks.measured["n_long"]:
            break
        temp_columns = ("signature", "cut1", "cut2", "crowded", "is_long")
        pending = (
            rows.filter(needs_split).drop(*temp_columns) for rows in (index, probes)
        )
        index, probes = map_concurrently(reference.sparkSession, materialize, pending)

    # Spark cannot estimate the fan-out, so force a sort-merge join to prevent a broadcast.
    candidates = (
        reduce(DataFrame.union, candidate_dfs).toDF("key", "nearest").hint("merge")
    )
    pairs = reduce(DataFrame.union, probe_dfs).join(candidates, "key")
    scored = pairs.withColumn("n_edits", F.levenshtein("name", "nearest", MAX_EDITS))
    best = F.min(F.struct("n_edits", "nearest")).alias("best")
    best_matches = scored.filter(F.col("n_edits") >= 0).groupBy("name").agg(best)
    return best_matches.select("name", "best.nearest", "best.n_edits")


def _find_candidate_quarters(names: DataFrame) -> DataFrame:
    """Return the start and end of each quarter where the rest of the name matches another name.

    A single edit falls within one quarter. Each name is split as is, and again assuming an
    insertion in that quarter, so that it also matches names one character shorter.
    """
    name, quarter, gained, start, end = map(
        F.col, ("name", "quarter", "gained", "start", "end")
    )
    length = F.length(name) - gained
    bounds = {
        "start": (quarter * length / 4).cast("int"),
        "end": ((quarter + 1) * length / 4).cast("int") + gained,
    }
    quarters = (
        spread(names.select("node", "name"), ["name"])
        .withColumn("quarter", F.explode(F.lit([0, 1, 2, 3])))
        .withColumn("gained", F.explode(F.lit([0, 1])))
        .withColumns(bounds)
        .filter(start < end)
    )
    # A hash collision only adds a candidate quarter that produces no matches.
    block_key = F.xxhash64(
        length, quarter, F.left(name, start), F.substr(name, end + 1)
    )
    is_candidate = ((F.count("*") > 1) & (F.min(gained) == 0)).alias("contested")
    shared_keys = (
        quarters.groupBy(block_key.alias("rest")).agg(is_candidate).filter("contested")
    )
    return (
        Lookup(shared_keys, ["rest"])
        .attach(quarters, on=[block_key])
        .filter("contested")
    )


def _initial_edit_ranges(names: DataFrame, gains: Sequence[int]) -> DataFrame:
    """Return the reference name length and initial edit ranges per name and total length change.

    Ranges are offsets into the reference name and initially span all of it. While both edits
    share a segment, the entire length change is assigned to the second.
    """
    rows = names.select("name", F.explode(constant_array(gains, "int")).alias("gain2"))
    length = F.length("name") - F.col("gain2")
    bounds = {"start1": F.lit(0), "end1": length, "start2": F.lit(0), "end2": length}
    initial_state = {"gain1": F.lit(0), "varies1": F.lit(True), "varies2": F.lit(True)}
    return rows.withColumns({"length": length, **bounds, **initial_state}).filter(
        length >= 0
    )


def _narrow_edit_ranges(rows: DataFrame, gains: Sequence[int]) -> DataFrame:
    """Explode each row into its possible narrower edit ranges, adding signature, cut1 and cut2.

    Two edits in one segment leave a third of it intact. If that is the middle third, the edits get
    separate segments, and the first takes a length change from ``gains``. A segment with a single
    edit is halved if the names vary within it.
    """

    def build_splits(
        ranges1: list[tuple], ranges2: list[tuple], deltas: Sequence[int] = (0,)
    ) -> Column:
        """Combine edit ranges, in sixths of a segment, with the gain moved to the first edit."""
        fields = ("start1_at", "end1_at", "start2_at", "end2_at", "passed")
        structs = (
            dict(zip(fields, (*a, *b, c)))
            for a, b, c in product(ranges1, ranges2, deltas)
        )
        return constant_array(
            structs, f"struct<{', '.join(field + ': int' for field in fields)}>"
        )

    whole, halves = [(0, 6)], [(0, 3), (3, 6)]
    thirds = F.concat(
        build_splits([(0, 4)], [(0, 4)]),
        build_splits([(2, 6)], [(2, 6)]),
        build_splits([(0, 2)], [(4, 6)], gains),
    )
    are_disjoint = F.col("end1") <= F.col("start2")
    splits = (
        F.when(~are_disjoint, thirds)
        .when(~F.col("varies1"), build_splits(whole, halves))
        .when(~F.col("varies2"), build_splits(halves, whole))
        .otherwise(build_splits(halves, halves))
    )
    bounds = {
        f"{bound}{i}": F.expr(
            f"start{i} + int({bound}{i}_at * (end{i} - start{i}) / 6)"
        )
        for i in (1, 2)
        for bound in ("start", "end")
    }
    name = F.col("name")
    gain1 = F.col("gain1")
    gain2 = F.col("gain2")
    # Convert the ranges to offsets in this name. Edits sharing a segment have no text between them.
    start1 = F.col("start1")
    start2 = F.col("start2") + gain1
    end1 = F.least(F.col("end1") + gain1, start2)
    end2 = F.col("end2") + gain1 + gain2

    def slice_name(start: Column, end: Column) -> Column:
        return F.substr(name, start + 1, end - start)

    unmasked = (
        F.left(name, start1),
        slice_name(end1, start2),
        F.substr(name, end2 + 1),
    )
    return (
        rows.select("*", F.inline(splits))
        .withColumns(
            {
                **bounds,
                "gain1": gain1 + F.col("passed"),
                "gain2": gain2 - F.col("passed"),
            }
        )
        .filter((F.col("start1") == F.col("start2")) | gain2.isin(*_GAINS))
        .select(
            *("name", "length", "gain1", "gain2", *bounds),
            F.xxhash64("length", *bounds, *unmasked).alias("signature"),
            slice_name(start1, end1).alias("cut1"),
            slice_name(start2, end2).alias("cut2"),
        )
    )


def _masked_text(varying: bool) -> Column:
    """Concatenate either the varying or the constant masked segments of an oversized block."""
    parts = (F.when(F.col(f"varies{i}") == varying, F.col(f"cut{i}")) for i in (1, 2))
    return F.concat_ws("", *parts)


def _with_remainders(signatures: DataFrame) -> DataFrame:
    """Explode the varying text of oversized blocks into variants with up to two deletions.

    Rows in other blocks produce a single row with an empty remainder.
    """
    text = F.col("remainder")
    first = F.col("first")
    second = F.col("second")

    def delete_char(position: Column) -> Column:
        return F.concat(F.left(text, position - 1), F.substr(text, position + 1))

    return (
        signatures.withColumn("remainder", _masked_text(varying=True))
        .withColumn("second", F.explode(F.sequence(F.lit(0), F.length(text))))
        .withColumn("remainder", delete_char(second))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.greatest(second - 1, F.lit(0))))
        )
        .withColumn("remainder", delete_char(first))
    )
