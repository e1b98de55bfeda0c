"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled and concatenated once per epoch, then split into blocks with a
fixed word count. A golden-ratio sequence assigns each slot to a source, so any contiguous range of
slots approximates the overall proportions. A source's n-th slot receives its n-th block.

Scheduling shuffles only IDs and sizes; texts are shuffled only to produce the ordered output. Each
source is distributed across all tasks, and the implementation uses only Spark SQL.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.splits import DEFAULT_SEED
from gapwright.functions.sql import constant_array
from gapwright.llm.corpus import Corpus, get_shuffle_partitions, with_new_text
from gapwright.llm.expressions import floor_div, text_or_empty, word_count
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import spread
from gapwright.storage.workspace import materialize

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

# Cell size used to turn the range join between points and source intervals into an equi-join.
_CELL_POINTS = 32
_RUN_CELLS = 2**14


@dataclass(frozen=True)
class MixPlan:
    """Configuration for the size of the mix and its source proportions."""

    # Assigned to sources in code point order, nulls last, cycling through the weights as needed.
    weights: Sequence[float] = (1.0,)
    # Output size as a multiple of the total input word count.
    scale: float = 1.0
    # Maximum passes over a source. Any shortfall is redistributed to the other sources by weight.
    max_epochs: float = 1.0
    block_words: int = 1024
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if min(*self.weights, self.scale, self.max_epochs, self.block_words) <= 0:
            raise ValueError(
                "weights, scale, max_epochs and block_words must be positive"
            )


class Mix:
    """A weighted mix of ``docs``, which must have doc_id, text and source columns.

    ``pieces`` is the schedule. Each row places ``n_words`` words of ``doc_id``, starting at
    ``first_word``, at word ``offset`` of the block in ``slot``, for the source's ``epoch``. Each
    source contributes exactly its rounded target word count, so only its last block can be partial.

    The result depends on the rows and the seed, but not on row order. A null source is treated as
    its own source. Documents with null text or no words are never sampled, and long documents span
    multiple blocks. IDs and duplicate rows are handled as in ``Corpus.of``, and other columns may
    have any name. Empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, plan: MixPlan = MixPlan()):
        self._rows = Corpus.of(docs).rows
        self._block_words = plan.block_words
        size = word_count(text_or_empty()).alias("size")
        self._sizes = materialize(self._rows.select("doc_id", "source", size))
        self._sources = Lookup(
            compute_source_targets(self._sizes, plan),
            ["source"],
            match_nulls=True,
            n_slots=F.zeroifnull(F.sum("n_blocks")),
        )
        slots = _build_schedule(self._sources.table, self._sources.measured["n_slots"])
        blocks = _split_into_blocks(self._sources.attach(self._sizes), plan)
        self.pieces = blocks.join(slots, ["source_number", "block"]).select(
            "slot",
            "offset",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
            "size",
        )

    def account(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled across all epochs.

        ``first_slot`` is the first slot containing the document, or null if it is never sampled.
        """
        usage = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self._sources.attach(self._sizes).join(usage, "doc_id", "left")
        filled = joined.withColumn("taken", F.zeroifnull("taken"))
        return filled.select(
            "doc_id", "size", "source_size", "target", "taken", "first_slot"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per occurrence in the mix; a source's last may be truncated.

        The output is range-partitioned and sorted by each occurrence's starting slot and offset.
        """
        position = F.col("slot") * self._block_words + F.col("offset")
        occurrences = self.pieces.groupBy("doc_id", "epoch", "size").agg(
            F.sum("n_words").alias("n_words"), F.min(position).alias("place")
        )
        rows = self._rows.select("doc_id", F.struct("*").alias("row")).join(
            occurrences, "doc_id"
        )
        rows = rows.orderBy("place")
        spaced_words = F.split("row.text", r"(?<=\S)(?=\s)")
        prefix = F.array_join(
            F.slice(spaced_words, 1, F.col("n_words").cast("int")), ""
        )
        text = F.when(F.col("n_words") < F.col("size"), prefix).otherwise(
            F.col("row.text")
        )
        sampled = rows.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )
        return with_new_text(sampled, F.col("text"))


def compute_source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Compute source_number, source_size, target, n_blocks and first_point for each source.

    The windows process only one row per source. Targets are allocated by water-filling: sources
    saturate in order of limit / weight. If the first k are saturated, the others share the remaining
    words at a common level of words per unit weight. The final level is the maximum over all k.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    source_number = F.row_number().over(name_window) - 1
    weight = F.get(
        constant_array(plan.weights, "double"), source_number % len(plan.weights)
    )
    limit = F.col("source_size") * float(plan.max_epochs)
    weighted = totals.withColumns(
        {"source_number": source_number, "weight": weight, "limit": limit}
    )

    saturation_window = Window.orderBy(
        F.col("limit") / F.col("weight"), "source_number"
    )
    cumulative_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    global_window = Window.partitionBy()

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(cumulative_window) - F.col(column)

    remaining_words = float(plan.scale) * F.sum("source_size").over(
        global_window
    ) - sum_preceding("limit")
    remaining_weight = F.greatest(
        F.sum("weight").over(global_window) - sum_preceding("weight"), "weight"
    )
    with_levels = weighted.withColumn("level", remaining_words / remaining_weight)
    target = F.least("limit", F.max("level").over(global_window) * F.col("weight"))
    targets = with_levels.select(
        "source", "source_number", "source_size", target.alias("target")
    )

    n_blocks = floor_div(_quota() + (plan.block_words - 1), plan.block_words)
    first_point = F.sum(n_blocks).over(Window.orderBy("source_number")) - n_blocks
    return targets.withColumns({"n_blocks": n_blocks, "first_point": first_point})


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride coprime to ``n_slots`` and close to ``n_slots`` divided by the golden ratio.

    A coprime stride visits every point below ``n_slots`` exactly once. Among nearby candidates, the
    one with the smallest sum of continued fraction terms distributes the points most evenly.
    """

    def score_discrepancy(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 100), ideal + 101), key=lambda stride: abs(stride - ideal)
    )
    return min(candidates, key=score_discrepancy)


def _quota() -> Column:
    return F.round("target").cast("bigint")


def _build_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each slot a source_number and a zero-based ``block`` index within that source."""
    spark = sources.sparkSession
    slot = F.col("slot")
    point = F.col("point")
    permuted_slot = (
        slot.cast("decimal(18,0)") * golden_ratio_stride(n_slots) % max(n_slots, 1)
    )
    points = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("point", permuted_slot.cast("bigint"))
    )
    first = F.col("first_point")
    last = F.col("first_point") + F.col("n_blocks") - 1
    first_cell = floor_div(first, _CELL_POINTS)
    last_cell = floor_div(last, _CELL_POINTS)
    # Split the cells into runs so that a large source is exploded across multiple tasks.
    runs = sources.filter(F.col("n_blocks") > 0).withColumn(
        "run",
        F.explode(F.sequence(first_cell, last_cell, F.lit(_RUN_CELLS).cast("bigint"))),
    )
    cells = F.sequence("run", F.least(F.col("run") + (_RUN_CELLS - 1), last_cell))
    intervals = spread(runs, ["run"]).withColumn("cell", F.explode(cells))
    candidates = points.withColumn("cell", floor_div(point, _CELL_POINTS)).join(
        intervals.hint("shuffle_hash"), "cell"
    )
    slots_per_slice = n_slots // get_shuffle_partitions(spark) + 1
    assigned = candidates.filter(point.between(first, last)).select(
        "slot",
        "source_number",
        floor_div(slot, slots_per_slice).alias("slice"),
        F.lit(1).alias("size"),
    )
    ranked = _with_start_offsets(assigned, ["slot"])
    return ranked.select("slot", "source_number", F.col("start").alias("block"))


def _split_into_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Split documents at their source's block boundaries, stopping at the source's target."""
    size, start = F.col("size"), F.col("start")
    last_epoch = F.call_function("div", _quota() - 1, F.col("source_size"))
    repeated = documents.filter((size > 0) & (_quota() > 0)).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int")))
    )
    # Slices are ranges of the sort key, so the order does not depend on the number of slices.
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(plan.seed), "epoch", "doc_id"), 2)
    n_slices = get_shuffle_partitions(documents.sparkSession)
    slice_id = F.col("epoch") * n_slices + floor_div(sort_key, 2**62 // n_slices + 1)
    keyed = repeated.withColumns({"draw": sort_key, "slice": slice_id})
    with_offsets = _with_start_offsets(keyed, ["draw", "doc_id"]).filter(
        start < _quota()
    )

    end = F.least(start + size, _quota())
    blocks = F.sequence(
        floor_div(start, plan.block_words), floor_div(end - 1, plan.block_words)
    )
    block_start = F.col("block") * plan.block_words
    piece_start = F.greatest(start, block_start)
    return with_offsets.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - start,
            "n_words": F.least(end, block_start + plan.block_words) - piece_start,
        }
    )


def _with_start_offsets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``start``, the exclusive running sum of ``size`` per source, by ``slice`` and ``order_by``.

    Rows are sorted within each slice, and only slice totals are accumulated across a whole source.
    """
    partition_keys = ["source_number", "slice"]
    totals = df.groupBy(*partition_keys).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy("source_number").orderBy("slice")
    )
    slice_starts = totals.select(
        *partition_keys, (running_total - F.col("size")).alias("start")
    )
    local_offset = F.sum("size").over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    ) - F.col("size")
    return df.join(slice_starts.hint("merge"), partition_keys).withColumn(
        "start", F.col("start") + local_offset
    )
