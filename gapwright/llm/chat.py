"""Format conversations as training texts with a loss mask, and parse them back.

Spark sorts the turns. Rendering each batch is then vectorised: offsets are computed from the
segment lengths, and markers, roles and texts are scattered into a single buffer.
"""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.llm.arrays import (
    lengths_to_offsets,
    bytes_of,
    split_by_weight,
    is_run_start,
    concat_ranges,
)
from gapwright.llm.expressions import floor_div, let, text_or_empty
from gapwright.operators.lookup import Lookup

# Scatter indices take eight bytes per byte copied, so build them for this many bytes at a time.
_SCATTER_BYTES = 2**18

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opener``, role, newline, text, ``closer``, newline.

    Within roles and texts, ``escape`` is doubled and inserted after the first character of each
    marker, so content cannot open or close a turn. Newlines in a role are prefixed with ``escape``.
    """

    opener: str = "<turn>"
    closer: str = "</turn>"
    escape: str = "\\"
    loss_role: str = "assistant"

    def __post_init__(self):
        markers = (self.opener, self.closer)
        suffixes = self.opener[1:] + self.closer[1:]
        if len(self.escape) != 1 or self.escape in "".join(markers) + "\n":
            raise ValueError(
                "the escape must be one character that the template does not use"
            )
        if any(
            len(marker) < 2 or marker[0] in suffixes or "\n" in marker
            for marker in markers
        ):
            raise ValueError(
                "a marker must be one line, and start with a character used only so"
            )
        if self.opener.startswith(self.closer) or self.closer.startswith(self.opener):
            raise ValueError("neither marker may begin with the other")

    def escaped(self, texts: pa.Array) -> pa.Array:
        """Escape the turn markers and escape characters in ``texts``."""
        texts = pc.replace_substring(texts, self.escape, 2 * self.escape)
        for marker in (self.opener, self.closer):
            texts = pc.replace_substring(
                texts, marker, marker[0] + self.escape + marker[1:]
            )
        return texts

    def unescaped(self, text: Column) -> Column:
        """Unescape ``text``. This is the inverse of ``escaped``."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 2048
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans).

    ``loss_spans`` holds the (start, end) UTF-8 byte offsets of each text with the loss role.

    A conversation normally produces one row with a null part. One longer than ``max_turns`` is
    split at turn boundaries and distributed across tasks, regardless of turn numbering.
    Concatenate its rows in part order to get the full text. Split points may vary between runs.

    Null roles and texts become empty strings, and rows with a null conv_id form one conversation.
    Null turn numbers sort last, and ties are broken by role and text. Duplicate rows are kept and
    texts are never truncated. Other columns are ignored, and empty input produces no rows.
    """
    turns_df = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    counts_df = turns_df.groupBy("conv_id").count()
    oversized = Lookup(
        counts_df.filter(F.col("count") > max_turns), ["conv_id"], match_nulls=True
    )
    joined_df = oversized.attach(turns_df)
    is_oversized = F.isnotnull("count")
    unsplit_df = (
        joined_df.filter(~is_oversized)
        .repartition("conv_id")
        .sortWithinPartitions(*_turn_order())
    )
    split_df = _partition_turns(joined_df.filter(is_oversized).drop("count"), max_turns)

    def render(sorted_df: DataFrame) -> DataFrame:
        return sorted_df.select("conv_id", "part", "role", "text").mapInArrow(
            partial(_format_batches, template),
            "conv_id bigint, part bigint, text string, "
            "loss_spans array<struct<start: int, end: int>>",
        )

    return render(unsplit_df.withColumn("part", F.lit(None).cast("bigint"))).union(
        render(split_df)
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text into an array of its original (role, text) turns."""
    raw_turns = F.split(text, re.escape(template.closer + "\n"))
    escape = re.escape(template.escape)
    pattern = (
        f"(?s)^{re.escape(template.opener)}((?:[^{escape}\n]++|{escape}.)*+)\n(.*)"
    )

    def parse_turn(turn: Column) -> Column:
        role, content = (
            template.unescaped(F.regexp_extract(turn, pattern, i)) for i in (1, 2)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(F.filter(raw_turns, lambda turn: turn != ""), parse_turn)


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each span in the loss mask."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                data, span["start"] + 1, span["end"] - span["start"]
            )
            return template.unescaped(span_bytes.cast("string"))

        return F.transform(loss_spans, extract_span)

    return let(text.cast("binary"), extract_spans)


def audit_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted texts and compute counts and digests for each conversation.

    turns_sha256 covers role, newline, text, newline for every turn, and loss_sha256 covers the
    texts in the loss mask. Split conversations are hashed incrementally, one part at a time.
    """
    text, is_unsplit = F.col("text"), F.isnull("part")
    parsed_df = formatted.select(
        "conv_id",
        "part",
        parse_turns(text, template).alias("turns"),
        F.array_join(extract_loss_texts(text, F.col("loss_spans"), template), "").alias(
            "masked"
        ),
        F.length(text).cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )

    def hash_if_unsplit(content: Column) -> Column:
        return F.when(is_unsplit, F.sha2(content, 256)).otherwise(content)

    parts_df = parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        hash_if_unsplit(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        hash_if_unsplit(F.col("masked")).alias("loss_sha256"),
        "formatted_chars",
        "part",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(_digest_parts, _DIGEST_SCHEMA)


def _turn_order() -> list[Column | str]:
    return ["conv_id", F.asc_nulls_last("turn"), "role", "text"]


def _partition_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Range-partition and sort the turns, assigning at most ``max_turns`` to each ``part``.

    Duplicate rows are run-length encoded for the shuffle, so the sampled range boundaries can
    also fall between duplicates.
    """
    n_copies = F.col("count")
    run_offset = F.col("n_before")
    run_starts = F.sequence(F.lit(0), n_copies - 1, F.lit(max_turns))
    runs_df = (
        turns.groupBy(*turns.columns)
        .count()
        .withColumn("n_before", F.explode(run_starts))
    )
    sort_keys = [*_turn_order(), run_offset]
    sorted_df = runs_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    copies = F.sequence(F.lit(1), F.least(n_copies - run_offset, F.lit(max_turns)))
    exploded_df = sorted_df.withColumn("copy", F.explode(copies))
    return exploded_df.withColumn(
        "part", floor_div(F.monotonically_increasing_id(), max_turns)
    )


def _format_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Render each batch, buffering its last conversation in case the next batch continues it."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        turns = pa.concat_batches([*pending, batch])
        if last_start := np.flatnonzero(_is_part_start(turns))[-1]:
            yield _render_conversations(template, turns.slice(0, last_start))
        pending = [turns.slice(last_start)]
    yield from (_render_conversations(template, turns) for turns in pending)


def _is_part_start(turns: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the turns that start a new conversation or part."""
    keys = (
        pc.dictionary_encode(turns[name], "encode").indices
        for name in ("conv_id", "part")
    )
    return np.logical_or(*(is_run_start(key.to_numpy()) for key in keys))


def _render_conversations(
    template: ChatTemplate, turns: pa.RecordBatch
) -> pa.RecordBatch:
    roles = pc.replace_substring(
        template.escaped(turns["role"]), "\n", template.escape + "\n"
    )
    opener, separator, closer = (
        pa.repeat(marker, len(turns))
        for marker in (template.opener, "\n", template.closer + "\n")
    )
    contents = template.escaped(turns["text"])
    segments = list(map(bytes_of, (opener, roles, separator, contents, closer)))
    lengths = np.stack([np.diff(src_offsets) for _, src_offsets in segments], axis=1)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for (data, src_offsets), dst_offsets, sizes in zip(segments, starts.T, lengths.T):
        for lo, hi in split_by_weight(sizes, _SCATTER_BYTES):
            output[concat_ranges(dst_offsets[lo:hi], sizes[lo:hi])] = data[
                src_offsets[lo] : src_offsets[hi]
            ]

    is_start = _is_part_start(turns)
    part_starts = np.flatnonzero(is_start)
    text_offsets = np.append(starts[part_starts, 0], offsets[-1])
    texts = pa.LargeStringArray.from_buffers(
        len(part_starts), pa.py_buffer(text_offsets), buffer
    )

    is_loss_turn = pc.equal(turns["role"], template.loss_role).to_numpy(
        zero_copy_only=False
    )
    # A turn's text lies between the start offsets of its last two segments.
    spans = (starts[:, -2:] - text_offsets[np.cumsum(is_start) - 1, None])[
        is_loss_turn
    ].astype(np.int32)
    span_offsets = lengths_to_offsets(is_loss_turn)[
        np.append(part_starts, len(turns))
    ].astype(np.int32)
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_starts),
            "part": turns["part"].take(part_starts),
            "text": texts.cast(turns["text"].type),
            "loss_spans": pa.ListArray.from_arrays(
                span_offsets,
                pa.StructArray.from_arrays(list(spans.T.copy()), ["start", "end"]),
            ),
        }
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass unsplit conversations through, and aggregate each split conversation into one row."""
    counts = defaultdict(Counter)
    digests = defaultdict(lambda: defaultdict(hashlib.sha256))
    for batch in batches:
        is_unsplit = batch["part"].is_null()
        rows = batch.drop_columns("part")
        yield rows.filter(is_unsplit)
        for part in rows.filter(pc.invert(is_unsplit)).to_pylist():
            conv_id = part.pop("conv_id")
            for name in ("turns_sha256", "loss_sha256"):
                digests[conv_id][name].update(part.pop(name).encode())
            counts[conv_id].update(part)
    for conv_id, conv_digests in digests.items():
        row = {"conv_id": conv_id, **counts[conv_id]}
        row |= {name: digest.hexdigest() for name, digest in conv_digests.items()}
        yield pa.RecordBatch.from_pylist([row], rows.schema)
