"""PII pseudonymization with keyed surrogates that preserve type, gender, script and format.

Each surrogate is generated from a keyed digest of the original value, so it is consistent across
occurrences. Spark checks candidate surrogates for the whole corpus against each other and against
all real values, and regenerates those that collide. Only these overrides are joined back to the
documents. No value is shuffled or stored in plaintext.
"""

import hmac
import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.errors import GapwrightError
from gapwright.llm.arrays import slice_batches
from gapwright.llm.corpus import with_new_text
from gapwright.llm.entities import (
    PII_PREFILTER_PATTERN,
    Mention,
    generate_surrogate,
    find_mentions,
    build_given_name_mapping,
)
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import union_tables
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Spark redacts properties with "secret" in their name from its logs.
SECRET_CONF_KEY = "spark.gapwright.llm.surrogateSecret"
_INSECURE_DEFAULT_KEY = "public"
_MAX_ATTEMPTS = 64
_BATCH_BYTES = 2**23

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_REWRITTEN_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("surrogates", pa.list_(_SPAN_TYPE))]
)


class SurrogatesExhaustedError(GapwrightError):
    """Raised when a corpus has too many values of a fixed format to find an unused surrogate."""


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, or a public default suitable only for testing."""
    if (
        key := spark.conf.get(SECRET_CONF_KEY, _INSECURE_DEFAULT_KEY)
    ) == _INSECURE_DEFAULT_KEY:
        log.warning(
            "set %s: with the public key, anyone can test a guess at a value",
            SECRET_CONF_KEY,
        )
    return key.encode()


def replace_personal_data(
    docs: DataFrame, key: bytes, spans: str | None = None
) -> DataFrame:
    """Replace every value that ``find_mentions`` detects in ``text`` with a surrogate.

    Equal values get the same surrogate regardless of formatting, and distinct values get distinct
    surrogates. No surrogate matches a real value in the corpus, except for given names, which are
    permuted among themselves. If ``spans`` is set, that column receives the (kind, start, end) of
    each surrogate in the new text.

    All rows are preserved, including duplicates, and no id is required. Texts without PII,
    including null and empty ones, are unchanged. Other columns are also unchanged, except that
    ``n_chars`` is recomputed.
    """
    generator = _SurrogateGenerator(key)
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").dropna()
    mentions = materialize(
        texts.mapInArrow(
            generator.mention_batches, "text_hash bigint, entity string, form string"
        )
    )
    attempts = _resolve_collisions(
        mentions.select("entity", "form").distinct(), generator
    )
    retries = Lookup(attempts.filter(F.col("attempt") > 0), ["entity"])
    retries_by_text = (
        retries.attach(mentions).dropna(subset="attempt").groupBy("text_hash")
    )
    attempts_json = F.to_json(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt")))
    )
    overrides = Lookup(
        retries_by_text.agg(attempts_json.alias("attempts")), ["text_hash"]
    )

    @F.arrow_udf(
        "text string, surrogates array<struct<kind: string, start: int, end: int>>"
    )
    def rewrite_texts(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        return generator.rewrite_all(texts, attempts)

    rows = overrides.attach(
        docs.select(F.struct("*").alias("row")), on=[F.xxhash64("row.text")]
    )
    row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    if spans:
        row = row.withField(spans, F.coalesce("new.surrogates", F.array()))
    updated = rows.withColumn("new", rewrite_texts("row.text", "attempts")).select(
        row.alias("row")
    )
    return with_new_text(updated.select("row.*"), F.col("text"))


@dataclass(frozen=True)
class _SurrogateGenerator:
    """Generates surrogates from a secret key. An entity is the HMAC of a canonical value."""

    key: bytes = field(repr=False)

    def digest(self, *parts: object) -> str:
        return hmac.digest(self.key, "\t".join(map(str, parts)).encode(), "sha256")[
            :16
        ].hex()

    def stand_in(self, entity: str, form: str, attempt: int) -> str:
        return generate_surrogate(
            form, Random(int(self.digest(entity, attempt), 16)), attempt
        )

    def claim(self, entity: str, form: str, attempt: int) -> str:
        """Return the entity digest that this attempt's surrogate would have as a real value."""
        return self.digest(
            form.partition("\t")[0], self.stand_in(entity, form, attempt)
        )

    def mention_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES):
            hashes = batch["text_hash"].to_pylist()
            rows = {
                (
                    hashes[row],
                    self.digest(mention.kind, mention.canonical),
                    mention.form,
                )
                for row, _, mentions in _mentions_by_row(batch["text"])
                for mention in mentions
                if mention.kind != "given_name"
            }
            if rows:
                columns = [pa.array(column) for column in zip(*rows)]
                yield pa.record_batch(columns, ["text_hash", "entity", "form"])

    def rewrite_all(self, texts: pa.Array, attempts: pa.Array) -> pa.Array:
        """Return each rewritten text with its surrogate spans, or null if it has no mentions."""
        given_names = build_given_name_mapping(
            Random(int(self.digest("given names"), 16))
        )
        given_names |= {
            name.upper(): replacement for name, replacement in given_names.items()
        }
        results: list[dict | None] = [None] * len(texts)
        for row, text, mentions in _mentions_by_row(texts):
            overrides = json.loads(attempts[row].as_py() or "{}")
            parts, spans, read_pos, write_pos = [], [], 0, 0
            for mention in mentions:
                if mention.kind == "given_name":
                    surrogate = given_names[mention.written.upper()]
                else:
                    entity = self.digest(mention.kind, mention.canonical)
                    surrogate = self.stand_in(
                        entity, mention.form, overrides.get(entity, 0)
                    )
                parts += [text[read_pos : mention.start], mention.rewritten(surrogate)]
                start = write_pos + mention.start - read_pos
                read_pos = mention.start + len(mention.written)
                write_pos = start + len(parts[-1])
                spans.append({"kind": mention.kind, "start": start, "end": write_pos})
            results[row] = {
                "text": "".join([*parts, text[read_pos:]]),
                "surrogates": spans,
            }
        return pa.array(results, _REWRITTEN_TEXT_TYPE)


def _mentions_by_row(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    may_contain_pii = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(
        False
    )
    for row in np.flatnonzero(may_contain_pii).tolist():
        text = texts[row].as_py()
        if mentions := find_mentions(text):
            yield row, text, mentions


def _resolve_collisions(
    entities: DataFrame, generator: _SurrogateGenerator
) -> DataFrame:
    """Return each entity's first attempt that collides with no real value or assigned surrogate.

    Each iteration materializes only its own candidates. Once few retries remain, previously
    reserved values are only scanned, not shuffled.
    """

    @F.arrow_udf("string")
    def hash_candidates(
        entities: pa.Array, forms: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (entities, forms, attempts))
        return pa.array(map(generator.claim, *columns), pa.string())

    pending = materialize(entities)
    accepted = []
    is_rejected = F.col("loses")
    reserved = pending.select(F.col("entity").alias("claim"))
    # Reserved values have a null entity, so they rank ahead of every new candidate.
    rank = F.row_number().over(
        Window.partitionBy("claim").orderBy(F.asc_nulls_first("entity"))
    )
    for attempt in range(_MAX_ATTEMPTS):
        candidate_digest = hash_candidates("entity", "form", F.lit(attempt))
        candidates = Lookup(pending.withColumn("claim", candidate_digest), ["entity"])
        reserved_to_check = reserved
        if accepted and candidates.is_small:
            reserved_to_check = reserved.join(
                F.broadcast(candidates.table), "claim", "left_semi"
            )
        combined = candidates.table.unionByName(
            reserved_to_check, allowMissingColumns=True
        )
        checked, metrics = materialize_with_metrics(
            combined.withColumn("loses", rank > 1).dropna(subset="entity"),
            n_lost=F.count_if(is_rejected),
        )
        release_materialized(candidates.table)
        accepted.append(
            checked.filter(~is_rejected).withColumn("attempt", F.lit(attempt))
        )
        if not metrics["n_lost"]:
            return union_tables(accepted).select("entity", "attempt")
        reserved = reserved.union(accepted[-1].select("claim"))
        pending = checked.filter(is_rejected).select("entity", "form")
    raise SurrogatesExhaustedError(
        f"{metrics['n_lost']} values collide after {_MAX_ATTEMPTS} draws"
    )
