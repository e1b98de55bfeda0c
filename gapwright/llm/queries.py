"""Queries that run the operators with production settings on a directory of tables.

Most summarise texts and ids as counts and digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.llm.chat import format_conversations
from gapwright.llm.corpus import read_table
from gapwright.llm.expressions import array_sum
from gapwright.llm.jaccard_join import cluster_near_duplicates
from gapwright.llm.mixing import Mix, MixPlan
from gapwright.llm.neighbours import VectorIndex
from gapwright.llm.packing import explode_pieces, pack_examples
from gapwright.llm.quality_ranking import rank_quality
from gapwright.llm.quality_rules import evaluate_quality_rules
from gapwright.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from gapwright.llm.suffix_dedup import remove_repeated_words, remove_repeated_bytes
from gapwright.llm.surrogates import replace_personal_data, get_surrogate_key
from gapwright.llm.tokenizing import resolve_tokenizer_path

TRAINING_MIX = MixPlan(weights=(3, 1, 2), scale=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts, kind:start:end spans and a hash of the rule-based spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = find_secrets(docs, RandomnessModel.train(generate_labelled_samples(docs)))

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    rule_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with the spans included in the training loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % every == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality using text statistics and per-source line frequencies."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_lines_removed", "n_words_left"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the surrogate spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, get_surrogate_key(spark), spans="spans")
    n_surrogates = F.size("spans").cast("bigint").alias("n_surrogates")
    return replaced.select(
        "doc_id", "text", n_surrogates, _format_spans(F.col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the ids from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    ranked = rank_quality(read_table(spark, data_dir, "documents"), train_labels)
    return ranked.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings repeated in the corpus and hash each remaining text.

    n_repeated_words counts the input words in repeated passages of at least 50 words. This
    includes passages that are retained because they are below the byte threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    n_words = array_sum(
        F.transform("removed", lambda span: span["end"] - span["start"])
    )
    word_stats = remove_repeated_words(docs).select(
        "doc_id", n_words.alias("n_repeated_words")
    )
    byte_stats = remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return byte_stats.join(word_stats, "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(pack_examples(docs, resolve_tokenizer_path(TOKENIZER))).drop(
        "input_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to ``TRAINING_MIX`` and return each document's share and first slot."""
    return Mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).account()


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
