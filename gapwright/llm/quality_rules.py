"""Rule-based quality filtering using document statistics and per-host boilerplate removal.

Menus, footers and licence lines recur across a host's documents. Normalised lines are hashed and
counted per host, frequent lines are removed, and documents with too little remaining content are
rejected. Lines are shuffled only as hashes; texts are shuffled only if their frequent-line lists
are too large to broadcast. Implemented entirely in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.llm.corpus import with_new_text
from gapwright.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    sorted_contains,
    binary_search_strides,
    text_or_empty,
    word_count,
    split_words,
)
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import alias_all
from gapwright.storage.workspace import release_materialized, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document-level and line-level quality checks."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Remove lines found in more than this many distinct texts of a host, regardless of host size.
    max_line_texts: int = 4
    # Reject a document if the content remaining after line removal is below either threshold.
    min_words_left: int = 25
    min_percent_left: int = 30


def evaluate_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, along with its quality results.

    The result columns are n_words, word_chars, n_symbols, n_dup_lines (non-blank lines that
    duplicate an earlier line), n_repeat_words (words in repeated trigrams), base_failed (too short
    or repetitive), n_lines_removed, n_words_left, clean_text, and kept (passes the base checks and
    has enough content after line removal).

    Line comparison normalises case, numbers and whitespace; blank lines are always kept. Identical
    texts count once, so duplicates do not inflate line frequencies. Null text is treated as empty
    and fails, long text is not truncated, and null hosts form a single group. Other columns may
    have any name and contain nulls. Empty input returns no rows.
    """
    df = docs.select(
        F.struct("*").alias("document"),
        F.col(host_col).alias("host"),
        text_or_empty().alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    text = F.col("text")
    stats = (
        find_frequent_lines(df, rules)
        .attach(df)
        .select(
            "document",
            # The generator blocks predicate pushdown, so filtering on ``kept`` recomputes nothing.
            F.inline(
                F.array(
                    F.struct(
                        *alias_all(
                            {
                                "own": _compute_text_stats(text),
                                "cut": _remove_frequent_lines(text, "frequent"),
                            }
                        )
                    )
                )
            ),
        )
    )
    n_words = F.col("n_words")
    n_left = n_words - F.col("n_words_removed")
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    low_content = (n_left < rules.min_words_left) | (
        100 * n_left < rules.min_percent_left * n_words
    )
    result_cols = {
        "n_words_left": n_left,
        "base_failed": base_failed,
        "kept": ~base_failed & ~low_content,
    }
    flattened = stats.select("document", "own.*", "cut.*")
    return flattened.withColumns(result_cols).drop("n_words_removed")


def filter_by_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows passing ``evaluate_quality_rules``, with the same columns and no frequent lines."""
    passed = evaluate_quality_rules(docs, host_col, rules).filter("kept")
    cleaned = passed.select(
        F.col("document").withField("text", F.col("clean_text")).alias("row")
    )
    return with_new_text(cleaned.select("row.*"), F.col("text"))


def find_frequent_lines(df: DataFrame, rules: QualityRules) -> Lookup:
    """Map ``host`` and ``text_hash`` to ``frequent``, the sorted hashes of the lines to remove.

    Each list contains only lines from its own text, so it does not grow with host size. Very
    common lines use partial aggregation, and the lookup handles these hot keys without task skew.
    """
    line_hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    text_lines = df.select(
        "host", "text_hash", F.explode_outer(line_hashes).alias("line")
    )
    text_lines = materialize(text_lines.dropna(subset="line").distinct())
    line_counts = text_lines.groupBy("host", "line").agg(F.count("*").alias("n_texts"))
    frequent_lines = line_counts.filter(F.col("n_texts") > rules.max_line_texts)
    line_lookup = Lookup(frequent_lines, ["host", "line"], match_nulls=True)
    lines_by_text = (
        line_lookup.attach(text_lines)
        .dropna(subset="n_texts")
        .groupBy("host", "text_hash")
    )
    hash_lists = lines_by_text.agg(
        F.sort_array(F.collect_list("line")).alias("frequent")
    )
    text_lookup = Lookup(hash_lists, ["host", "text_hash"], match_nulls=True)
    release_materialized(text_lines, line_lookup.table)
    return text_lookup


def _line_hash(line: Column) -> Column:
    """Return the hash of the normalised line, or null if the line is blank."""
    collapsed = F.trim(F.regexp_replace(F.lower(line), r"\s(?:\s+|(?<! ))", " "))
    normalised = F.regexp_replace(collapsed, "[0-9]+", "0")
    return F.when(line.rlike(WORD_PATTERN), F.xxhash64(normalised))


def _remove_frequent_lines(text: Column, frequent_col: str) -> Column:
    """Return a struct of the text without frequent lines, plus removed line and word counts."""
    frequent_hashes = F.col(frequent_col)

    def flag_lines(strides: Column) -> Column:
        def flag_line(line: Column) -> Column:
            is_frequent = let(
                _line_hash(line),
                lambda line_hash: sorted_contains(frequent_hashes, strides, line_hash),
            )
            return F.struct(line.alias("line"), is_frequent.alias("goes"))

        return F.transform(F.split(text, "\n"), flag_line)

    def remove_flagged(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: line["goes"])["line"]
        retained = F.filter(lines, lambda line: ~line["goes"])["line"]
        return F.struct(
            F.size(removed).cast("bigint").alias("n_lines_removed"),
            word_count(F.array_join(removed, " ")).alias("n_words_removed"),
            F.array_join(retained, "\n").alias("clean_text"),
        )

    return let(let(binary_search_strides(frequent_hashes), flag_lines), remove_flagged)


def _compute_text_stats(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, sorting by hash to make duplicates adjacent."""

    def hash_ngram(word: Column, index: Column) -> Column:
        next_words = (
            F.get(words, index + offset) for offset in range(1, _WINDOW_WORDS)
        )
        # N-grams truncated at the end of the text have unique lengths, so they match no others.
        return F.struct(F.xxhash64(word, *next_words).alias("hash"), index.alias("at"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def select_duplicates(hashes: Column) -> Column:
            def is_duplicate(_: Column, index: Column) -> Column:
                current = F.get(hashes, index)
                return (current == F.get(hashes, index - 1)) | (
                    current == F.get(hashes, index + 1)
                )

            return F.filter(ngrams["at"], is_duplicate)

        return F.sort_array(let(ngrams["hash"], select_duplicates))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

        return array_sum(F.transform(starts, count_new_words))

    return let(
        let(F.sort_array(F.transform(words, hash_ngram)), find_duplicate_starts),
        count_covered_words,
    )
