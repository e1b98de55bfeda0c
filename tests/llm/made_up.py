"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.storage.workspace import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row document host size count bucket chunk key bytes start end slot epoch region side digest
    least features strength quality kept frequent n_words attempts new part range code length target
""".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, some accented. Different seeds share words only by chance."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("aeioubdgklmnrsté", k=rng.randint(2, 11)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_chars))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column to ``df`` for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("theirs")))
