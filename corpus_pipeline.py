"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve the input columns, including any extra ones.

Every stage processes the full text and returns an empty DataFrame for empty input. Null and empty
texts fail the quality rules. If passed directly to a later stage, they match no duplicates, are
left unchanged, are excluded from the mix and are packed as just the end token ID. Deduplication and
mixing drop rows with a null ID and count rows with the same ID once; the other stages process each
row independently. Deduplication keeps the document with the lowest ID.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapwright.llm.corpus import read_table
from gapwright.llm.jaccard_join import drop_near_duplicates
from gapwright.llm.mixing import Mix
from gapwright.llm.packing import explode_pieces, pack_examples
from gapwright.llm.quality_rules import filter_by_quality_rules
from gapwright.llm.queries import TOKENIZER, TRAINING_MIX
from gapwright.llm.surrogates import replace_personal_data, get_surrogate_key
from gapwright.llm.tokenizing import resolve_tokenizer_path
from gapwright.storage.workspace import release_materialized, materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents."""
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with surrogate values."""
    return replace_personal_data(docs, get_surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return Mix(docs, TRAINING_MIX).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs and sequence position."""
    return explode_pieces(pack_examples(docs, resolve_tokenizer_path(TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", pseudonymise),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's materialized input and intermediate data are released once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
