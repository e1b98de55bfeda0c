"""Tests for running a corpus query from the command line."""

from gapwright.llm.__main__ import main


def test_writes_output_under_query_name(spark, sample_dir, tmp_path):
    main(["formatted_conversations", "--input", sample_dir, "--output", str(tmp_path)])
    conv_ids_df = spark.read.parquet(f"{sample_dir}/conversations.parquet").select(
        "conv_id"
    )
    output_df = spark.read.parquet(f"{tmp_path}/formatted_conversations")
    assert output_df.count() == conv_ids_df.distinct().count()
