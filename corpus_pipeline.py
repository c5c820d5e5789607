"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Every stage handles empty tables, null values,
duplicate rows and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.decontamination import drop_contaminated, split_questions_and_answers
from starhouse.llm.mixing import assign_weights_round_robin, mix_sources
from starhouse.llm.quality import drop_low_quality
from starhouse.llm.queries import SOURCE_WEIGHTS
from starhouse.llm.secret_scan import redact_secrets
from starhouse.llm.simhash import drop_near_duplicates
from starhouse.sources.inputs import Inputs
from starhouse.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source.

    Null text is treated as too short.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Documents with no words are kept."""
    return drop_contaminated(
        docs,
        split_questions_and_answers(Inputs(spark, sf_dir).read_as_stored("benchmark")),
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix blocks and their documents by shard and slot. Documents with no words are excluded."""
    return mix_sources(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS)).blocks


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the final stage's result.

    Each stage's result is written as Parquet to a new subdirectory of ``output`` and read back.
    ``output`` defaults to a temporary directory.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = Inputs(spark, sf_dir).read_as_stored("documents")
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(f"{output}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate(),
        arguments.source,
        arguments.output,
    )
