"""Corpus pipeline: filter and deduplicate raw documents, then compute their sequence packing layout.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <new output folder>

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables. Every stage except
the last is a filter that returns its input rows unchanged and preserves all columns, regardless of their names.

All stages treat null text as an empty string, never truncate text, and return no rows for empty input. The classifiers
keep or drop duplicate rows together. The dedup stages keep one row per duplicate group, breaking ties by lowest id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.exact_dedup import drop_exact_duplicates
from reelkin.llm.jaccard_join import drop_jaccard_duplicates
from reelkin.llm.quality import drop_low_quality
from reelkin.llm.queries import packing_layout
from reelkin.llm.tables import (
    entry_point,
    train_quality_model,
    read_table,
    train_toxicity_model,
)
from reelkin.llm.toxicity import drop_toxic
from reelkin.session import build_session
from reelkin.sources.scratch import materialize_steps


@entry_point
def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


@entry_point
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


@entry_point
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


@entry_point
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using an 80% Jaccard similarity threshold on five-word shingles."""
    return drop_jaccard_duplicates(docs)


@entry_point
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 1,024-token training sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("reelkin-corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
