"""Train/holdout splitting and sampling of labelled documents for classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from reelkin.llm.batches import select_id_and_text
from reelkin.operators.frames import union_all
from reelkin.sources.scratch import materialize

N_FOLDS = 5


class LabelledSample(NamedTuple):
    """Sampled `rows` (`doc_id`, `label`, `text`) and `share_of_ones`, the positive rate over all labelled documents."""

    rows: DataFrame
    share_of_ones: float


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout fold, the 20% excluded from training. Null ids are not held out."""
    return expr(f"crc32(binary(string(doc_id))) % {N_FOLDS} <=> 0 AS held_out")


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and the given column, aliased as `label`, for the rows that are not held out."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows_per_label: int
) -> LabelledSample:
    """Take a stratified sample of whole documents with label 0 or 1, selected by a hash of `doc_id`.

    Other labels, including null, are ignored, as are documents with conflicting labels. No id is sampled twice.
    """
    texts = select_id_and_text(docs)
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    consistent = mean_labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    matched = materialize(
        consistent.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = union_all(
        matched.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows_per_label)
        for label in (0, 1)
    )
    rows = (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return LabelledSample(rows, matched.agg(avg("label")).first()[0] or 0.0)
