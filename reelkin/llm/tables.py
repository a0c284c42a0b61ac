"""Read the tables in a corpus directory, train classifiers on its labels, and configure jobs that run over it."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.batches import SLICE_BYTES
from reelkin.llm.labels import select_training_labels
from reelkin.llm.quality import QualityModel, fit_quality
from reelkin.llm.toxicity import ToxicityModel, fit_toxicity
from reelkin.session import set_defaults

# Does not affect results. It prevents executors from buffering more text than a kernel processes at a time.
RECOMMENDED_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8)
}


def entry_point(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a top-level job to apply the recommended settings first, unless the session already sets them.

    The settings are not restored, because the result is evaluated lazily after the job returns. Readers and operators
    do not modify them.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        set_defaults(spark, RECOMMENDED_SETTINGS)
        return job(spark, *args, **kwargs)

    return wrapper


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality classifier on `labels.quality`, excluding held-out documents."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on `labels.toxic`, excluding held-out documents."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)
