"""Data quality checks on stored tables before they are served."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.errors import DuplicateKeyError
from reelkin.operators.frames import union_with_label
from reelkin.operators.quality import audit_neighbor_table
from reelkin.settings import N_NEIGHBORS, SIDES
from reelkin.sources.scratch import materialize
from reelkin.sources.warehouse import Warehouse


def audit_neighbors(
    spark: SparkSession, warehouse_path: str, n_neighbors: int = N_NEIGHBORS
) -> DataFrame:
    """Return one row of audit counts per neighbor table. Raises `DuplicateKeyError` on duplicate id pairs."""
    warehouse = Warehouse(spark, warehouse_path)
    audits = {
        side: audit_neighbor_table(warehouse.read(f"{side}_neighbors"), n_neighbors)
        for side in SIDES
    }
    report_df = materialize(union_with_label(audits, "side"))
    violation = report_df.filter("n_repeated_pairs > 0").first()
    if violation is not None:
        raise DuplicateKeyError(
            f"{violation.side}_neighbors stores {violation.n_repeated_pairs} pairs more than once"
        )
    return report_df.drop("n_repeated_pairs")
