"""Materialize intermediate results as Parquet in the shared folder, so they survive executor loss."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from foliomill.session import hadoop_path, new_folder_path, override_defaults
from foliomill.sources.files import escape_glob

# A step's shuffle files are no longer needed once its output is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MaterializedStep:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    summary: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the folder created by ``materialize_step``. Call only when the rows will not be read again."""
        file_system, path = hadoop_path(self.rows.sparkSession, self._folder)
        file_system.delete(path, True)


def materialize_step(df: DataFrame, **summary: Column) -> MaterializedStep:
    """Write ``df`` to Parquet to truncate its lineage, computing the ``summary`` aggregates in the same pass.

    Spark plans downstream joins from the actual file sizes, so it broadcasts a step only if it is small.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "step")
    observation = Observation()
    metric_exprs = [
        F.count("*").alias("_count"),
        *(column.alias(name) for name, column in summary.items()),
    ]
    with override_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.observe(observation, *metric_exprs).write.parquet(folder, compression="zstd")
    metrics = observation.get
    return MaterializedStep(
        spark.read.schema(df.schema).parquet(escape_glob(folder)),
        metrics.pop("_count"),
        metrics,
        folder,
    )
