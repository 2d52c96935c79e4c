"""Helpers that let reports pass datasets to jobs that expect tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.paths import strip_path_prefix
from foliomill.sources.datasets import read_dataset, repartition_small_scan
from foliomill.sources.tables import StoredTable, create_scratch_database

# URI scheme that prefixes the paths in the datasets.
SCHEME = "vol:"


def without_scheme(df: DataFrame) -> DataFrame:
    return df.withColumn("path", strip_path_prefix(F.col("path"), SCHEME))


def read_pdf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``path`` and ``content`` of the source PDF files."""
    return repartition_small_scan(
        read_dataset(spark, data_dir, "pdf_files").select("path", "content")
    )


def register_dataset_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a dataset as a temporary view, without copying it, and return the view name."""
    view = f"{name}_{uuid.uuid4().hex}"
    read_dataset(spark, data_dir, name).createTempView(view)
    return view


def new_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Return an unused table name in a new scratch database."""
    return f"{create_scratch_database(spark)}.{name}"


def create_working_copy(df: DataFrame, name: str) -> str:
    """Write ``df`` to a scratch table that a job may modify, and return the table name."""
    table = new_scratch_table_name(df.sparkSession, name)
    StoredTable(df.sparkSession, table).replace(df)
    return table
