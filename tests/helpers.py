"""Test helpers for building and comparing small DataFrames and inspecting query plans."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAME = "struct<firstname: string, lastname: string>"
PAGES_SCHEMA = f"path string, page_number int, content string, extract {NAME}"


def make_df(spark, rows, schema):
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@cache
def load_dataset(data_dir, name):
    """Load a sample dataset as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def as_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(as_tuples, value)) if isinstance(value, list | tuple) else value


def collect_rows(df):
    return list(
        zip(
            *[as_tuples(column.to_pylist()) for column in df.toArrow().columns],
            strict=True,
        )
    )


def assert_rows_equal(df, expected):
    """Assert that a DataFrame has exactly the expected rows, in any order. Duplicate counts must match."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(as_tuples, expected))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:5]}; {len(missing)} missing: {missing[:5]}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_rows_written(df):
    """Return the total shuffle records written by an already collected DataFrame."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def shuffle_bytes_written(df):
    """Return the total compressed shuffle bytes written by an already collected DataFrame."""
    return _sum_shuffle_metric(df, "shuffleBytesWritten")


def _sum_shuffle_metric(df, metric):
    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            visit(node.children().apply(index))
            for index in range(node.children().size())
        )

    return visit(df._jdf.queryExecution().executedPlan())


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle in the DataFrame's physical plan."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.initialPlan())
        columns = (
            set(node.schema().fieldNames()) if node.nodeName() == "Exchange" else set()
        )
        return columns.union(
            *(
                visit(node.children().apply(index))
                for index in range(node.children().size())
            )
        )

    return visit(df._jdf.queryExecution().executedPlan())


def drop_catalog_metadata(spark, table):
    """Drop the views and external tables in a table's database, keeping the data files.

    This simulates a new session without a persistent metastore.
    """
    database = table.partition(".")[0]
    for entry in spark.catalog.listTables(database):
        if entry.tableType in ("VIEW", "EXTERNAL"):
            spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {database}.{entry.name}"
            )
