"""Incremental ingestion: append the pages of new files to a table, exactly once per file.

Uses the same stages and table names as the batch job. Each stage is a stream with its own checkpoint, so
a model failure never causes a file to be read again.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.backends.endpoints import Endpoint
from foliomill.functions.paths import path_basename, is_hidden
from foliomill.operators.documents import PageReader, select_pages, validate
from foliomill.operators.extraction import with_extract
from foliomill.operators.flat_map import flat_map
from foliomill.operators.joins import checkpoint_and_measure
from foliomill.plans.ingest import (
    create_quarantine_view,
    quarantine_table_name,
    text_table_name,
)
from foliomill.session import hadoop_path, override_defaults
from foliomill.settings import FILES_PER_TASK
from foliomill.sources.datasets import ANY_FILE_AGE
from foliomill.sources.files import get_file_info, escape_glob, read_file, to_spark_uri
from foliomill.sources.folders import Folder, list_folder, with_file_details
from foliomill.sources.tables import StoredTable
from foliomill.streaming.runs import append_to_table

_LIST_SCHEMA = "path string, location string"
_FILE_COLUMNS = (
    "modification_time timestamp, length bigint, content binary, file_path string"
)
_STREAM_COLUMNS = [
    "path",
    "modification_time",
    "length",
    "content",
    "file_path",
    "page_number",
]
# Hadoop tools add this suffix to a file while its upload is in progress.
_UPLOAD_SUFFIX = "._COPYING_"


def empty_files_table_name(table: str) -> str:
    return f"{table}_empty_files"


def stream_folder(
    spark: SparkSession,
    folder: Folder | str,
    ledger_dir: str,
    files_per_batch: int = 100_000,
    processed_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Stream the files currently in ``folder`` as ``path, modification_time, length, content, file_path`` rows.

    ``path`` keeps its scheme, and ``file_path`` is the physical location. Each path is emitted once, even if
    the file is overwritten. Paths in ``processed_dfs``, empty files, subfolders and names that start with
    ``_`` or ``.`` are skipped. A file deleted after listing has null content.

    Spark's ``binaryFile`` stream would collect every file's status on the driver in every run. Instead, tasks
    write manifests of new files to ``ledger_dir``, which must be kept with the stream's checkpoint. The stream
    reads those manifests, and its tasks open the files.
    """
    folder = Folder.of(spark, folder)
    # Files are hash-partitioned, so a task's manifest may be somewhat larger than average.
    max_manifest_rows = min(2 * FILES_PER_TASK.of(spark), files_per_batch)
    _append_new_files_to_ledger(
        spark, folder, ledger_dir, max_manifest_rows, processed_dfs
    )
    ledger_df = (
        spark.readStream.schema(_LIST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch // max_manifest_rows)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(escape_glob(ledger_dir), recursiveFileLookup=True)
    )
    return flat_map(ledger_df, ["location"], _read_file_rows, _FILE_COLUMNS)


def ingest_new_files(
    spark: SparkSession,
    folder: Folder | str,
    checkpoint_dir: str,
    table: str,
    reader: PageReader,
    model: Endpoint,
    files_per_batch: int = 100_000,
    table_format: str | None = None,
) -> DataFrame:
    """Append the pages of all files not yet processed under ``checkpoint_dir`` to ``table``, and return it."""
    folder = Folder.of(spark, folder)
    text_table = text_table_name(table)
    text_store, empty_files_store = (
        StoredTable(spark, name, table_format)
        for name in (text_table, empty_files_table_name(table))
    )
    # A checkpoint may predate its ledger, in which case only the tables record which files were processed.
    processed_dfs = [
        store.read() for store in (text_store, empty_files_store) if store.exists()
    ]
    results_df = reader(
        stream_folder(
            spark, folder, f"{checkpoint_dir}/files", files_per_batch, processed_dfs
        )
    )
    # Each manifest is tiny but represents a full task of work, so stop Spark from packing several into one partition.
    with override_defaults(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    ):
        append_to_table(results_df, f"{checkpoint_dir}/text", text_table, table_format)
    _record_empty_files(folder, spark.table(text_table), empty_files_store)
    create_quarantine_view(
        spark, quarantine_table_name(table), text_table, empty_files_table_name(table)
    )

    pages_df = select_pages(
        spark.readStream.option("maxFileAge", ANY_FILE_AGE).table(text_table)
    ).select(_STREAM_COLUMNS)
    append_to_table(
        with_extract(pages_df, model), f"{checkpoint_dir}/extract", table, table_format
    )
    return spark.table(table)


def _append_new_files_to_ledger(
    spark: SparkSession,
    folder: Folder,
    ledger_dir: str,
    max_manifest_rows: int,
    processed_dfs: Sequence[DataFrame],
) -> None:
    """Append files not yet in the ledger or ``processed_dfs``. The next run adds any that a failed run missed."""
    file_system, ledger_path = hadoop_path(spark, ledger_dir)
    file_system.mkdirs(ledger_path)
    ledger_df = spark.read.schema(_LIST_SCHEMA).parquet(
        escape_glob(ledger_dir), recursiveFileLookup=True
    )
    known_df = reduce(
        DataFrame.union, (df.select("path") for df in (ledger_df, *processed_dfs))
    )

    def filter_new_files(names_df: DataFrame) -> DataFrame:
        file_name = F.col("file_name")
        paths_match = F.concat(
            F.lit(folder.scheme + folder.prefix), file_name
        ) == F.col("path")
        return names_df.filter(
            ~is_hidden(file_name) & ~file_name.endswith(_UPLOAD_SUFFIX)
        ).join(known_df.hint("merge"), paths_match, "anti")

    new_files_df = list_folder(spark, folder, only=filter_new_files).withColumn(
        "path", F.concat(F.lit(folder.scheme), "path")
    )
    if not new_files_df.isEmpty():
        # Use a unique subfolder so this write cannot commit leftover task output from a failed write.
        new_files_df.write.option("maxRecordsPerFile", max_manifest_rows).parquet(
            f"{ledger_dir}/{uuid.uuid4().hex}"
        )


def _read_file_rows(location: str) -> Iterator[dict]:
    info = get_file_info(location)
    content = read_file(location) if info else None
    if content is None:
        yield {"file_path": to_spark_uri(location)}
    elif content:
        metadata = {"modification_time": info.mtime_ns // 1000, "length": len(content)}
        yield {**metadata, "content": content, "file_path": to_spark_uri(location)}


def _record_empty_files(
    folder: Folder, results_df: DataFrame, store: StoredTable
) -> None:
    """Find and record empty files, which the stream marks as processed without emitting a row.

    Sizes are fetched only for files missing from both tables, so recorded files need no metadata request.
    """
    known_df = results_df.select("path")
    if store.exists():
        known_df = known_df.union(store.read().select("path"))
    file_name = F.col("file_name")
    known_df = (
        known_df.select(path_basename(F.col("path")).alias("file_name"))
        .distinct()
        .hint("merge")
    )
    unrecorded_df = list_folder(
        store.spark,
        folder,
        only=lambda df: df.filter(~is_hidden(file_name)).join(
            known_df, "file_name", "left_anti"
        ),
    )
    empty_files = with_file_details(unrecorded_df).filter("length = 0")
    empty_files = checkpoint_and_measure(
        empty_files.select(F.concat(F.lit(folder.scheme), "path").alias("path"))
    )
    if empty_files.count or not store.exists():
        store.append(
            validate(
                empty_files.rows.hint("rebalance").withColumn("content", F.lit(b""))
            ).drop("page_count")
        )
