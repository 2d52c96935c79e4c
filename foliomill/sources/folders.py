"""List the files in a folder as a DataFrame.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``.
A batch run must account for every file, so the folder is listed here and tasks open the files.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.paths import strip_path_prefix
from foliomill.operators.joins import checkpoint_and_measure
from foliomill.session import qualify_path, task_count
from foliomill.settings import FILES_PER_TASK
from foliomill.sources import files

_SCHEME = re.compile(r"[a-z][a-z0-9+.-]*:(//(?=/))?")
_NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Folder:
    """A folder accessible from every executor.

    ``alias`` is the logical path recorded in tables, such as ``vol:/inbox`` for a volume that
    is mounted somewhere else. It keeps stored paths stable when the mount point changes.
    """

    location: str
    alias: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, folder: "Folder | str") -> "Folder":
        """Resolve a folder. Paths without a scheme use Spark's default file system, not the executor's disk."""
        folder = folder if isinstance(folder, cls) else cls(folder)
        if _SCHEME.match(folder.location):
            return folder
        return cls(
            qualify_path(spark, folder.location), folder.alias or folder.location
        )

    @property
    def scheme(self) -> str:
        """The URI scheme of the folder's logical path, including the colon, or an empty string."""
        match = _SCHEME.match(self.alias or self.location)
        return match.group() if match else ""

    @property
    def prefix(self) -> str:
        """The folder's logical path, without the scheme and with a trailing slash."""
        return (self.alias or self.location).removeprefix(self.scheme).rstrip("/") + "/"

    def location_of(self, file_name: Column) -> Column:
        return F.concat(F.lit(self.location.rstrip("/") + "/"), file_name)


def list_folder(
    spark: SparkSession,
    folder: Folder | str,
    num_partitions: int | None = None,
    only: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``path`` (without scheme) and ``location`` for every file directly inside ``folder``.

    Directory listing is sequential, so a single task streams the file names. They are then repartitioned
    into ``num_partitions`` partitions (by default based on the file count) to parallelize file I/O.
    ``only`` optionally filters the DataFrame of ``file_name`` values before repartitioning.
    """
    folder = Folder.of(spark, folder)

    def iter_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = files.iter_file_names(folder.location)
        while batch := list(islice(file_names, _NAMES_PER_BATCH)):
            yield pa.record_batch({"file_name": batch})

    file_name = F.col("file_name")
    names_df = repartition_file_list(
        only(
            spark.range(1, numPartitions=1).mapInArrow(
                iter_name_batches, "file_name string"
            )
        ),
        num_partitions,
    )
    return names_df.select(
        F.concat(F.lit(folder.prefix), file_name).alias("path"),
        folder.location_of(file_name).alias("location"),
    )


def repartition_file_list(
    files_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Checkpoint, count and hash-partition a file list, so each task opens a bounded number of files."""
    spark = files_df.sparkSession
    measured = checkpoint_and_measure(files_df)
    num_partitions = num_partitions or task_count(
        spark, measured.count, FILES_PER_TASK.of(spark)
    )
    return measured.rows.repartition(num_partitions, F.xxhash64(*files_df.columns))


def with_file_details(files_df: DataFrame) -> DataFrame:
    """Add each listed file's ``length`` and ``modification_time``, without opening it."""

    @F.arrow_udf("length bigint, modification_time timestamp")
    def get_details(locations: pa.Array) -> pa.Array:
        file_infos = [
            files.get_file_info(location) for location in locations.to_pylist()
        ]
        lengths = pa.array([info and info.size for info in file_infos], pa.int64())
        mtimes = pa.array(
            [info and info.mtime_ns // 1000 for info in file_infos],
            pa.timestamp("us", "UTC"),
        )
        return pa.StructArray.from_arrays(
            [lengths, mtimes], ["length", "modification_time"]
        )

    return files_df.withColumn("details", get_details("location")).select(
        *files_df.columns, "details.*"
    )


def resolve_paths(
    paths_df: DataFrame, folder: Folder | str, num_partitions: int | None = None
) -> DataFrame:
    """Resolve requested paths, with or without a scheme, to distinct ``path`` and ``location`` rows.

    The folder is not listed. A path that is not directly inside it gets a null location,
    which prevents path traversal.
    """
    folder = Folder.of(paths_df.sparkSession, folder)
    path = F.col("path")
    file_name = strip_path_prefix(path, folder.prefix)
    is_direct_child = path.startswith(folder.prefix) & ~file_name.contains("/")
    requested_df = (
        paths_df.filter(path.isNotNull())
        .select(strip_path_prefix(path, folder.scheme).alias("path"))
        .distinct()
    )
    return repartition_file_list(requested_df, num_partitions).withColumn(
        "location", F.when(is_direct_child, folder.location_of(file_name))
    )
