"""Readers for Parquet datasets stored in a data directory as ``<name>.parquet`` files or directories."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from foliomill.session import hadoop_path
from foliomill.shipping import ship_package
from foliomill.sources.files import escape_glob

# By default, a file stream ignores files more than a week older than the newest file it has seen.
ANY_FILE_AGE = "365000d"

_SPLIT_BYTES = 128 << 20


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a dataset as a stream, using its current schema."""
    # The file source requires a directory or a glob pattern; a glob also matches a single file.
    pattern = escape_glob(f"{data_dir}/{name}") + ".{parquet}"
    return (
        spark.readStream.schema(read_dataset(spark, data_dir, name).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(pattern)
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, for processing that costs far more than the read.

    A scan with at least one file or full split per core is returned unchanged, to avoid shuffling large inputs.
    """
    spark = scan.sparkSession
    files = scan.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(files) >= num_cores
        or sum(_get_file_size(spark, file) for file in files)
        >= num_cores * _SPLIT_BYTES
    ):
        return scan
    return scan.repartition(num_cores)


def _get_file_size(spark: SparkSession, uri: str) -> int:
    file_system, path = hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()
