"""Append-only tables that persist across runs, bucketed and sorted by digest."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from foliomill.session import hadoop_path, qualify_path
from foliomill.sources.tables import sql_literal

_BUCKETS_PREFIX = "buckets-"


class DigestTable:
    """A bucketed Parquet table in ``base_dir``, with a binary ``digest`` column plus the columns in ``schema``.

    Joins shuffle only the incoming rows, partitioning them to match the table's buckets for a sort-merge join.
    ``buckets`` defaults to the number of shuffle partitions and is fixed at table creation. It is encoded in the
    data subdirectory's name, so later sessions can open the table without a metastore.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: str,
        buckets: int | None = None,
    ):
        file_system, path = hadoop_path(spark, base_dir)
        file_system.mkdirs(path)
        entry_names = [
            entry.getPath().getName() for entry in file_system.listStatus(path)
        ]
        existing_bucket_counts = [
            int(name.removeprefix(_BUCKETS_PREFIX))
            for name in entry_names
            if name.startswith(_BUCKETS_PREFIX)
        ]
        self.spark = spark
        self.buckets = (
            existing_bucket_counts[0]
            if existing_bucket_counts
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        location = f"{qualify_path(spark, base_dir)}/{_BUCKETS_PREFIX}{self.buckets}"
        file_system.mkdirs(hadoop_path(spark, location)[1])
        self.name = f"digests_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest binary, {schema}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {sql_literal(location)}"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose digest is not in the table."""
        return self.joined(df, "left_anti")

    def joined(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Sort-merge join ``df`` to the table on ``digest``, which must be unique in ``df``."""
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", how
        )

    def append(self, df: DataFrame) -> None:
        """Append rows with new digests, writing one sorted file per bucket."""
        df.repartition(self.buckets, "digest").write.insertInto(self.name)
