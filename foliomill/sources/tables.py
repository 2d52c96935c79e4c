"""Catalog tables with atomic overwrites and upserts.

Overwriting a file-based table deletes the old rows before the new ones are written. So a job's table is a view
over one of two physical tables, ``<name>__version_a`` and ``__version_b``: a write overwrites the inactive one, then
repoints the view. Transactional table formats do not need this and are written directly.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.joins import lookup_join, checkpoint_and_measure
from foliomill.session import hadoop_path, materialize, new_folder_path
from foliomill.steps import materialize_step

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
_FILE_FORMATS = ("parquet", "orc", "avro", "json")
# Write _SUCCESS markers and disable glob expansion of paths.
_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "__globPaths__": "false",
}


class StoredTable:
    """A job's output table, readable as ``spark.table(name)``. Concurrent writers are not supported.

    ``table_format`` defaults to Spark's ``spark.sql.sources.default``, which is Parquet unless changed.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str | None = None):
        self.spark = spark
        self.name = validate_table_name(name)
        self.format = (
            table_format or spark.conf.get("spark.sql.sources.default")
        ).lower()

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if it is in storage but not in the catalog."""
        if not self.spark.catalog.tableExists(self.name):
            if _get_marker_mtime(self.spark, self.name, "_spark_metadata"):
                self._register(self.name)
            elif current_version := self._current_version():
                self._register(current_version)
                self._switch_to(current_version)
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Return the current rows. The result stays readable until the table has been rewritten twice more."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``.

        An existing physical table is not converted to a view. It is overwritten after all rows are materialized,
        so only a failure during that final copy requires a rerun to restore it.
        """
        self._refuse_stream_table()
        if self.format not in _FILE_FORMATS:
            rows.write.saveAsTable(
                self.name, self.format, "overwrite", overwriteSchema="true"
            )
        elif self._is_ordinary():
            staged = materialize_step(rows)
            staged.rows.write.saveAsTable(self.name, self.format, "overwrite")
            staged.discard()
        else:
            self._switch_to(self._write_version(rows))
        return self.spark.table(self.name)

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        delete_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Delete existing rows whose keys are in ``delete_keys_df`` (default: ``rows``), then insert ``rows``.

        The change is atomic. For file formats this means rewriting the retained rows, and an existing
        physical table is renamed to ``<name>__original``, with its data unchanged, and replaced by the view.
        """
        self._refuse_stream_table()
        if not self.exists():
            return self.replace(rows)
        if delete_keys_df is None:
            rows = delete_keys_df = materialize(rows)
        if self.format not in _FILE_FORMATS:
            return self._merge(rows, delete_keys_df.select(*key_cols).distinct())
        retained_df = filter_by_keys(self.read(), delete_keys_df, key_cols, "left_anti")
        version = self._write_version(
            retained_df.unionByName(rows, allowMissingColumns=True)
        )
        if self._is_ordinary():
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {self.name}__original")
        self._switch_to(version)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` in place. A failure may leave a partial write, so a rerun must skip existing rows."""
        if not self.exists():
            return self.replace(rows)
        target = self.name if self._is_ordinary() else self._current_version()
        rows.select(*self.spark.table(target).columns).write.insertInto(target)
        return self.read()

    def _refuse_stream_table(self) -> None:
        if _get_marker_mtime(self.spark, self.name, "_spark_metadata"):
            raise ValueError(
                f"A stream appends to {self.name}; merge it into another table and change that one."
            )

    def _versions(self) -> list[str]:
        return [f"{self.name}__version_{suffix}" for suffix in "ab"]

    def _write_version(self, rows: DataFrame) -> str:
        current_version = self._current_version()
        inactive_version = next(
            version for version in self._versions() if version != current_version
        )
        rows.write.saveAsTable(
            inactive_version,
            self.format,
            "overwrite",
            path=table_folder(self.spark, inactive_version),
            **_FILE_OPTIONS,
        )
        return inactive_version

    def _current_version(self) -> str | None:
        """Return the version the view points to, or the last committed version if there is no view."""
        if self.spark.catalog.tableExists(self.name):
            active_version = f"{self.name}__version_{self.spark.catalog.getTable(self.name).description}"
            return active_version if active_version in self._versions() else None
        written_at, version = max(
            (_get_marker_mtime(self.spark, name, "_SUCCESS"), name)
            for name in self._versions()
        )
        return version if written_at else None

    def _is_ordinary(self) -> bool:
        catalog = self.spark.catalog
        return catalog.tableExists(self.name) and catalog.getTable(
            self.name
        ).tableType in ("MANAGED", "EXTERNAL")

    def _register(self, table: str) -> None:
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(
                table, table_folder(self.spark, table), self.format, **_FILE_OPTIONS
            )

    def _switch_to(self, version: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT '{version[-1]}' AS SELECT * FROM {version}"
        )

    def _merge(self, rows: DataFrame, delete_keys_df: DataFrame) -> DataFrame:
        """Delete the rows matching ``delete_keys_df`` and insert ``rows`` in a single MERGE."""
        is_delete = F.col("new._outdated").isNotNull()
        changes_df = rows.unionByName(
            delete_keys_df.withColumn("_outdated", F.lit(True)),
            allowMissingColumns=True,
        )
        keys_match = F.expr(
            " AND ".join(
                f"{self.name}.{column} <=> new.{column}"
                for column in delete_keys_df.columns
            )
        )
        merge = (
            changes_df.alias("new")
            .mergeInto(self.name, keys_match & is_delete)
            .whenMatched()
            .delete()
        )
        merge.whenNotMatched(~is_delete).insert(
            {column: F.col(f"new.{column}") for column in rows.columns}
        ).merge()
        return self.spark.table(self.name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read any table or view. Tables written by a job are found even with a non-persistent catalog."""
    return (
        StoredTable(spark, name).read()
        if _TABLE_NAME_PATTERN.fullmatch(name)
        else spark.table(name)
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` join on ``key_cols``, splitting skewed keys across tasks."""
    distinct_keys = checkpoint_and_measure(
        keys_df.select(F.struct(*key_cols).alias("_wanted")).distinct()
    )
    return lookup_join(
        rows.withColumn("_wanted", F.struct(*key_cols)), distinct_keys, ["_wanted"], how
    ).drop("_wanted")


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL; otherwise raise ``ValueError``."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Not a table name of the form [catalog.][database.]table: {name!r}"
        )
    return name


def table_folder(spark: SparkSession, name: str) -> str:
    """Return the table's default storage path under its database location."""
    database, _, table = validate_table_name(name).rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location.rstrip('/')}/{table.lower()}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared folder and return its name."""
    name = f"foliomill_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {sql_literal(new_folder_path(spark, 'tables'))}"
    )
    return name


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_marker_mtime(spark: SparkSession, table: str, marker: str) -> int:
    """Return the modification time of ``marker`` in the table's folder, or 0 if it does not exist."""
    file_system, path = hadoop_path(spark, f"{table_folder(spark, table)}/{marker}")
    return (
        file_system.getFileStatus(path).getModificationTime()
        if file_system.exists(path)
        else 0
    )
