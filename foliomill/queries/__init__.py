"""Predefined reports over a directory of Parquet datasets. Each is a function of ``(spark, data_dir)``.

Reports use the offline backends, except for those in ``scans`` that need real ones configured. Anything they
persist is written to the session's shared directory.
"""

from importlib.resources import files


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB query from ``sql/`` that returns the same rows as the report ``name``."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
