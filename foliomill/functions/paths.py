"""Column expressions for file paths. Paths are treated as literal text, with no percent-encoding or decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_path_prefix(path: Column, prefix: str) -> Column:
    """Remove a leading ``prefix``, such as a storage scheme, leaving other occurrences intact."""
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)


def path_basename(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def path_dirname(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(path_basename(path)) - 1)


def is_hidden(file_name: Column) -> Column:
    """Return true for names that start with an underscore or dot, which Spark's file sources skip."""
    return file_name.rlike("^[_.]")
