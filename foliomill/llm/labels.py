"""Clean and deduplicate document training labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document.

    Rows with a null id, or a label other than 0 or 1, are dropped. Conflicting labels resolve to 1.
    """
    label = F.col("label").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
