"""Evaluate matching against labelled pairs: ``left_name``, ``right_name`` and the ground truth ``same_person``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import label
from foliomill.functions.similarity import weighted_score


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add the weighted ``score`` of each pair's labels."""
    return pairs.withColumn(
        "score", weighted_score(label(F.col("left_name")), label(F.col("right_name")))
    )


def threshold_sweep(pairs: DataFrame) -> DataFrame:
    """Compute precision and recall at every integer threshold from 0 to 100, using a single score histogram."""
    is_same_person = F.col("same_person")
    histogram = (
        score_pairs(pairs.filter(is_same_person.isNotNull()))
        .groupBy(F.floor("score").alias("score"))
        .agg(
            F.count_if(is_same_person).alias("same"),
            F.count_if(~is_same_person).alias("different"),
        )
        .agg(F.collect_list(F.struct("score", "same", "different")).alias("bins"))
    )

    def count_pairs(count_field: str, accepted: bool) -> Column:
        bins = F.filter(
            "bins",
            lambda score_bin: (score_bin["score"] >= F.col("threshold")) == accepted,
        )
        return F.aggregate(
            bins,
            F.lit(0).cast("long"),
            lambda acc, score_bin: acc + score_bin[count_field],
        )

    return (
        histogram.withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .select(
            "threshold",
            count_pairs("same", accepted=True).alias("true_matches"),
            count_pairs("different", accepted=True).alias("false_matches"),
            count_pairs("same", accepted=False).alias("missed_matches"),
        )
        .selectExpr(
            "*",
            "try_divide(true_matches, true_matches + false_matches) AS match_precision",
            "try_divide(true_matches, true_matches + missed_matches) AS match_recall",
        )
    )
