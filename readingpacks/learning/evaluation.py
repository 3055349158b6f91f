"""Classifier evaluation on held-out contributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    substring,
    try_divide,
)

from readingpacks.scale.ranking import first_per_group

HOLDOUT_SUFFIXES = ("0", "5")


def is_held_out(reference: Column) -> Column:
    """Check whether a contribution is in the deterministic 20% holdout set. All its answers fall in the same split."""
    return substring(reference, -1, 1).isin(*HOLDOUT_SUFFIXES)


def accuracy_report(
    predictions: DataFrame, label_col: str, prediction_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return a single row comparing holdout accuracy with a majority-class baseline.

    The baseline always predicts the most frequent training label in each ``per`` group.
    """
    held_out = col("held_out")
    counts = (
        predictions.dropna(subset=[label_col])
        .groupBy(*per, label_col)
        .agg(
            count_if(~held_out).alias("n_trained"),
            count_if(held_out).alias("n_tested"),
            count_if(held_out & (col(label_col) == col(prediction_col))).alias(
                "n_right"
            ),
        )
    )
    baseline = first_per_group(counts, per, [desc("n_trained"), label_col]).select(
        col("n_tested").alias("n_guessed")
    )
    return counts.unionByName(baseline, allowMissingColumns=True).agg(
        coalesce(F.sum("n_tested"), lit(0)).alias("n_held_out"),
        try_divide(F.sum("n_right"), F.sum("n_tested")).alias("accuracy"),
        try_divide(F.sum("n_guessed"), F.sum("n_tested")).alias("baseline_accuracy"),
    )
