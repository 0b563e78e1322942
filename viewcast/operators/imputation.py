"""Mean imputation of missing and infinite feature values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from viewcast.columns import TRAIN
from viewcast.functions.numbers import finite_or_null, is_infinite, is_missing


def compute_fill_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute missing and infinite counts and fill values per split and feature in a single pass.

    Infinities are filled with the mean of the training split's finite values. Missing values are
    filled with the mean of their own split, or like infinities if that split contains any.
    """

    def build_feature_stats(feature: str) -> Column:
        value = col(feature)
        return struct(
            lit(feature).alias("feature"),
            count_if(is_missing(value)).alias("n_null"),
            count_if(is_infinite(value)).alias("n_infinite"),
            avg(finite_or_null(value)).alias("finite_mean"),
        )

    split_stats = df.groupBy("split").agg(
        array(*map(build_feature_stats, features)).alias("features")
    )
    split_mean = col("finite_mean")
    train_mean = F.max(when(col("split") == TRAIN, split_mean)).over(
        Window.partitionBy("feature")
    )
    return split_stats.select("split", inline("features")).select(
        "split",
        "feature",
        "n_null",
        "n_infinite",
        when(col("n_infinite") > 0, train_mean)
        .otherwise(split_mean)
        .alias("null_fill"),
        train_mean.alias("infinity_fill"),
    )


def impute_by_split(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute missing and infinite values using :func:`compute_fill_values`.

    All features are cast to double.
    """
    imputed_columns = {feature: col(feature).cast("double") for feature in features}
    for fill in (
        compute_fill_values(df, features).where("n_null + n_infinite > 0").collect()
    ):
        value = col(fill.feature)
        in_split = col("split") == fill.split
        imputed_columns[fill.feature] = (
            when(in_split & is_missing(value), fill.null_fill)
            .when(in_split & is_infinite(value), fill.infinity_fill)
            .otherwise(imputed_columns[fill.feature])
        )
    return df.withColumns(imputed_columns)


def impute_from(
    df: DataFrame, features: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Replace missing and infinite values with the mean of the finite values in ``reference_df``."""
    (means,) = reference_df.agg(
        *[avg(finite_or_null(col(feature))) for feature in features]
    ).collect()
    return df.withColumns(
        {
            feature: coalesce(finite_or_null(col(feature).cast("double")), lit(mean))
            for feature, mean in zip(features, means)
        }
    )
