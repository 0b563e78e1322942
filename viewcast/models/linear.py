"""Ridge regression on the model's features: a stronger baseline than group means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    raise_error,
    stddev_pop,
)

from viewcast.columns import LABEL
from viewcast.functions.names import column_named
from viewcast.models.matrix import feature_array
from viewcast.small_tables import create_small_dataframe


@dataclass(frozen=True)
class RidgeModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], penalty: float
    ) -> RidgeModel:
        """Minimise the mean squared error plus ``penalty`` times the squared standardised weights.

        Makes two passes: one for the means and ranges, one for the normal equations. Above
        4,096 features, MLlib uses an iterative solver that converges to the same minimum.
        """
        vector = array_to_vector(feature_array(features))
        summary = Summarizer.metrics("mean", "min", "max").summary(vector)
        (((means, mins, maxes), label_mean, label_stddev),) = train_df.agg(
            summary, avg(LABEL), stddev_pop(LABEL)
        ).collect()
        feature_means = {
            name: float(mean)
            for name, mean, min_value, max_value in zip(features, means, mins, maxes)
            if min_value < max_value
        }
        weights = dict.fromkeys(features, 0.0)
        if not feature_means or not label_stddev:
            return cls(label_mean, weights)

        # Centring avoids precision loss in the variance of large-mean features such as the year.
        centred = array(
            *[column_named(name) - mean for name, mean in feature_means.items()]
        )
        centred_df = train_df.select(
            array_to_vector(centred).alias("features"), col(LABEL).alias("label")
        )
        # MLlib divides its penalty by the label's standard deviation.
        model = LinearRegression(regParam=penalty * label_stddev).fit(centred_df)
        weights.update(zip(feature_means, map(float, model.coefficients)))
        intercept_shift = sum(
            weights[name] * mean for name, mean in feature_means.items()
        )
        return cls(model.intercept - intercept_shift, weights)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, in log views."""
        terms = [column_named(name) * weight for name, weight in self.weights.items()]
        null_error = raise_error("a feature is null after imputation")
        return df.withColumn(
            "prediction", coalesce(sum(terms, lit(self.intercept)), null_error)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = [("(intercept)", self.intercept), *self.weights.items()]
        return create_small_dataframe(spark, terms, "feature string, weight double")
