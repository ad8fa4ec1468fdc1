"""Linear models over numeric features and categorical features of any cardinality.

A category such as the job name is target-encoded as its lift: the smoothed mean target of the
training rows with that value, minus the global mean. Lifts are joined in as lookup tables, so no
vocabulary is collected to the driver, and unseen values get a lift of 0.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tickloom.functions.clock import month_start
from tickloom.functions.expressions import over
from tickloom.models.parameters import (
    load_parameters,
    number,
    save_parameters,
    weighted_sum,
)
from tickloom.operators.grouping import aggregate
from tickloom.operators.scans import exact_percentiles
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100


def _linear_predictor_expr(model: Mapping) -> str:
    terms = (f"features[{i}]" for i in range(len(model["weights"])))
    return weighted_sum([model["intercept"], *model["weights"]], ["1", *terms])


@dataclass(frozen=True)
class LinearModel:
    """A model specification for predicting the ``target`` column of jobs with unique ``jid`` values.

    ``numbers`` are numeric feature expressions, with nulls treated as 0. ``categories`` are groups
    of columns that each form one categorical feature. ``smoothing`` is the weight, in rows, of the
    global mean in each lift. A ``logistic`` model predicts the probability that the target is 1.
    Otherwise it predicts the given ``percentile`` of the target: the linear fit, shifted by that
    percentile of its residuals.
    """

    numbers: Sequence[str]
    categories: Sequence[Sequence[str]]
    smoothing: float
    logistic: bool = False
    percentile: int = 50

    def fit(self, train_df: DataFrame, model_dir: str) -> None:
        """Fit the model and save it to a new directory. A constant target gives a constant model."""
        statistics = (
            f"nvl({statistic}(target), 0)" for statistic in ("avg", "min", "max")
        )
        n_rows, mean, low, high = train_df.selectExpr("count(*)", *statistics).first()
        monthly_stats = aggregate(
            self._memberships(train_df),
            ["category", "submit_month AS month"],
            f"sum(target - {number(mean)}) AS surplus",
            "count(*) AS n",
        )
        smoothing = number(self.smoothing)
        lifts = aggregate(
            monthly_stats,
            ["category"],
            f"sum(surplus) / (sum(n) + {smoothing}) AS lift",
        )
        lifts.write.parquet(f"{model_dir}/lifts")

        model = {"low": low, "high": high, "weights": [], "intercept": mean}
        if low < high:
            # Encode each training job from other months only, as a future job won't have its sibling
            # jobs in the history. Otherwise target leakage would make the model overweight the lifts.
            window = over(["category"])
            centred_sum, n = (
                f"(sum({name}) {window} - {name})" for name in ("surplus", "n")
            )
            out_of_fold_lifts = monthly_stats.selectExpr(
                "*", f"{centred_sum} / ({n} + {smoothing}) AS lift"
            )
            examples = self._with_features(
                train_df, out_of_fold_lifts, "month = submit_month"
            )
            model |= self._fit_line(examples.select("target", "features"), n_rows)
        elif self.logistic:
            model["intercept"] = math.log(
                (mean * n_rows + 1) / ((1 - mean) * n_rows + 1)
            )
        save_parameters(train_df.sparkSession, model_dir, model)

    def predict(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add ``prediction`` from a saved model, clipping regression output to the target range."""
        spark = df.sparkSession
        model = load_parameters(spark, model_dir)
        if self.logistic:
            prediction = f"1 / (1 + exp(-{_linear_predictor_expr(model)}))"
        else:
            low = number(model["low"])
            high = number(model["high"])
            prediction = (
                f"least(greatest({_linear_predictor_expr(model)}, {low}), {high})"
            )
        features_df = self._with_features(df, spark.read.parquet(f"{model_dir}/lifts"))
        return features_df.selectExpr(*df.columns, f"{prediction} AS prediction")

    def _memberships(self, df: DataFrame) -> DataFrame:
        category_keys = ", ".join(
            f"'{i}' || to_json(struct({', '.join(columns)}))"
            for i, columns in enumerate(self.categories)
        )
        return df.selectExpr(
            "*",
            f"{month_start('submit_time')} AS submit_month",
            f"posexplode(array({category_keys})) AS (kind, category)",
        )

    def _with_features(
        self, df: DataFrame, lifts: DataFrame, join_condition: str = "true"
    ) -> DataFrame:
        """Add the ``features`` array of numeric values and category lifts.

        Jobs and lifts grow with the history and Spark underestimates their size, so neither is
        broadcast.
        """
        lookup = Lookup(lifts, join_condition, "left", bulky=True)
        with_lifts = join_lookups(
            self._memberships(df), lookup, key="category", spread_by=["jid"]
        )
        lift_cols = [f"_lift{i}" for i in range(len(self.categories))]
        pivot_exprs = (
            f"max(IF(kind = {i}, lift, NULL)) AS {name}"
            for i, name in enumerate(lift_cols)
        )
        features = ", ".join(
            f"nvl(double({term}), 0)" for term in (*self.numbers, *lift_cols)
        )
        joined = df.join(
            aggregate(with_lifts, ["jid"], *pivot_exprs).hint("merge"), "jid"
        )
        return joined.selectExpr(*df.columns, f"array({features}) AS features")

    def _fit_line(self, examples: DataFrame, n_rows: int) -> dict:
        examples = materialize(examples, "examples")
        if self.logistic:
            estimator = LogisticRegression(
                regParam=10 / n_rows, maxIter=_MAX_ITERATIONS, tol=1e-4
            )
        else:
            estimator = LinearRegression(regParam=1e-3, solver="normal")
        vectors = examples.withColumn("features", array_to_vector("features"))
        fitted = estimator.setLabelCol("target").fit(vectors)
        if fitted.summary.totalIterations >= _MAX_ITERATIONS:
            log.warning(
                "the fit was stopped after %d steps, before it had converged",
                _MAX_ITERATIONS,
            )

        model = {
            "intercept": fitted.intercept,
            "weights": fitted.coefficients.toArray().tolist(),
        }
        if not self.logistic:
            residuals = examples.selectExpr(
                f"target - {_linear_predictor_expr(model)} AS error"
            )
            shift = exact_percentiles(
                residuals, [], "error", {"shift": self.percentile}
            )
            model["intercept"] += shift.first().shift
        return model
