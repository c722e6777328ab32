"""Logistic regression training, scoring and evaluation with Spark ML."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# L2 penalty, in units of training examples. It only matters for small training sets.
REGULARIZATION_STRENGTH = 100

# Training converges when no coefficient changes by more than this, and fails at the iteration limit.
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 100

# Clip probabilities this far from 0 and 1 to keep their logarithms finite.
MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ChanceModel:
    """A fitted logistic regression model and its ordered feature column names."""

    model: GeneralizedLinearRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls, rows: DataFrame, feature_cols: Sequence[str], outcome: str
    ) -> "ChanceModel":
        """Model the probability of the boolean label `outcome`. IRLS needs few iterations."""
        examples_df = rows.selectExpr(
            *(f"double({name}) AS {name}" for name in (*feature_cols, outcome))
        )
        # Add one synthetic example per class so the fit is well defined if either class is missing.
        zero_features = (f"0 AS {name}" for name in feature_cols)
        prior_df = rows.sparkSession.range(0, 2, 1, 1).selectExpr(
            *zero_features, f"id AS {outcome}"
        )
        training_df = _with_feature_vector(
            examples_df.unionByName(prior_df), feature_cols
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol=outcome,
            regParam=REGULARIZATION_STRENGTH / training_df.count(),
            tol=CONVERGENCE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = regression.fit(training_df)
        if model.summary.numIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The model of {outcome} did not settle in {MAX_ITERATIONS} passes"
            )
        return cls(model, feature_cols)

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`, clipped to lie strictly between 0 and 1."""
        probability_expr = f"least(greatest(prediction, {MIN_PROBABILITY}), 1 - {MIN_PROBABILITY}) AS {output_col}"
        predictions_df = self.model.transform(_with_feature_vector(rows, self.features))
        return predictions_df.selectExpr(*rows.columns, probability_expr)


def _with_feature_vector(rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"coalesce(double({name}), 0)" for name in feature_cols)
    return rows.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def measure_chances(
    rows: DataFrame, chance: str, outcome: str
) -> dict[str, float | None]:
    """Return the row count, log loss and ROC AUC over the rows with a non-null label."""
    labeled_df = rows.filter(f"{outcome} IS NOT NULL")
    count, positives, log_loss = labeled_df.selectExpr(
        "count(*)",
        f"count_if({outcome})",
        f"-avg(ln(IF({outcome}, {chance}, 1 - {chance})))",
    ).first()
    auc = None
    if 0 < positives < count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=chance, numBins=0)
        auc = evaluator.evaluate(
            labeled_df.selectExpr(chance, f"double({outcome}) AS label")
        )
    return {"rows": count, "log_loss": log_loss, "area_under_roc": auc}
