"""Logistic regression with a base-rate fallback for empty or single-class data, plus evaluation."""

import logging
import math
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from shelfmark.sources.published import PublishedTable
from shelfmark.sources.scratch import materialize_and_count

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 20
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Class counts and ROC AUC. The AUC is ``None`` unless both classes are present."""

    positives: int
    negatives: int
    area_under_roc: float | None


@dataclass(frozen=True)
class ScoringResult:
    """A model's published scores and its evaluation metrics on held-out labels."""

    scores: DataFrame
    quality: EvaluationMetrics


@dataclass(frozen=True)
class Classifier:
    """A fitted model, or only the smoothed base rate if the training data was missing a class."""

    base_rate: float
    model: LogisticRegressionModel | None = None
    location: str | None = None

    @classmethod
    def fit(cls, examples: DataFrame, reg_param: float, target: str) -> "Classifier":
        """Train on rows with ``features``, a boolean ``outcome`` label and a ``count`` weight.

        The model is saved to a new directory under ``<target>/models``.
        """
        train_df, num_rows = materialize_and_count(
            examples.selectExpr("features", "double(outcome) AS label", "count")
        )
        label_counts = dict(train_df.groupBy("label").sum("count").collect())
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        if len(label_counts) < 2:
            return cls(base_rate)
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, maxIter=_MAX_ITERATIONS
        )
        model_path = f"{target}/models/{uuid.uuid4().hex}"
        # Floating-point sums are order-dependent, so sort the examples for deterministic training.
        num_partitions = math.ceil(num_rows / _EXAMPLES_PER_TASK)
        estimator.fit(
            train_df.coalesce(num_partitions).sortWithinPartitions("features", "label")
        ).save(model_path)
        # Reload the model: a newly fitted one references its session, which cannot be serialized
        # to executors.
        return cls(base_rate, LogisticRegressionModel.load(model_path), model_path)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability predicted from ``features`` as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, lit(self.base_rate))
        probability = vector_to_array(col("probability"))[1]
        return self.model.transform(df).select(
            *df.columns, probability.alias(output_col)
        )

    def publish_scores(
        self,
        scored_df: DataFrame,
        path: str,
        evaluate_fn: Callable[[DataFrame], EvaluationMetrics],
    ) -> ScoringResult:
        """Publish scores, recording the model path and evaluation metrics in the commit notes."""
        table = PublishedTable(scored_df.sparkSession, path, scored_df.schema)
        parts = [table.draft(scored_df).part]
        metrics = evaluate_fn(table.read_parts(parts))
        table.commit(parts, model=self.location, quality=asdict(metrics))
        log.info("Published %s: %s", path, metrics)
        return ScoringResult(table.read(), metrics)


def evaluate(scored_df: DataFrame, score_col: str, label_col: str) -> EvaluationMetrics:
    """Evaluate scores against a boolean label, ignoring rows where the label is null."""
    labeled_df = scored_df.filter(isnotnull(label_col)).selectExpr(
        score_col, f"double({label_col}) AS label"
    )
    label_counts = dict(labeled_df.groupBy("label").count().collect())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    auc = evaluator.evaluate(labeled_df) if len(label_counts) == 2 else None
    return EvaluationMetrics(label_counts.get(1.0, 0), label_counts.get(0.0, 0), auc)
