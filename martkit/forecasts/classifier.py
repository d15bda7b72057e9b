"""Train, persist and evaluate a Spark ML logistic regression classifier."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from martkit.operators.frames import create_literal_df
from martkit.session import checkpoint

log = logging.getLogger(__name__)

# Feature hashing needs no fixed vocabulary, so categories unseen in training can still be scored.
CATEGORY_HASH_BUCKETS = 1024
REGULARISATION = 0.01
MAX_ITERATIONS = 25

QUALITY_COLUMNS = {
    "model_path": "string",
    "labelled_rows": "bigint",
    "positive_rows": "bigint",
    "mean_probability": "double",
    "brier_score": "double",
    "area_under_roc": "double",
}


@dataclass(frozen=True)
class Classifier:
    """Binary logistic regression classifier.

    Attributes:
        label: Boolean label column.
        probability: Output column for the predicted probability.
        numbers: Numeric feature columns, which must be non-null.
        categories: Optional categorical feature columns.
    """

    label: str
    probability: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()

    def train(self, train_df: DataFrame, model_dir: str) -> str | None:
        """Fit and save a model on the labelled rows. Return its path, or None if no rows are labelled."""
        labelled_df = checkpoint(
            self._labelled(train_df, *self.numbers, *self.categories)
        )
        if labelled_df.isEmpty():
            log.warning(
                "no row has a known %s to learn from, so all get even odds", self.label
            )
            return None
        model_path = f"{model_dir}/{uuid.uuid4().hex}"
        self._pipeline().fit(labelled_df).save(model_path)
        return model_path

    def score(self, df: DataFrame, model_path: str | None) -> DataFrame:
        """Replace the feature columns with the predicted probability, or 0.5 if there is no model."""
        passthrough_columns = [
            name for name in df.columns if name not in (*self.numbers, *self.categories)
        ]
        if model_path is None:
            return df.select(*passthrough_columns, lit(0.5).alias(self.probability))
        predictions_df = PipelineModel.load(model_path).transform(df)
        return predictions_df.select(
            *passthrough_columns,
            vector_to_array("probability")[1].alias(self.probability),
        )

    def quality(self, scored_df: DataFrame, model_path: str | None) -> DataFrame:
        """Return one row of evaluation metrics for the labelled rows. ROC AUC is null unless both classes occur."""
        labelled_df = self._labelled(scored_df, self.probability)
        label = col("label")
        score = col(self.probability)
        metrics = labelled_df.agg(
            count("*"), count_if(label == 1), avg(score), avg((score - label) ** 2)
        ).first()
        row_count, positive_count = metrics[:2]
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=self.probability)
        auc = (
            evaluator.evaluate(labelled_df) if 0 < positive_count < row_count else None
        )
        log.info(
            "%s has an area under the ROC curve of %s on %d labelled rows",
            self.probability,
            auc,
            row_count,
        )
        return create_literal_df(
            scored_df.sparkSession, QUALITY_COLUMNS, [(model_path, *metrics, auc)]
        )

    def _labelled(self, df: DataFrame, *columns: str) -> DataFrame:
        label = col(self.label)
        return df.where(label.isNotNull()).select(
            label.cast("double").alias("label"), *columns
        )

    def _pipeline(self) -> Pipeline:
        stages, input_columns = [], list(self.numbers)
        if self.categories:
            stages.append(
                FeatureHasher(
                    inputCols=self.categories,
                    outputCol="hashed",
                    numFeatures=CATEGORY_HASH_BUCKETS,
                )
            )
            input_columns.append("hashed")
        assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
        regression = LogisticRegression(
            family="binomial", regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        return Pipeline(stages=[*stages, assembler, regression])
