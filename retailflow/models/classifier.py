"""Train, save, apply and evaluate a logistic regression model on a DataFrame of features."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import union_all
from retailflow.session import run_concurrently
from retailflow.sources import files
from retailflow.sources.tables import store

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1024
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean `label` from string, boolean and numeric `features`.

    Features are hashed, so there is no vocabulary to fit, and rows with null or unseen values can
    still be scored. `penalty` is the L2 regularization strength.
    """

    name: str
    features: Sequence[str]
    label: str
    penalty: float = 0.02

    def train(self, train_df: DataFrame) -> PipelineModel:
        # Add one featureless example per class so the model is defined even on single-class data.
        priors = train_df.sparkSession.range(0, 2, 1, 1).selectExpr(
            "double(id) as _label"
        )
        labelled_df = train_df.select(
            *self.features, F.col(self.label).cast("double").alias("_label")
        )
        stages = [
            FeatureHasher(
                inputCols=list(self.features),
                outputCol="_features",
                numFeatures=_HASHED_FEATURES,
            ),
            LogisticRegression(
                featuresCol="_features",
                labelCol="_label",
                regParam=self.penalty,
                maxIter=25,
                tol=1e-4,
            ),
        ]
        return Pipeline(stages=stages).fit(union_all([labelled_df, priors]))

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the predicted probability of the positive class as `score`."""
        probability = vector_to_array(F.col("probability"))[1]
        return model.transform(df).select(*df.columns, probability.alias("score"))

    def save(self, spark: SparkSession, model: PipelineModel, folder: str) -> None:
        """Save a new model version. `load` ignores it until its completion marker is written."""
        version = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
        model.save(f"{folder}/{self.name}/versions/{version}")
        files.write_text_file(spark, f"{folder}/{self.name}/complete/{version}")

    def load(self, spark: SparkSession, folder: str) -> PipelineModel:
        """Load the latest complete model version saved under `folder`."""
        versions = files.entries(spark, f"{folder}/{self.name}/complete")
        if not versions:
            raise FileNotFoundError(
                f"No {self.name} model has been saved under {folder}"
            )
        return PipelineModel.load(f"{folder}/{self.name}/versions/{versions[-1]}")

    def train_and_score(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        output_cols: Sequence[str],
        folder: str,
    ) -> DataFrame:
        """Train and save a model, write `output_cols` and scores for `test_df`, and log metrics."""
        model = self.train(train_df)
        scores = self.score(model, test_df).select(*output_cols, "score")
        stored_scores, _ = run_concurrently(
            test_df.sparkSession,
            lambda: store(scores, f"{folder}/{self.name}/scores"),
            lambda: self.save(test_df.sparkSession, model, folder),
        )
        log.info("%s: %s", self.name, self.quality(stored_scores).first().asDict())
        return stored_scores

    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return one row of metrics: row count, ROC AUC, mean score and actual positive rate.

        Scores are binned first, so computing the AUC does not require sorting all rows.
        """
        positives = F.col("positives")
        negatives = F.col("negatives")
        bins = predictions.groupBy(
            F.floor(F.col("score") * _SCORE_BINS).alias("bin")
        ).agg(
            F.count_if(F.col(self.label)).alias("positives"),
            F.count_if(~F.col(self.label)).alias("negatives"),
            F.sum("score").alias("score_sum"),
        )
        negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
        pair_count = F.sum(positives).cast("double") * F.sum(negatives)
        row_count = F.sum(positives + negatives)
        return bins.withColumn("outscored", negatives_below).agg(
            row_count.alias("rows"),
            F.try_divide(F.sum(positives * F.col("outscored")), pair_count).alias(
                "roc_auc"
            ),
            (F.sum("score_sum") / row_count).alias("mean_score"),
            (F.sum(positives) / row_count).alias("true_share"),
        )
