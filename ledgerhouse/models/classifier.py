"""Fraud classifier trained on labels from analyst reviews."""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerhouse.models.traits import TRANSACTION_FEATURES
from ledgerhouse.scratch import checkpoint_to_parquet

FEATURES = [*TRANSACTION_FEATURES, "segment", "expired"]
NUM_HASH_FEATURES = 2**13
REGULARISATION = 0.01
MAX_ITERATIONS = 25


def with_account_features(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account-level `FEATURES` to the output of `build_transaction_features`."""
    enriched = features.join(
        accounts.select("account_id", "segment", "expires_at"), "account_id", "left"
    )
    return enriched.withColumn("expired", col("txn_ts") >= col("expires_at")).drop(
        "expires_at"
    )


def train_classifier(features: DataFrame, labels: DataFrame, models_dir: str) -> str:
    """Train a scorecard on the labelled transactions and return the saved model's path.

    A scorecard is a logistic regression with one weight per feature value. Values are hashed
    rather than indexed, so a value unseen during training simply carries no weight.
    """
    examples = features.join(labels, "txn_id").withColumn(
        "label", col("is_fraud").cast("long")
    )
    # Laplace smoothing: one featureless example per class keeps the fit well-defined even if
    # analysts have not confirmed any fraud yet.
    prior = features.sparkSession.range(2, numPartitions=1).toDF("label")
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4, weightCol="count"
    )
    # Aggregate identical examples into weighted rows so iteration cost does not grow with reviews.
    smoothed = examples.unionByName(prior, allowMissingColumns=True)
    training = checkpoint_to_parquet(smoothed.groupBy(*FEATURES, "label").count())
    model_dir = f"{models_dir}/scorecard-{uuid4().hex}"
    Pipeline(stages=[hasher, regression]).fit(training).save(model_dir)
    return model_dir


def classify(features: DataFrame, model_dir: str) -> DataFrame:
    """Compute each transaction's ``score``, from 0 to 1, using a saved model.

    Fraud is reviewed far more often than legitimate activity, so the score is suitable for
    ranking but overestimates the probability of fraud.
    """
    scored = PipelineModel.load(model_dir).transform(features)
    return scored.select(
        "txn_id", "account_id", vector_to_array("probability")[1].alias("score")
    )
