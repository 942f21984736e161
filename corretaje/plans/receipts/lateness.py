"""Predict which receipts will be collected late, since late collection delays the agent's commission."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions.keys import extract_modality
from corretaje.plans.receipts.loading import COLLECTION

_CATEGORICAL_FEATURES = [
    "modalidad",
    "idpais",
    "iddivisa",
    "desc_tipo_recibo",
    "has_amount",
]
_NUMERIC_FEATURES = ["num_periodo", "num_recibo", "importe_total_recibo"]
FEATURE_COLUMNS = [*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES]


def _log_bucket(column_name: str) -> Column:
    """Bucket a column's magnitude on a log scale in steps of 0.1, so that many receipts share the same features."""
    return F.coalesce(
        F.round(F.log1p(F.abs(F.col(column_name).cast("double"))), 1), F.lit(0.0)
    )


def build_labelled_examples(receipts: DataFrame, grace_days: int) -> DataFrame:
    """Build the features and the `late` label for collections that have both an issue and a collection date."""
    collections = receipts.where(F.col("tipo_mvto") == COLLECTION).dropna(
        subset=["fecha_emision", "fecha_cobro"]
    )
    derived_columns = {
        "late": F.datediff("fecha_cobro", "fecha_emision") > grace_days,
        "modalidad": extract_modality("cod_operacion"),
        "has_amount": F.col("importe_total_recibo").isNotNull(),
        **{name: _log_bucket(name) for name in _NUMERIC_FEATURES},
    }
    return collections.withColumns(derived_columns).select(
        "id", "fecha_emision", "late", *FEATURE_COLUMNS
    )


def split_train_test(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split the examples into a training set (issued before the cutoff) and a test set (issued on or after it)."""
    is_before_cutoff = F.col("fecha_emision") < F.lit(cutoff)
    return examples.where(is_before_cutoff), examples.where(~is_before_cutoff)


def train_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to all examples.

    Identical examples are aggregated into one weighted row, so the receipts are scanned once rather than once per
    iteration. Feature hashing avoids a fitting pass over the categories and handles nulls and unseen values.
    """
    weighted = examples.groupBy(
        *FEATURE_COLUMNS, F.col("late").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    # Add one featureless example per label as a uniform prior, so the fit is defined for any training set.
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=4096,
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(
        weighted.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return `id`, `late` and the predicted probability `p_late` for each example."""
    return model.transform(examples).select(
        "id", "late", vector_to_array(F.col("probability"))[1].alias("p_late")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the receipt count, the share of late receipts, the Brier score and the ROC AUC.

    The AUC is the probability that a late receipt scores higher than an on-time one. It is computed on scores rounded
    to four decimal places, so the unpartitioned window sorts at most 10,001 rows.
    """
    error = F.col("p_late") - F.col("late").cast("double")
    bins = predictions.groupBy(F.round("p_late", 4).alias("score")).agg(
        F.count_if("late").alias("late"),
        F.count_if(~F.col("late")).alias("punctual"),
        F.sum(error**2).alias("error"),
    )
    n_on_time_below = (
        F.sum("punctual").over(Window.orderBy("score")) - F.col("punctual") / 2
    )
    n_late = F.sum("late")
    n_on_time = F.sum("punctual")
    return bins.withColumn("wins", F.col("late") * n_on_time_below).agg(
        F.coalesce(n_late + n_on_time, F.lit(0)).alias("n_receipts"),
        F.try_divide(n_late, n_late + n_on_time).alias("late_share"),
        F.try_divide(F.sum("error"), n_late + n_on_time).alias("brier_score"),
        F.try_divide(F.sum("wins"), n_late.cast("double") * n_on_time).alias(
            "area_under_roc"
        ),
    )
