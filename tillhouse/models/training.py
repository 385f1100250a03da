"""Train, save and apply classifiers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.frames import union_by_name
from tillhouse.session import create_literal_df

# Temporal train/test split: the model queries train on data before this timestamp and predict from it onwards.
CUTOFF = datetime(2025, 1, 1)
NUM_HASHED_FEATURES = 1 << 14
PRIOR_WEIGHT = 1e-3


def add_prior_examples(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the features, ``label`` and ``weight``, plus two low-weight rows so fitting works on empty input."""
    weighted_df = train_df.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight")
    )
    prior_df = create_literal_df(
        train_df.sparkSession,
        [(0.0, PRIOR_WEIGHT), (1.0, PRIOR_WEIGHT)],
        "label double, weight double",
    )
    return union_by_name([weighted_df, prior_df.coalesce(1)]).fillna(0)


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not already exist.

    Numeric values are used as is. Strings and booleans are hashed, so missing and unseen values need no vocabulary.
    """
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            family="binomial", weightCol="weight", regParam=0.003, maxIter=40, tol=1e-4
        ),
    ]
    Pipeline(stages=stages).fit(
        add_prior_examples(train_df, feature_cols, label_col)
    ).save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``, using the classifier saved at ``model_path``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
