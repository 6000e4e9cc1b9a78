"""Hourly order-volume forecaster: MLlib gradient-boosted regression trees."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.features import FEATURE_COLUMNS

# Boosting settings of the forecaster: trees, learning rate, depth, seed.
N_TREES = 100
LEARNING_RATE = 0.1
MAX_DEPTH = 3
SEED = 42
# Training rows of one task. Fitting runs hundreds of short jobs over the rows, so tasks with few rows cost more than they save.
ROWS_PER_TASK = 50_000


def forecaster_pipeline(features=FEATURE_COLUMNS, label: str = "total_orders",
                        n_trees: int = N_TREES) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_features", labelCol="_label", predictionCol="expected_volume",
                       maxIter=n_trees, stepSize=LEARNING_RATE, maxDepth=MAX_DEPTH, seed=SEED)
    return Pipeline(stages=[assembler, gbt])


def fit_forecaster(train: DataFrame, features=FEATURE_COLUMNS, label: str = "total_orders",
                   n_trees: int = N_TREES) -> PipelineModel:
    """Fit the regressor; raises ValueError when there are no training rows.

    The rows are read in as many tasks as their number calls for, however many partitions ``train`` has.
    """
    rows = train.select(*features, F.col(label).cast("double").alias("_label"))
    known = rows.count()
    if not known:
        raise ValueError("no training rows: the forecaster needs at least one feature row")
    return forecaster_pipeline(features, label, n_trees).fit(rows.coalesce(-(-known // ROWS_PER_TASK)))


def predict_volume(model: PipelineModel, df: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """``df`` with ``expected_volume`` added; null where a feature is missing."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    out = model.transform(df).drop("_features")
    return out.withColumn("expected_volume", F.when(complete, F.col("expected_volume")))
