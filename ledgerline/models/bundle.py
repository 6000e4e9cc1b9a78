"""Saving and loading the forecaster and detector as one unit with their input schema."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ledgerline.models import forecaster
from ledgerline.models.isolation_forest import Forest, score_forest


@dataclass
class VolumeModels:
    """The trained forecaster and anomaly detector, scored together."""
    forecaster: PipelineModel
    detector: Forest
    input_schema: list  # [(name, type)] of the feature columns

    @property
    def features(self):
        return tuple(n for n, _ in self.input_schema)

    def check_input(self, df: DataFrame) -> None:
        missing = [n for n in self.features if n not in df.columns]
        if missing:
            raise ValueError(f"input lacks model features: {', '.join(missing)}")

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` plus expected_volume, anomaly_score and is_anomaly."""
        self.check_input(df)
        with_volume = forecaster.predict_volume(self.forecaster, df, self.features)
        return score_forest(self.detector, with_volume)


def save_models(models: VolumeModels, path: str) -> str:
    """Write the unit: forecaster pipeline, forest node table, then metadata last."""
    spark = SparkSession.getActiveSession()
    models.forecaster.write().overwrite().save(f"{path}/forecaster")
    spark.createDataFrame(models.detector.nodes).write.mode("overwrite").parquet(f"{path}/forest")
    meta = {"input_schema": models.input_schema, "sample_size": models.detector.sample_size,
            "threshold": models.detector.threshold}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")
    return path


def load_models(spark: SparkSession, path: str) -> VolumeModels:
    """Read a unit written by :func:`save_models`; the node table is bounded in size."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    nodes = spark.read.parquet(f"{path}/forest").orderBy("tree_id", "node_id").toPandas()
    schema = [tuple(x) for x in meta["input_schema"]]
    forest = Forest(nodes=nodes, features=tuple(n for n, _ in schema),
                    sample_size=int(meta["sample_size"]), threshold=meta["threshold"])
    return VolumeModels(PipelineModel.load(f"{path}/forecaster"), forest, schema)


def feature_schema(df: DataFrame, features) -> list:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return [(n, types[n]) for n in features]

