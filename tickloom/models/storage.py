"""Save and load models that have only a few numeric parameters. A saved model is never overwritten."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write the fields of a dataclass as one line of JSON."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(asdict(model)))).write.text(
        path
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`."""
    return model_class(**json.loads(spark.read.text(path).first()[0]))
