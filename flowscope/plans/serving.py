"""Model versions for serving: each published model stays, and one step makes the newest the served one."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from flowscope.sources.tables import data_key, work_path
from flowscope.sources.versions import current_version, publish_version


def serving_folder(spark: SparkSession, root: str) -> str:
    """Where the models for the traffic of ``root`` are published."""
    return work_path(spark, "models", data_key(spark, root, "flow_records"), "serving")


def publish_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Saves ``model`` as a new version and makes it the served one; returns its path."""
    path = f"{folder}/{uuid.uuid4().hex}"
    model.write().save(path)
    publish_version(spark, folder, path)
    return path


def served_model_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the served model; None before the first one is published."""
    return current_version(spark, folder)
