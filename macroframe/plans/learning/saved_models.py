"""Model persistence, so scoring can run independently of training."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from macroframe.sources.files import Folder


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a new model version under ``path``. The version number is assigned only after the write completes."""
    folder = Folder(spark, path)
    temp_name = f"draft-{uuid.uuid4().hex}"
    model.save(folder / temp_name)
    version = (
        max(
            (int(name.removeprefix("model-")) for name in folder.names("model-")),
            default=0,
        )
        + 1
    )
    folder.rename(temp_name, f"model-{version:06d}")


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest model version under ``path``, or return ``None`` if no model has been saved."""
    folder = Folder(spark, path)
    versions = folder.names("model-")
    return PipelineModel.load(folder / versions[-1]) if versions else None
