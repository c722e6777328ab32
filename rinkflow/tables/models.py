"""Storage for fitted models, their metadata and their evaluation metrics."""

import logging
from typing import Any
from uuid import uuid4

from pyspark.ml.regression import GeneralizedLinearRegressionModel

from rinkflow.folders import StorageFolder
from rinkflow.operators.classifier import ChanceModel

logger = logging.getLogger(__name__)


class ModelRegistry:
    """A registry of the numbered versions of a single model."""

    def __init__(self, folder: StorageFolder):
        self.folder = folder

    def record(self, metadata: dict[str, Any]) -> None:
        """Register a new model version with the given `metadata`."""
        self.folder.write_note(self.folder.last_note_number() + 1, metadata)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest version's metadata, or None if the registry is empty."""
        return self.folder.read_note(self.folder.last_note_number())

    def save(self, fitted: ChanceModel, holdout_metrics: dict[str, Any]) -> None:
        """Save a fitted model and log its metrics on the holdout set."""
        model_dir = f"fit-{uuid4().hex}"
        fitted.model.save((self.folder / model_dir).path)
        self.record(
            {
                "files": model_dir,
                "features": list(fitted.features),
                "held_out": holdout_metrics,
            }
        )
        logger.info(
            "Saved a model in %s. On held-out rows: %s",
            self.folder.path,
            holdout_metrics,
        )

    def load(self) -> ChanceModel:
        """Load the most recently saved model."""
        metadata = self.latest()
        if metadata is None:
            raise FileNotFoundError(f"No model has been saved in {self.folder.path}")
        model = GeneralizedLinearRegressionModel.load(
            (self.folder / metadata["files"]).path
        )
        return ChanceModel(model, metadata["features"])
