"""Model registry that stores model versions and tracks which one is being served."""

import uuid

from pyspark.sql import SparkSession

from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.sources.storage import Folder

_METADATA_FILE = "registry.json"


def load_serving_model(spark: SparkSession, path: str, name: str) -> TreeEnsemble:
    """Load the serving model from a registry, a directory of saved models or a plain node table."""
    if _METADATA_FILE in (folder := Folder(spark, path)):
        return ModelRegistry(
            spark, path, **folder.read_json(_METADATA_FILE)
        ).in_service(name)
    return TreeEnsemble.load(spark, path, name)


class ModelRegistry:
    """Stores each model version in its own directory and keeps a sequentially numbered promotion log.

    A promotion is a single small file, published only after its version has been saved. A run that fails before
    that point leaves the serving model unchanged.

    Args:
        initial_models: path to the models to serve until the first promotion.
    """

    def __init__(self, spark: SparkSession, path: str, initial_models: str) -> None:
        self.spark = spark
        self.path = path
        self.initial_models = initial_models
        if _METADATA_FILE not in (folder := Folder(spark, path)):
            folder.publish_json(
                _METADATA_FILE,
                {"initial_models": Folder(spark, initial_models).qualified_path()},
            )

    def in_service(self, name: str) -> TreeEnsemble:
        """Load the most recently promoted version of the model, or the initial model if none has been promoted."""
        promotions = self._promotions(name)
        if not (filenames := promotions.names()):
            return TreeEnsemble.load(self.spark, self.initial_models, name)
        return self.version(name, promotions.read_json(filenames[-1])["version"])

    def version(self, name: str, version: str) -> TreeEnsemble:
        """Load a saved version, whether or not it was ever promoted."""
        return TreeEnsemble.load(self.spark, f"{self.path}/versions/{version}", name)

    def add_version(self, model: TreeEnsemble) -> str:
        """Save a model without promoting it, and return its version ID."""
        version = f"{len(Folder(self.spark, f'{self.path}/versions').names()) + 1:06d}-{uuid.uuid4().hex[:8]}"
        model.save(self.spark, f"{self.path}/versions/{version}")
        return version

    def promote(self, name: str, version: str) -> None:
        """Make a saved version the serving model. Promote an older version to roll back."""
        if name not in Folder(self.spark, f"{self.path}/versions/{version}"):
            raise ValueError(f"model {name!r} has no version {version}")
        promotions = self._promotions(name)
        promotions.publish_json(
            f"{len(promotions.names()) + 1:06d}.json", {"version": version}
        )

    def _promotions(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/promotions/{name}")
