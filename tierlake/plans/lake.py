"""The lake layout: one folder per layer, one versioned table per entity."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierlake.plans.tables import VersionedTable
from tierlake.session import new_run_folder

LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Tables addressed by layer and name under one root folder (local or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[tuple[str, str], VersionedTable] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake under the cluster's shared folder."""
        return cls(spark, new_run_folder(spark, label))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> VersionedTable:
        key = (layer, name)
        if key not in self._tables:
            self._tables[key] = VersionedTable(self.spark, self.path(layer, name))
        return self._tables[key]

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of a streaming query writing into this lake."""
        return f"{self.root}/_checkpoints/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"
