"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is written once as Parquet. Unlike a cache, the table survives
executor loss, supports column pruning and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelpace.storage.paths import COMPRESSION, ManagedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _checkpoint_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelpace-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


class ScratchSpace:
    """A private temporary folder, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = ManagedFolder.within(_checkpoint_root(spark), "parcelpace")
        self.folder.remove_at_exit()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_details: object) -> None:
        self.folder.remove()

    def materialize(
        self, df: DataFrame, *partition_by: str, compression: str | None = COMPRESSION
    ) -> DataFrame:
        """Write ``df`` to Parquet eagerly and read it back, truncating its lineage.

        Pass ``compression=None`` to use the session's default codec.
        """
        path = str(self.folder / uuid.uuid4().hex)
        df.write.partitionBy(*partition_by).parquet(path, compression=compression)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` eagerly and keep it for the lifetime of the application."""
    return ScratchSpace(df.sparkSession).materialize(df)


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return str(ScratchSpace(spark).folder)
