"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from viewledger.session import is_local
from viewledger.sources.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


class Scratch:
    """A private working directory under the checkpoint directory.

    When used as a context manager, it is removed on exit. Otherwise it remains until the
    application ends, so lazily evaluated results can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique, unused path in this directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Materialize a DataFrame and return it with its lineage truncated.

        Unlike an RDD checkpoint, Parquet gives later steps column pruning and size statistics.
        """
        path = path or self.new_path()
        df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)
