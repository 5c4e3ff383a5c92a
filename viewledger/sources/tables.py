"""Read tables by name from a data directory.

A data directory is a store, an export with one `<name>.parquet` file or directory per table, or a
mix of both, such as a store that contains its landing directory `responses.parquet`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger.schemas import TableSpec
from viewledger.session import run_together
from viewledger.sources.files import SharedPath
from viewledger.sources.store import Store


def get_export_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    export_path = SharedPath(spark, get_export_path(data_dir, spec))
    return export_path.exists() or Store(spark, data_dir)[spec].exists()


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema. Fails if the table is not in `data_dir`."""
    table = Store(spark, data_dir)[spec]
    if table.exists():
        return table.read()
    return spark.read.schema(spec.schema).parquet(get_export_path(data_dir, spec))


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


def import_tables(store: Store, data_dir: str, specs: Iterable[TableSpec]) -> None:
    """Create tables in a store by copying them from a data directory."""
    copy_jobs = (
        partial(store[s].create, read_table(store.spark, data_dir, s)) for s in specs
    )
    run_together(store.spark, copy_jobs)
