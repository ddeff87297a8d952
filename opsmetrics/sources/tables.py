"""Read source tables with their declared schemas.

A source directory holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a folder of files). Reads are lazy: filters and column selections of
the jobs reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.sources.schemas import SCHEMAS, schema_of


class SchemaMismatch(TypeError):
    """A source column is missing or has another type than declared."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, name: str, every_file: bool = False) -> None:
    """Fail when the stored schema differs from the declared one.

    Only Parquet footers are read, so the check costs no data scan: one of them, or those of every file,
    which Spark reads as a distributed job that fails when the files' types differ.
    """
    stored = {f.name: f.dataType for f in spark.read.option("mergeSchema", every_file).parquet(path).schema.fields}
    for field in schema_of(name).fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing from {path}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, source_dir: str, name: str, check: bool = True, extra: bool = False) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema.

    ``extra``: columns that aren't declared follow the declared ones, with the types that the files have.
    """
    path = table_path(source_dir, name)
    if check:
        check_schema(spark, path, name)
    if not extra:
        return spark.read.schema(schema_of(name)).parquet(path)
    table, declared = spark.read.parquet(path), schema_of(name).names
    return table.select(*declared, *[f"`{c}`" for c in table.columns if c not in declared])


class SourceTables:
    """The tables of a source folder as attributes, each opened on first use.

    ``prepared`` tables take the place of those in the folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str, **prepared: DataFrame):
        self._spark, self._source_dir = spark, source_dir
        vars(self).update(prepared)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = read_table(self._spark, self._source_dir, name)
        setattr(self, name, table)
        return table


@dataclass(frozen=True)
class LastMileSources:
    """Inputs of the last-mile reports."""

    tracking: DataFrame
    shipments: DataFrame
    drivers: DataFrame
    stations: DataFrame
    agency_transfers: DataFrame

    @staticmethod
    def load(spark: SparkSession, source_dir: str) -> SourceTables:
        return SourceTables(spark, source_dir)


@dataclass(frozen=True)
class MarketplaceSources:
    """Inputs of the marketplace KPIs."""

    user_snapshots: DataFrame
    order_items: DataFrame
    digital_orders: DataFrame
    market_sales: DataFrame
    digital_sales: DataFrame
    daily_active: DataFrame

    @staticmethod
    def load(spark: SparkSession, source_dir: str) -> SourceTables:
        return SourceTables(spark, source_dir)
