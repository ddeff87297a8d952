"""Table sinks: full refresh, create-if-absent, partitioned load and day upsert.

All writes go through Spark's table writers, so the storage location is the
session's warehouse (shared storage on a cluster) and every sink is safe to rerun.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _by_day(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one table partition together, large ones split by size: few files, however many tasks made them."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _create(df: DataFrame, name: str, partition_by: list[str], replace: bool) -> DataFrame:
    """Write the rows to a folder of their own, then make the table point there.

    Nothing changes for readers until all rows are written, and a folder that a stopped job left
    behind is never in the way.
    """
    spark = df.sparkSession
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.replace('.', '/')}-{uuid.uuid4()}"
    _by_day(df, partition_by).write.partitionBy(*partition_by).parquet(path)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*df.columns)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh: compute ``df``, then put it in the place of table ``name``.

    A failing computation leaves the old table as it is. The files of earlier versions stay in the
    warehouse until its retention clears them. Returns the table read back.
    """
    return _create(df, _checked(name), partition_by or [], replace=True)


def create_table_if_absent(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` from ``df`` only when no such table exists.

    An existing table is left untouched and no error is raised. Returns the table read back.
    """
    if df.sparkSession.catalog.tableExists(_checked(name)):
        return df.sparkSession.table(name)
    return _create(df, name, [], replace=False)


def load_partitioned(df: DataFrame, name: str, partition_col: str) -> DataFrame:
    """Write ``df`` as table ``name`` partitioned by ``partition_col``.

    A rerun replaces the table; it never appends. Returns the table read back in
    the column order of ``df``.
    """
    return replace_table(df, name, partition_by=[partition_col])


def replace_days(df: DataFrame, name: str, day_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Merge a recomputed range of days into a table partitioned by ``day_col``.

    Every day of ``[start, end]`` is replaced by the rows of ``df`` for that day, also when ``df`` has
    none; other days stay untouched. The rows are computed before any day changes. Rows outside the
    range, or without a day, raise a ValueError. Rerunning the merge gives the same table.
    """
    spark = df.sparkSession
    _checked(name)
    rows = stored(df)
    inside = F.coalesce(F.col(day_col).between(F.lit(start), F.lit(end)), F.lit(False))
    if outside := rows.filter(~inside).count():
        raise ValueError(f"{outside} rows for {name} are outside {start} to {end}")
    if not spark.catalog.tableExists(name):
        return _create(rows, name, [day_col], replace=False)
    partition_cols = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if partition_cols != [day_col]:
        raise ValueError(f"table {name} is partitioned by {partition_cols}, not by [{day_col!r}]")
    stored_cols = spark.table(name).columns
    filled = {r[0] for r in rows.select(day_col).distinct().collect()}  # a day each
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        _by_day(rows.select(*stored_cols), [day_col]).write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode, before)
    data_cols = ", ".join(f"`{c}`" for c in stored_cols if c != day_col)
    held = {r[0] for r in spark.table(name).filter(inside).select(day_col).distinct().collect()}
    for day in sorted(held - filled):
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (`{day_col}` = DATE'{day.isoformat()}') SELECT {data_cols} FROM {{none}}",
            none=rows.filter("false"))
    return spark.table(name).select(*df.columns)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a folder under the session warehouse when the setting is unset,
    and registers it as the checkpoint directory of the Spark context.
    """
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    For results that several later steps read: the work isn't repeated, the lineage ends here, and
    any executor can read the files. They stay until the checkpoint folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
