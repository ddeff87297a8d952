"""Running streams to completion and the batch-keyed tables they keep.

Every stream reads a source table with its declared schema through Spark's file
source, keeps its progress in a checkpoint folder and writes through sinks that
are idempotent per micro-batch id: a batch that is run again after a failure
overwrites exactly the folder it wrote before. Together with the checkpoint this
gives exactly-once results across restarts.

``BatchLog`` is an append-only Parquet table with one folder per batch id
(``<path>/batch=<id>/...``, optionally sub-partitioned). Streams use it to keep
the rows a later result depends on (scans whose user is not admitted yet, the
roster history of a driver) and to publish results. Keyed results are read back
as the latest version of each key or group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from opsmetrics.sources.schemas import schema_of
from opsmetrics.sources.sinks import checkpoint_dir

BATCH = "batch"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``source_dir`` read as a stream of its files.

    The table may be one Parquet file or a folder of files; files added later
    arrive in later micro-batches.
    """
    # A one-element brace glob matches exactly the table, whether file or folder.
    path = f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Version of the streams' plans and state layout. Raise it when a change makes old checkpoints
# incompatible; streams then start from empty state in a new folder instead of failing on the old one.
STATE_VERSION = 2


def stream_root(spark: SparkSession, query: str, source_dir: str, *parameters, root: str | None = None) -> str:
    """Folder of one stream's checkpoint and tables, by default under the session's shared checkpoint folder.

    One folder per query, state version, source folder and parameters (window, run date, rules), so
    rerunning the same query resumes where it stopped and another window starts from empty state. A ``root``
    given by the caller notes what it was first used for; using it for anything else is an error.
    """
    purpose = "|".join([f"{query}-v{STATE_VERSION}", source_dir.rstrip("/"), *map(str, parameters)])
    if root is None:
        digest = hashlib.sha1(purpose.encode()).hexdigest()[:12]
        return f"{checkpoint_dir(spark).rstrip('/')}/streams/{query}-v{STATE_VERSION}-{digest}"
    schema, path = "purpose STRING", f"{root.rstrip('/')}/purpose"
    noted = spark.createDataFrame([(purpose,)], schema).coalesce(1).write
    noted.mode("ignore").parquet(path)
    found = spark.read.schema(schema).parquet(path).first()
    if found is None:  # a run stopped before it had written the note
        noted.mode("overwrite").parquet(path)
    elif found.purpose != purpose:
        raise ValueError(f"{root} holds the state of {found.purpose}, not of {purpose}")
    return root


def run_until_caught_up(writer: DataStreamWriter, root: str) -> None:
    """Process everything the sources hold now, in as many micro-batches as their limits give, then stop."""
    query = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def run_batches(stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle(batch_rows, batch_id)`` on each micro-batch of ``stream`` until caught up."""
    run_until_caught_up(stream.writeStream.foreachBatch(handle), root)


def run_updates(aggregated: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run a streaming aggregation in update mode; ``handle`` gets each batch's changed groups."""
    run_until_caught_up(aggregated.writeStream.outputMode("update").foreachBatch(handle), root)


class BatchLog:
    """Append-only table of per-batch rows, one folder per micro-batch id.

    ``write`` overwrites the folder of its batch id, so a retried batch leaves
    the same content. Reads accept a batch range; ``partition_by`` columns are
    folder levels inside each batch, so filters on them prune folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, partition_by: Sequence[str] = ()):
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        data = [f for f in schema.fields if f.name not in self.partition_by]
        parts = [schema[c] for c in self.partition_by]
        self.data_schema = StructType(data)
        self.schema = StructType([*data, StructField(BATCH, LongType()), *parts])
        self.columns = [f.name for f in schema.fields]

    def ensure(self) -> None:
        """Create the table with an empty batch -1, so reads work before the first batch."""
        empty = self.spark.createDataFrame([], StructType([*self.data_schema.fields, *[self.schema[c] for c in self.partition_by]]))
        self.write(empty, -1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.columns).write.mode("overwrite")
        if self.partition_by:
            # Rows of a folder together, large ones split by size: few files, however many tasks made them.
            writer = df.select(*self.columns).hint("rebalance", *self.partition_by).write.mode("overwrite").partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, upto: int | None = None, only: int | None = None, before: int | None = None) -> DataFrame:
        """Rows of batches ``<= upto``, ``== only`` or ``< before`` (all when no bound is given)."""
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        b = F.col(BATCH)
        if upto is not None:
            df = df.filter(b <= upto)
        if only is not None:
            df = df.filter(b == only)
        if before is not None:
            df = df.filter(b < before)
        return df


def latest_per_key(log: BatchLog, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key (NULL keys matching NULL keys), in the log's column order."""
    df = log.read()
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).filter(F.col(BATCH) == F.col("_newest")).select(*log.columns)


def latest_groups(rows: BatchLog, groups: BatchLog, group_cols: Sequence[str]) -> DataFrame:
    """Rows of the batch that last recomputed each group.

    ``groups`` records, per batch, every group whose rows that batch replaced
    (also groups it left empty), so a group's current rows are those of its
    newest recomputation.
    """
    n = groups.read().groupBy(*group_cols).agg(F.max(BATCH).alias(BATCH)).alias("n")
    r = rows.read().alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in group_cols] + [F.col(f"r.{BATCH}") == F.col(f"n.{BATCH}")]
    return r.join(n, cond, "left_semi").select(*rows.columns)
