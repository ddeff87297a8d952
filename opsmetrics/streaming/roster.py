"""Roster streams: the change audit kept current, and its agency changes as events.

Roster rows may arrive out of date order, and a late row that sorts between two earlier rows of a driver
changes what those two are compared with. Each batch therefore audits the driver names that it touches
anew, from their whole history, and replaces what was written for them.

The history is split by a hash of the name. A batch reads only the parts that hold its names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from opsmetrics.operators.history import ever_flags
from opsmetrics.plans.roster import AUDIT_FLAGS, change_rows
from opsmetrics.sources.schemas import SCHEMAS, schema_of
from opsmetrics.streaming.runner import BatchLog, latest_groups, run_batches, stream_root, stream_table

EVENT_COLUMNS = ("status_date", "driver_id", "driver_name", "prev_agency", "agency")
#: Parts of the history, a folder of each batch for each part that it has rows of.
NAME_PARTS = 32
PART = "name_part"


def _audited_rows(
    spark: SparkSession, source_dir: str, root: str, columns: list[str], condition: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Run the roster stream; return ``columns`` of the audited rows that meet ``condition``, each as last computed."""
    with_part = f"{SCHEMAS['driver_days']}, {PART} INT"
    audited_schema = change_rows(spark.createDataFrame([], schema_of("driver_days"))).select(*columns).schema
    history = BatchLog(spark, f"{root}/history", with_part, [PART])
    audited = BatchLog(spark, f"{root}/audited", audited_schema.add(PART, IntegerType()), [PART])
    names = BatchLog(spark, f"{root}/names", f"driver_name STRING, {PART} INT", [PART])
    for log in (history, audited, names):
        log.ensure()

    def step(rows: DataFrame, batch_id: int) -> None:
        history.write(rows.withColumn(PART, F.pmod(F.xxhash64("driver_name"), F.lit(NAME_PARTS)).cast("int")), batch_id)
        names.write(history.read(only=batch_id).select("driver_name", PART).distinct(), batch_id)
        touched = names.read(only=batch_id).select(F.col("driver_name").alias("_name"), F.col(PART).alias("_part"))
        parts = [r[0] for r in touched.select("_part").distinct().collect()]  # up to NAME_PARTS numbers
        known = history.read(upto=batch_id).filter(F.col(PART).isin(*parts)).join(
            touched, (F.col(PART) == F.col("_part")) & F.col("driver_name").eqNullSafe(F.col("_name")), "left_semi")
        # Names don't mix in the audit, so the part of each row can be had from its name again.
        changes = change_rows(known.select(*schema_of("driver_days").names)).filter(condition)
        audited.write(changes.withColumn(PART, F.pmod(F.xxhash64("driver_name"), F.lit(NAME_PARTS)).cast("int")), batch_id)

    run_batches(stream_table(spark, source_dir, "driver_days", max_files_per_trigger), root, step)
    return latest_groups(audited, names, ["driver_name", PART]).select(*columns)


def agency_change_events(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows where a driver's agency differs from the previous roster row of the same name."""
    root = stream_root(spark, "agency_change_events", source_dir, root=root)
    return _audited_rows(spark, source_dir, root, list(EVENT_COLUMNS), "is_agency_transfer = 1", max_files_per_trigger)


def driver_change_audit(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every roster row with the previous value, changed flag and ever-changed flag of all audited attributes.

    Ever-changed flags are taken from the current rows of a name when the result is read, so a change that
    arrives late also shows on rows that were written long before.
    """
    root = stream_root(spark, "driver_change_audit", source_dir, root=root)
    columns = change_rows(spark.createDataFrame([], schema_of("driver_days"))).columns
    return ever_flags(_audited_rows(spark, source_dir, root, columns, "true", max_files_per_trigger), "driver_name", AUDIT_FLAGS)
