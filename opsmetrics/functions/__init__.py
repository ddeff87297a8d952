"""Column expressions used by the pipelines; all are built-in Spark expressions."""

from opsmetrics.functions.columns import (
    bracketed_id,
    collapse_whitespace,
    contract_label,
    epoch_seconds,
    json_int,
    last_path_id,
    parse_int32,
    trim_whitespace,
    utc_date_of_epoch,
    vehicle_label,
    weight_class,
)

__all__ = [
    "bracketed_id",
    "collapse_whitespace",
    "contract_label",
    "epoch_seconds",
    "json_int",
    "last_path_id",
    "parse_int32",
    "trim_whitespace",
    "utc_date_of_epoch",
    "vehicle_label",
    "weight_class",
]
