"""Scalar column expressions.

Every function maps Columns to a Column and stays inside Spark's generated code:
no Python runs per row. They encode the parsing and labelling rules of the scan
log and the driver list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsmetrics.rules import INDEPENDENT_CONTRACTOR, SUBCONTRACTOR, VEHICLE_LABELS

# A whole number in text form: optional sign, digits only.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"

# White space as the report understands it: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(text: Column | str) -> Column:
    """Read text as a 32-bit signed integer; NULL unless it is a whole number in range."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def bracketed_id(operator: Column | str) -> Column:
    """Id carried by an operator tag such as ``'[123]name'``.

    Every ``'['`` is deleted, the text before the first ``']'`` is read as a
    32-bit integer. No ``']'``, empty text, fractions and out-of-range numbers
    give NULL.
    """
    stripped = F.replace(_col(operator), F.lit("["), F.lit(""))
    end = F.instr(stripped, "]")
    head = F.when(end > 0, F.substr(stripped, F.lit(1), end - 1))
    return parse_int32(head)


def last_path_id(path: Column | str) -> Column:
    """Last station id of a route path such as ``'[12,40,7]'`` (here 7).

    Brackets are deleted, the rest is split on commas and the last piece is read
    as a 32-bit integer; ``'[]'`` and a trailing comma give NULL.
    """
    bare = F.replace(F.replace(_col(path), F.lit("["), F.lit("")), F.lit("]"), F.lit(""))
    return parse_int32(F.element_at(F.split(bare, ",", -1), -1))


def json_int(payload: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object payload as a 32-bit integer.

    NULL when the payload is not a valid JSON object, the key is missing or null,
    or the value is not a whole number. A digit string such as ``"123"`` reads
    as 123.
    """
    p = _col(payload)
    # Only from_json can refuse single quotes and control characters. It stops at the end of the first value; as the
    # only item of an array, text after it is an error.
    strict = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false"}
    items = F.from_json(F.concat(F.lit("["), p, F.lit("]")), f"array<struct<`{key}`:string>>", strict)
    is_object = (F.size(items) == 1) & F.endswith(F.rtrim(p, F.lit(" \t\r\n")), F.lit("}"))
    return F.when(is_object, parse_int32(F.get_json_object(p, f"$.{key}")))


def collapse_whitespace(name: Column | str) -> Column:
    """Runs of two or more white-space characters, and any leading or trailing
    run, become one space. Nothing is trimmed: ``'  a  b '`` gives ``' a b '``."""
    pattern = f"{WHITESPACE}{{2,}}|^{WHITESPACE}+|{WHITESPACE}+$"
    return F.regexp_replace(_col(name), pattern, " ")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(text), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def weight_class(weight: Column | str, limit: float = 3999) -> Column:
    """1 above ``limit``, 0 at or below it, NULL for a NULL weight."""
    w = _col(weight)
    return F.when(w > limit, F.lit(1)).when(w <= limit, F.lit(0)).cast("int")


def vehicle_label(vehicle: Column | str, labels: Iterable[tuple[str, str]] = VEHICLE_LABELS.items()) -> Column:
    """Map raw vehicle types to reporting labels; unlisted values and NULL stay."""
    v = _col(vehicle)
    by_target: dict[str, list[str]] = {}
    for raw, target in labels:
        by_target.setdefault(target, []).append(raw)
    expr = None
    for target, raws in by_target.items():
        cond = v.isin(*raws)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return v if expr is None else expr.otherwise(v)


def contract_label(contract: Column | str, keep: str = INDEPENDENT_CONTRACTOR, other: str = SUBCONTRACTOR) -> Column:
    """Keep the independent-contractor label; anything else, NULL included, folds into ``other``."""
    return F.when(_col(contract) == keep, F.lit(keep)).otherwise(F.lit(other))


def epoch_seconds(ts: Column | str) -> Column:
    """Timestamp as epoch seconds including the fraction, as a double."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def utc_date_of_epoch(seconds: Column | str, offset_hours: int = 0) -> Column:
    """Calendar date of an epoch-seconds value in UTC shifted by ``offset_hours``.

    Independent of the session time zone.
    """
    shifted = _col(seconds) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(shifted / F.lit(86400)).cast("int"))
