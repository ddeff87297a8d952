"""Business constants of the last-mile and marketplace reports.

They are gathered in one frozen dataclass so that a job can be rerun for another
market or another label set without touching the pipeline code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Scan status codes: out for delivery, delivered, handover assigned, handover done.
DELIVERY_ASSIGNED = (2, 149)
DELIVERY_SUCCESS = (4, 150)
HANDOVER_ASSIGNED = 50
HANDOVER_SUCCESS = 137

# Vehicle types that are not delivery vehicles; matched exactly on the raw value.
DENIED_VEHICLE_TYPES = (
    "6WH",
    "10WH",
    "8WH",
    "6WF",
    "Operator",
    "Backroom",
    "default",
    "Inhouse Checkers (Big Sellers)",
)

# Reporting vehicle labels: raw value -> reporting value; unlisted values stay.
VEHICLE_LABELS = {
    "3WH": "3WC",
    "3WC": "3WC",
    "Tricycle": "3WC",
    "3WA": "3WL",
    "3WL": "3WL",
    "2WL": "2WH",
    "4WL": "4WH",
    "4WAUV": "4WH",
    "4WCV": "4WH",
}

# Contract labels: the independent-contractor label is kept, all else folds in.
INDEPENDENT_CONTRACTOR = "Independent Contractor (IC)"
SUBCONTRACTOR = "Subcontractor (Agency)"


@dataclass(frozen=True)
class Rules:
    """Filters and label maps of the driver productivity report."""

    region: str = "PH"
    tz_type: str = "local"
    channel_id: int = 1
    scan_statuses: tuple[int, ...] = DELIVERY_ASSIGNED + DELIVERY_SUCCESS + (HANDOVER_ASSIGNED, HANDOVER_SUCCESS)
    delivery_assigned: tuple[int, ...] = DELIVERY_ASSIGNED
    delivery_success: tuple[int, ...] = DELIVERY_SUCCESS
    handover_assigned: int = HANDOVER_ASSIGNED
    handover_success: int = HANDOVER_SUCCESS
    bulky_weight_limit: float = 3999
    denied_vehicle_types: tuple[str, ...] = DENIED_VEHICLE_TYPES
    vehicle_labels: tuple[tuple[str, str], ...] = tuple(VEHICLE_LABELS.items())
    independent_contractor: str = INDEPENDENT_CONTRACTOR
    subcontractor: str = SUBCONTRACTOR
    excluded_agency: str = "In-house"
    # Local days of the market are UTC+8.
    local_utc_offset_hours: int = 8


DEFAULT_RULES = Rules()

# Default report window of the productivity report, both ends inclusive.
DEFAULT_START = dt.date(2024, 10, 1)
DEFAULT_END = dt.date(2024, 10, 15)

# Default run date of the marketplace KPIs; the snapshot read is the day before.
DEFAULT_RUN_DATE = dt.date(2022, 3, 15)
DEFAULT_MIN_YEAR = 2022


def as_date(value: dt.date | str | None, default: dt.date | None = None) -> dt.date:
    """Accept a date, an ISO string, or None (falls back to ``default`` or today)."""
    if value is None:
        return default if default is not None else dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
