"""Reference SQL (DuckDB dialect) of what each stream holds once its whole input has arrived.

Most streams end equal to a batch report, so they share its SQL; the two below
have no batch counterpart of their own.
"""

from __future__ import annotations

from opsmetrics.plans.sql import REFERENCE_SQL
from opsmetrics.plans.sql.roster import FLAGGED_CTE

# Every distinct full scan row once.
DISTINCT_SCANS = "SELECT DISTINCT * FROM tracking"

# Roster rows whose agency differs from the previous row of the same driver name.
AGENCY_CHANGE_EVENTS = f"""
WITH {FLAGGED_CTE}
SELECT status_date, driver_id, driver_name, prev_agency, agency
FROM flagged
WHERE is_agency_transfer = 1
"""

QUERIES: dict[str, str] = {
    "scan_dedup": DISTINCT_SCANS,
    "agency_change_events": AGENCY_CHANGE_EVENTS,
    "daily_active_users": REFERENCE_SQL["daily_active_users"],
    "daily_buyers_sellers": REFERENCE_SQL["daily_buyers_sellers"],
}
