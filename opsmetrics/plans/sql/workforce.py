"""Reference SQL of the reports on drivers' work."""

from opsmetrics.plans.sql.parcels import TAG_ID

_RESOLVED = f"""
    SELECT DISTINCT CASE WHEN user_id = 0 THEN {TAG_ID} ELSE user_id END AS driver_id, shipment_id, status, content_station_id, biz_date, ctime
    FROM tracking
    WHERE status IN (2, 4, 149, 150, 50, 137) AND region_code = 'PH' AND tz_type = 'local' AND content_station_id IS NOT NULL
        AND user_id IN (SELECT user_id FROM tracking WHERE operator <> '')"""

QUERIES = {
    "driver_work_shifts": f"""
WITH ordered AS (
    SELECT *, ctime - lag(ctime) OVER (PARTITION BY driver_id ORDER BY ctime) AS gap
    FROM ({_RESOLVED}) WHERE driver_id IS NOT NULL AND ctime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 14400) OVER (PARTITION BY driver_id ORDER BY ctime) AS shift FROM ordered
), shifts AS (
    SELECT driver_id, min(ctime) AS shift_start, max(ctime) AS shift_end, count(DISTINCT content_station_id) AS stations,
        count(DISTINCT shipment_id) FILTER (status IN (4, 150)) AS delivered
    FROM numbered GROUP BY driver_id, shift
)
SELECT *, CASE WHEN shift_end > shift_start THEN delivered / ((shift_end - shift_start) / 3600) END AS delivered_per_hour FROM shifts
""",
    "agency_transfer_effect": f"""
WITH days AS (
    SELECT driver_id, biz_date, count(DISTINCT shipment_id) FILTER (status IN (4, 150)) AS delivered FROM ({_RESOLVED}) GROUP BY driver_id, biz_date
), stays AS (
    SELECT driver_id, transfer_date, regexp_replace(agency_history, '^\\s+|\\s+$', '', 'g') AS agency,
        lead(transfer_date) OVER (PARTITION BY driver_id ORDER BY transfer_date NULLS LAST, agency_history NULLS LAST) AS until
    FROM agency_transfers
), moves AS (
    SELECT *, lag(agency) OVER d AS from_agency, lag(transfer_date) OVER d AS from_start
    FROM stays WHERE transfer_date IS NOT NULL AND (until IS NULL OR until > transfer_date)
    WINDOW d AS (PARTITION BY driver_id ORDER BY transfer_date)
), sides AS (
    SELECT from_agency, m.agency AS to_agency, m.driver_id, m.transfer_date,
        (SELECT (count(*), sum(delivered)) FROM days w WHERE w.driver_id = m.driver_id AND w.biz_date >= m.from_start
            AND w.biz_date < m.transfer_date AND w.biz_date >= m.transfer_date - 14) AS before,
        (SELECT (count(*), sum(delivered)) FROM days w WHERE w.driver_id = m.driver_id AND w.biz_date >= m.transfer_date
            AND (m.until IS NULL OR w.biz_date < m.until) AND w.biz_date < m.transfer_date + 14) AS after
    FROM moves m WHERE from_agency <> m.agency
)
SELECT from_agency, to_agency, count(*) AS transfers, sum(before[2]) / sum(before[1]) AS before_per_day, sum(after[2]) / sum(after[1]) AS after_per_day
FROM sides WHERE before[1] > 0 AND after[1] > 0 GROUP BY from_agency, to_agency
""",
}
