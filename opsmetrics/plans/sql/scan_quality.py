"""Reference SQL of the scan and history quality reports, default window 2024-10-01..2024-10-15."""

WINDOW = "BETWEEN DATE '2024-10-01' AND DATE '2024-10-15'"


def as_int32(text: str) -> str:
    """A whole number in text form read as a 32-bit integer, else NULL."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def tag_id(operator: str) -> str:
    s = f"replace({operator}, '[', '')"
    return as_int32(f"(CASE WHEN strpos({s}, ']') > 0 THEN substr({s}, 1, strpos({s}, ']') - 1) END)")


def payload_id(content: str) -> str:
    ok = f"(json_valid({content}) AND json_type({content}) = 'OBJECT')"
    return as_int32(f"(CASE WHEN {ok} THEN json_extract_string({content}, '$.pre_driver_id') END)")


QUARANTINE_BAD_SCANS = f"""
SELECT * FROM (
    SELECT *,
           CASE WHEN user_id IS NULL THEN 'null_user'
                WHEN user_id = 0 AND {tag_id('operator')} IS NULL THEN 'bad_operator_tag'
                WHEN content_station_id IS NULL THEN 'null_station'
                WHEN ctime IS NULL THEN 'null_ctime'
                WHEN status IN (50, 137) AND {payload_id('content')} IS NULL THEN 'bad_handover_payload'
                WHEN tz_type = 'local' AND biz_date <> CAST(make_timestamp((ctime + 28800) * 1000000) AS DATE)
                    THEN 'late'
           END AS reason
    FROM tracking WHERE biz_date {WINDOW}
) t WHERE reason IS NOT NULL
"""

REPEATED_SCAN_COUNTS = """
SELECT *, COUNT(*) AS copies FROM tracking GROUP BY ALL HAVING COUNT(*) > 1
"""

AGENCY_TRANSFER_ANOMALIES = """
SELECT DISTINCT * FROM (
    SELECT driver_id, transfer_date, 'same_day_tie' AS issue FROM agency_transfers
    GROUP BY driver_id, transfer_date
    HAVING COUNT(DISTINCT agency_history) + MAX(CASE WHEN agency_history IS NULL THEN 1 ELSE 0 END) >= 2
    UNION ALL
    SELECT driver_id, transfer_date, 'repeated_row' FROM agency_transfers
    GROUP BY driver_id, transfer_date, agency_history HAVING COUNT(*) > 1
    UNION ALL
    SELECT driver_id, transfer_date, 'null_date' FROM agency_transfers WHERE transfer_date IS NULL
    UNION ALL
    SELECT driver_id, transfer_date, 'null_agency' FROM agency_transfers WHERE agency_history IS NULL
    UNION ALL
    SELECT driver_id, transfer_date, 'unknown_driver' FROM agency_transfers
    WHERE driver_id NOT IN (SELECT driver_id FROM drivers)
) t
"""

# Local-feed scans per feed day by days between the scan's local day and the feed day.
SCAN_ARRIVAL_LAG = f"""
SELECT biz_date,
       datediff('day', CAST(make_timestamp((ctime + 28800) * 1000000) AS DATE), biz_date) AS lag_days,
       COUNT(*) AS scans,
       COUNT(DISTINCT shipment_id) AS shipments
FROM tracking
WHERE biz_date {WINDOW} AND region_code = 'PH' AND tz_type = 'local' AND ctime IS NOT NULL
GROUP BY ALL
"""

QUERIES = {
    "quarantine_bad_scans": QUARANTINE_BAD_SCANS,
    "repeated_scan_counts": REPEATED_SCAN_COUNTS,
    "agency_transfer_anomalies": AGENCY_TRANSFER_ANOMALIES,
    "scan_arrival_lag": SCAN_ARRIVAL_LAG,
}
