"""Reference SQL of the roster reports."""

ORDER = (
    "status_date ASC NULLS LAST, driver_id ASC NULLS LAST, updated_at ASC NULLS LAST, agency ASC NULLS LAST, "
    "fms_vehicle_type ASC NULLS LAST, station_name ASC NULLS LAST, parcel_hub ASC NULLS LAST, "
    "driver_status ASC NULLS LAST, driver_group_name ASC NULLS LAST, shift_code ASC NULLS LAST"
)

ATTRIBUTES = (
    ("driver_id", "is_driver_id_change"),
    ("agency", "is_agency_transfer"),
    ("fms_vehicle_type", "is_fms_vehicle_type_change"),
    ("station_name", "is_station_change"),
    ("parcel_hub", "is_parcel_hub_change"),
    ("driver_status", "is_driver_status_change"),
    ("driver_name", "is_driver_name_change"),
    ("driver_group_name", "is_driver_group_name_change"),
)

_LAGS = ",\n        ".join(f"LAG({a}) OVER w AS prev_{a}" for a, _ in ATTRIBUTES)
_FLAGS = ",\n        ".join(
    f"CASE WHEN prev_{a} IS NOT NULL AND {a} IS NOT NULL AND prev_{a} <> {a} THEN 1 ELSE 0 END AS {f}"
    for a, f in ATTRIBUTES
)
_ALLS = ",\n    ".join(
    f"CASE WHEN driver_name IS NOT NULL THEN MAX({f}) OVER (PARTITION BY driver_name) ELSE 0 END AS {f}_all"
    for _, f in ATTRIBUTES
)



def flagged_cte(order: str = ORDER) -> str:
    """CTEs lagged and flagged: roster rows with previous values and row-level change flags."""
    return f"""
lagged AS (
    SELECT *, {_LAGS}
    FROM driver_days
    WINDOW w AS (PARTITION BY driver_name ORDER BY {order})
),
flagged AS (
    SELECT *, {_FLAGS}
    FROM lagged
)"""


FLAGGED_CTE = flagged_cte()

# Ever-changed flags over the rows of CTE flagged.
EVER_FLAGS = _ALLS

DRIVER_ATTRIBUTE_CHANGE_AUDIT = f"""
WITH {FLAGGED_CTE}
SELECT *, {_ALLS}
FROM flagged
"""

DRIVERS_EVER_CHANGED_AGENCY = f"""
WITH {FLAGGED_CTE}
SELECT driver_name, MIN(status_date) AS first_change_date, COUNT(*) AS n_changes
FROM flagged
WHERE driver_name IS NOT NULL AND is_agency_transfer = 1
GROUP BY driver_name
"""

DRIVER_CHANGE_COUNTS = f"""
WITH {FLAGGED_CTE}
SELECT driver_name, COUNT(*) AS n_rows, {", ".join(f"CAST(SUM({f}) AS BIGINT) AS n_{f}" for _, f in ATTRIBUTES)}
FROM flagged
GROUP BY driver_name
"""

AGENCY_TRANSFER_HISTORY_FROM_DAYS = f"""
WITH {FLAGGED_CTE}
SELECT DISTINCT driver_id, status_date AS transfer_date, agency AS agency_history
FROM flagged
WHERE is_agency_transfer = 1 AND driver_id IS NOT NULL
"""

DRIVER_DAY_DUPLICATE_FLAGS = """
SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY status_date, driver_id) > 1 THEN 1 ELSE 0 END AS is_duplicate
FROM driver_days
"""

DRIVER_DAY_DUPLICATE_FLAGS_BY_BATCH = """
SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY updated_at, status_date, driver_id) > 1 THEN 1 ELSE 0 END AS is_duplicate
FROM driver_days
"""

DRIVER_ROSTER_HISTORY = """
WITH latest AS (
    SELECT *, (driver_name, agency, fms_vehicle_type, station_name, driver_status, driver_group_name) AS attributes
    FROM driver_days
    QUALIFY row_number() OVER (
        PARTITION BY driver_id, status_date
        ORDER BY updated_at DESC NULLS LAST, driver_name NULLS LAST, agency NULLS LAST, fms_vehicle_type NULLS LAST,
            station_name NULLS LAST, parcel_hub NULLS LAST, driver_status NULLS LAST, driver_group_name NULLS LAST, shift_code NULLS LAST
    ) = 1
), first_days AS (
    SELECT * FROM latest
    WINDOW w AS (PARTITION BY driver_id ORDER BY status_date)
    QUALIFY row_number() OVER w = 1 OR attributes IS DISTINCT FROM lag(attributes) OVER w
)
SELECT driver_id, status_date AS valid_from, lead(status_date) OVER (PARTITION BY driver_id ORDER BY status_date) AS valid_to,
    driver_name, agency, fms_vehicle_type, station_name, driver_status, driver_group_name
FROM first_days
"""

DRIVER_DAY_DUPLICATE_GROUPS = """
SELECT status_date, driver_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct_rows
FROM (
    SELECT status_date, driver_id, driver_name, agency, fms_vehicle_type, station_name, parcel_hub,
           driver_status, driver_group_name, shift_code, updated_at, COUNT(*) AS copies
    FROM driver_days
    GROUP BY ALL
) t
GROUP BY status_date, driver_id
HAVING SUM(copies) > 1
"""

# Driver ids linked through shared names: reachability over id-name-id links, labelled by the smallest id.
DRIVER_IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.driver_id AS src, b.driver_id AS dst
    FROM driver_days a JOIN driver_days b ON a.driver_name = b.driver_name
    WHERE a.driver_id IS NOT NULL AND b.driver_id IS NOT NULL
),
reach(src, dst) AS (
    SELECT DISTINCT driver_id, driver_id FROM driver_days WHERE driver_id IS NOT NULL
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
labels AS (SELECT src AS driver_id, MIN(dst) AS cluster_id FROM reach GROUP BY src)
SELECT driver_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""

QUERIES = {
    "driver_identity_clusters": DRIVER_IDENTITY_CLUSTERS,
    "driver_attribute_change_audit": DRIVER_ATTRIBUTE_CHANGE_AUDIT,
    "drivers_ever_changed_agency": DRIVERS_EVER_CHANGED_AGENCY,
    "driver_change_counts": DRIVER_CHANGE_COUNTS,
    "agency_transfer_history_from_days": AGENCY_TRANSFER_HISTORY_FROM_DAYS,
    "driver_day_duplicate_flags": DRIVER_DAY_DUPLICATE_FLAGS,
    "driver_day_duplicate_flags_by_batch": DRIVER_DAY_DUPLICATE_FLAGS_BY_BATCH,
    "driver_roster_history": DRIVER_ROSTER_HISTORY,
    "driver_day_duplicate_groups": DRIVER_DAY_DUPLICATE_GROUPS,
}
