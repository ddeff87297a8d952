"""Reference SQL of the parcel reports."""

# Id of an operator tag: the text before the first ']' without any '[', if it is a whole number.
TAG_HEAD = "split_part(replace(operator, '[', ''), ']', 1)"
TAG_ID = f"CASE WHEN contains(operator, ']') AND regexp_full_match({TAG_HEAD}, '[+-]?[0-9]+') THEN TRY_CAST({TAG_HEAD} AS INTEGER) END"
_PAYLOAD = "json_extract_string(CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END, '$.pre_driver_id')"
_PAYLOAD_ID = f"CASE WHEN regexp_full_match({_PAYLOAD}, '[+-]?[0-9]+') THEN TRY_CAST({_PAYLOAD} AS INTEGER) END"

QUERIES = {
    "parcel_custody_history": f"""
WITH scans AS (
    SELECT DISTINCT shipment_id, ctime, status,
        CASE WHEN status = 50 THEN {_PAYLOAD_ID} WHEN user_id = 0 THEN {TAG_ID} ELSE user_id END AS holder
    FROM tracking
    WHERE status IN (2, 4, 149, 150, 50, 137) AND region_code = 'PH' AND tz_type = 'local' AND content_station_id IS NOT NULL
        AND user_id IN (SELECT user_id FROM tracking WHERE operator <> '')
), marked AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY shipment_id, holder ORDER BY ctime, status) AS island
    FROM scans WHERE holder IS NOT NULL AND ctime IS NOT NULL
    WINDOW w AS (PARTITION BY shipment_id ORDER BY ctime, status, holder)
), held AS (
    SELECT shipment_id, holder, min(ctime) AS from_ctime, min((ctime, status, holder)) AS place, max((ctime, status)) AS last_scan
    FROM marked GROUP BY shipment_id, holder, island
)
SELECT shipment_id, row_number() OVER p AS spell_no, holder AS driver_id, from_ctime,
    lead(from_ctime) OVER p AS to_ctime, last_scan[2] AS last_status
FROM held WINDOW p AS (PARTITION BY shipment_id ORDER BY place)
""",
    "first_attempt_delivery_rates": """
WITH scans AS (
    SELECT *, CAST(make_timestamp(ctime * 1000000) + INTERVAL 8 HOUR AS DATE) AS local_day
    FROM tracking WHERE region_code = 'PH' AND tz_type = 'local' AND ctime IS NOT NULL
), dispatched AS (
    SELECT * FROM scans WHERE status IN (2, 149)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ctime, content_station_id NULLS LAST) = 1
), parcels AS (
    SELECT d.local_day AS dispatch_date, d.content_station_id AS station_id,
        (SELECT min(s.local_day) FROM scans s WHERE s.shipment_id = d.shipment_id AND s.status IN (4, 150) AND s.ctime >= d.ctime) AS delivery_day
    FROM dispatched d
)
SELECT dispatch_date, station_id, count(*) AS parcels,
    count(*) FILTER (delivery_day = dispatch_date) AS delivered_same_day,
    count(*) FILTER (delivery_day > dispatch_date) AS delivered_later,
    count(*) FILTER (delivery_day IS NULL) AS undelivered,
    count(*) FILTER (delivery_day = dispatch_date) / count(*) AS same_day_rate
FROM parcels GROUP BY dispatch_date, station_id
""",
    "station_backlog_by_day": """
WITH scans AS (
    SELECT *, CAST(make_timestamp(ctime * 1000000) + INTERVAL 8 HOUR AS DATE) AS local_day
    FROM tracking WHERE region_code = 'PH' AND tz_type = 'local' AND ctime IS NOT NULL
), days AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2024-10-15', INTERVAL 1 DAY)) AS DATE) AS backlog_date),
deliveries AS (SELECT shipment_id, min(local_day) AS delivery_day FROM scans WHERE status IN (4, 150) GROUP BY shipment_id),
places AS (
    SELECT backlog_date, shipment_id, max((ctime, status, content_station_id, local_day)) AS latest
    FROM days JOIN scans ON local_day <= backlog_date WHERE content_station_id IS NOT NULL GROUP BY backlog_date, shipment_id
)
SELECT backlog_date, latest[3] AS station_id, count(*) AS parcels, count(*) FILTER (backlog_date - latest[4] >= 3) AS idle_parcels
FROM places LEFT JOIN deliveries USING (shipment_id)
WHERE delivery_day IS NULL OR delivery_day > backlog_date
GROUP BY backlog_date, latest[3]
""",
    "delivery_lead_times": """
WITH scans AS (SELECT * FROM tracking WHERE region_code = 'PH' AND tz_type = 'local' AND ctime IS NOT NULL),
starts AS (
    SELECT shipment_id, min(ctime) AS first_scan, min(ctime) FILTER (status IN (2, 149)) AS dispatch FROM scans GROUP BY shipment_id
), parcels AS (
    SELECT s.shipment_id, first_scan, dispatch, min(d.ctime) AS delivery
    FROM starts s JOIN scans d ON d.shipment_id = s.shipment_id AND d.status IN (4, 150) AND d.ctime >= s.dispatch
    GROUP BY ALL
), hubs AS (SELECT DISTINCT shipment_id, dest_station_id FROM shipments WHERE region_code = 'PH' AND tz_type = 'local'),
stages AS (
    SELECT dest_station_id, 'before_dispatch' AS stage, dispatch - first_scan AS seconds FROM parcels LEFT JOIN hubs USING (shipment_id)
    UNION ALL
    SELECT dest_station_id, 'out_for_delivery', delivery - dispatch FROM parcels LEFT JOIN hubs USING (shipment_id)
    UNION ALL
    SELECT dest_station_id, 'total', delivery - first_scan FROM parcels LEFT JOIN hubs USING (shipment_id)
)
SELECT dest_station_id AS parcel_hub_id, stage, count(*) AS parcels,
    list_sort(list(seconds))[(count(*) * 50 + 99) // 100] AS median_seconds,
    list_sort(list(seconds))[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM stages GROUP BY dest_station_id, stage
""",
}
