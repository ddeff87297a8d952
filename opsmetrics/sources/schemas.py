"""Declared schemas of the input tables.

Jobs read sources with these schemas instead of trusting whatever the files say,
so a column that arrives with another type fails the job at read time.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Parcel scan log, one row per scan event per feed.
    "tracking": (
        "shipment_id BIGINT, user_id BIGINT, operator STRING, status INT, content_station_id INT, "
        "order_path STRING, biz_date DATE, region_code STRING, tz_type STRING, ctime BIGINT, content STRING"
    ),
    # Parcel master, one row per shipment x market x time-zone variant.
    "shipments": (
        "shipment_id BIGINT, dest_station_id INT, chargeable_weight DOUBLE, bulky_type INT, "
        "channel_id INT, region_code STRING, tz_type STRING"
    ),
    # Current driver list.
    "drivers": (
        "driver_id BIGINT, driver_name STRING, contract_type STRING, driver_status STRING, "
        "fms_vehicle_type STRING, driver_group_name STRING, agency STRING"
    ),
    # Agency change history: the agency in force from transfer_date on.
    "agency_transfers": "driver_id BIGINT, transfer_date DATE, agency_history STRING",
    # Station lookup.
    "stations": "station_id INT, region_gen STRING, subregion STRING, hub STRING",
    # Daily driver roster.
    "driver_days": (
        "status_date DATE, driver_id BIGINT, driver_name STRING, agency STRING, fms_vehicle_type STRING, "
        "station_name STRING, parcel_hub STRING, driver_status STRING, driver_group_name STRING, "
        "shift_code STRING, updated_at TIMESTAMP"
    ),
    # Daily user dimension snapshots.
    "user_snapshots": (
        "user_id BIGINT, status INT, biz_date DATE, registration_timestamp BIGINT, is_backend_created INT"
    ),
    # Snapshots of earlier days; no day is in both tables.
    "user_snapshot_archive": (
        "user_id BIGINT, status INT, biz_date DATE, registration_timestamp BIGINT, is_backend_created INT"
    ),
    # Marketplace order items, all history.
    "order_items": (
        "buyer_id BIGINT, order_id BIGINT, create_timestamp BIGINT, is_excluded INT, biz_date DATE"
    ),
    # Marketplace sale lines.
    "market_sales": (
        "biz_date DATE, create_time TIMESTAMP, shopid BIGINT, userid BIGINT, is_shop_excluded INT"
    ),
    # Digital-goods orders, all history.
    "digital_orders": (
        "user_id BIGINT, order_id STRING, create_time BIGINT, final_price DOUBLE, payment_status STRING"
    ),
    # Digital sale lines.
    "digital_sales": "biz_date DATE, create_time BIGINT, userid BIGINT",
    # One row per active user-day.
    "daily_active": "biz_date DATE, user_id BIGINT",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])
