"""Reference SQL of the marketplace KPIs, default run date 2022-03-15 (snapshot 2022-03-14)."""

import datetime as dt


def kpi_ctes(run_date: dt.date, suffix: str = "", min_year: int = 2022) -> str:
    """CTEs eligible, first_orders, sales, bs, nu, a1 and kpis (each name + suffix) for one run date."""
    snap = (run_date - dt.timedelta(days=1)).isoformat()
    s = suffix
    return f"""
eligible{s} AS (SELECT DISTINCT user_id FROM user_snapshots WHERE biz_date = DATE '{snap}' AND status = 1),
orders{s} AS (
    SELECT buyer_id AS user_id, create_timestamp AS create_time
    FROM order_items WHERE is_excluded = 0 AND biz_date IS NOT NULL
    UNION ALL
    SELECT user_id, create_time FROM digital_orders
    WHERE final_price <> 0 OR (payment_status = 'P2' AND final_price = 0)
),
first_orders{s} AS (SELECT user_id, MIN(create_time) AS create_time FROM orders{s} GROUP BY user_id),
sales{s} AS (
    SELECT biz_date, epoch_us(create_time) / 1000000.0 AS create_time, shopid, userid
    FROM market_sales WHERE is_shop_excluded = 0
    UNION ALL
    SELECT biz_date, CAST(create_time AS DOUBLE), CAST(0 AS BIGINT), userid FROM digital_sales
),
bs{s} AS (
    SELECT x.biz_date,
           COUNT(DISTINCT CASE WHEN f.user_id IS NOT NULL THEN x.userid END) AS daily_new_buyer,
           COUNT(DISTINCT x.userid) AS daily_buyer,
           COUNT(DISTINCT x.shopid) AS daily_seller
    FROM sales{s} x
    LEFT JOIN first_orders{s} f ON x.userid = f.user_id AND x.create_time = CAST(f.create_time AS DOUBLE)
    WHERE x.userid IN (SELECT user_id FROM eligible{s}) AND year(x.biz_date) >= {min_year}
    GROUP BY x.biz_date
),
nu{s} AS (
    SELECT CAST(make_timestamp(registration_timestamp * 1000000) AS DATE) AS biz_date,
           COUNT(DISTINCT user_id) AS daily_new_user
    FROM user_snapshots
    WHERE biz_date = DATE '{snap}' AND is_backend_created = 0 AND user_id IN (SELECT user_id FROM eligible{s})
    GROUP BY 1
),
a1{s} AS (
    SELECT biz_date, COUNT(DISTINCT user_id) AS a1_user_count
    FROM daily_active WHERE biz_date IS NOT NULL AND user_id IN (SELECT user_id FROM eligible{s})
    GROUP BY biz_date
),
kpis{s} AS (
    SELECT b.biz_date, b.daily_new_buyer, b.daily_buyer, b.daily_seller, n.daily_new_user, a.a1_user_count
    FROM bs{s} b LEFT JOIN nu{s} n ON b.biz_date = n.biz_date LEFT JOIN a1{s} a ON b.biz_date = a.biz_date
)"""


RUN = dt.date(2022, 3, 15)

USER_SNAPSHOT_FOR_DAY = "SELECT * FROM user_snapshots WHERE biz_date = DATE '2022-03-14'"

ELIGIBLE_USERS = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM eligible"

FIRST_ORDER_TIMES = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM first_orders"

UNIFIED_SALES_FACTS = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM sales"

DAILY_ACTIVE_USERS = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM a1"

DAILY_NEW_USERS = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM nu"

DAILY_BUYERS_SELLERS = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM bs"

DAILY_MARKETPLACE_KPIS = f"WITH {kpi_ctes(RUN)}\nSELECT * FROM kpis"

ELIGIBILITY_CHANGES = """
SELECT * FROM (
    SELECT user_id,
           COALESCE(bool_or(biz_date = DATE '2022-03-13' AND status = 1), false) AS was_eligible,
           COALESCE(bool_or(biz_date = DATE '2022-03-14' AND status = 1), false) AS is_eligible
    FROM user_snapshots WHERE biz_date IN (DATE '2022-03-13', DATE '2022-03-14')
    GROUP BY user_id
) t WHERE was_eligible <> is_eligible
"""

_COUNTS = ("daily_new_buyer", "daily_buyer", "daily_seller", "daily_new_user", "a1_user_count")

KPI_RESTATEMENT_DIFF = f"""WITH {kpi_ctes(dt.date(2022, 3, 14), "_r1")},
{kpi_ctes(RUN, "_r2")}
SELECT COALESCE(b.biz_date, a.biz_date) AS biz_date,
       {", ".join(f"b.{c} AS {c}_before" for c in _COUNTS)},
       {", ".join(f"a.{c} AS {c}_after" for c in _COUNTS)}
FROM kpis_r1 b FULL OUTER JOIN kpis_r2 a ON b.biz_date = a.biz_date
WHERE b.biz_date IS NULL OR a.biz_date IS NULL
   OR {" OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _COUNTS)}
"""

QUERIES = {
    "user_snapshot_for_day": USER_SNAPSHOT_FOR_DAY,
    "eligible_users": ELIGIBLE_USERS,
    "first_order_times": FIRST_ORDER_TIMES,
    "unified_sales_facts": UNIFIED_SALES_FACTS,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "daily_new_users": DAILY_NEW_USERS,
    "daily_buyers_sellers": DAILY_BUYERS_SELLERS,
    "daily_marketplace_kpis": DAILY_MARKETPLACE_KPIS,
    "eligibility_changes": ELIGIBILITY_CHANGES,
    "kpi_restatement_diff": KPI_RESTATEMENT_DIFF,
}
