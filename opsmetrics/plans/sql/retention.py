"""Reference SQL of the retention and conversion reports and of the KPI history, default run date 2022-03-15."""

_ORDERS = """
    SELECT buyer_id AS user_id, create_timestamp AS create_time FROM order_items WHERE is_excluded = 0 AND biz_date IS NOT NULL
    UNION ALL
    SELECT user_id, create_time FROM digital_orders WHERE final_price <> 0 OR (payment_status = 'P2' AND final_price = 0)"""
_ELIGIBLE = "SELECT user_id FROM user_snapshots WHERE biz_date = DATE '2022-03-14' AND status = 1"

QUERIES = {
    "rolling_active_users": f"""
WITH active AS (
    SELECT DISTINCT biz_date, user_id FROM daily_active WHERE user_id IN ({_ELIGIBLE})
), days AS (
    SELECT CAST(unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY)) AS DATE) AS biz_date FROM active
)
SELECT d.biz_date,
    count(DISTINCT a.user_id) FILTER (a.biz_date = d.biz_date) AS active_1d,
    count(DISTINCT a.user_id) FILTER (a.biz_date > d.biz_date - 7) AS active_7d,
    count(DISTINCT a.user_id) AS active_30d
FROM days d LEFT JOIN active a ON a.biz_date BETWEEN d.biz_date - 29 AND d.biz_date
GROUP BY d.biz_date
""",
    "buyer_cohort_retention": f"""
WITH months AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(create_time * 1000000)) AS DATE) AS month
    FROM ({_ORDERS}) WHERE user_id IN ({_ELIGIBLE})
), cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size, count(*) AS buyers,
    count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
""",
    "daily_kpi_history_by_run": f"""
WITH snapshots AS (SELECT * FROM user_snapshots UNION ALL SELECT * FROM user_snapshot_archive),
eligible AS (SELECT DISTINCT biz_date + 1 AS run_date, user_id FROM snapshots WHERE status = 1),
first_orders AS (SELECT user_id, min(create_time) AS first_time FROM ({_ORDERS}) GROUP BY user_id),
sales AS (
    SELECT biz_date, epoch_us(create_time) / 1000000.0 AS create_time, shopid, userid AS user_id FROM market_sales WHERE is_shop_excluded = 0
    UNION ALL
    SELECT biz_date, create_time, 0, userid FROM digital_sales
), buyers AS (
    SELECT run_date, biz_date, count(DISTINCT user_id) FILTER (create_time = CAST(first_time AS DOUBLE)) AS daily_new_buyer,
        count(DISTINCT user_id) AS daily_buyer, count(DISTINCT shopid) AS daily_seller
    FROM sales JOIN eligible USING (user_id) LEFT JOIN first_orders USING (user_id)
    WHERE biz_date >= DATE '2022-01-01' GROUP BY run_date, biz_date
), registered AS (
    SELECT run_date, CAST(make_timestamp(registration_timestamp * 1000000) AS DATE) AS biz_date, count(DISTINCT s.user_id) AS daily_new_user
    FROM snapshots s JOIN eligible e ON s.user_id = e.user_id AND s.biz_date + 1 = e.run_date
    WHERE is_backend_created = 0 GROUP BY 1, 2
), active AS (
    SELECT run_date, biz_date, count(DISTINCT user_id) AS a1_user_count FROM daily_active JOIN eligible USING (user_id) GROUP BY 1, 2
)
SELECT run_date, biz_date, daily_new_buyer, daily_buyer, daily_seller, daily_new_user, a1_user_count
FROM buyers LEFT JOIN registered USING (run_date, biz_date) LEFT JOIN active USING (run_date, biz_date)
""",
    "new_user_conversion": f"""
WITH users AS (
    SELECT DISTINCT user_id, registration_timestamp AS registered, CAST(make_timestamp(registration_timestamp * 1000000) AS DATE) AS registration_date
    FROM user_snapshots
    WHERE biz_date = DATE '2022-03-14' AND is_backend_created = 0 AND registration_timestamp IS NOT NULL AND user_id IN ({_ELIGIBLE})
), waited AS (
    SELECT u.*, (SELECT min(o.create_time) FROM ({_ORDERS}) o WHERE o.user_id = u.user_id AND o.create_time >= u.registered) - registered AS seconds
    FROM users u
)
SELECT registration_date, count(DISTINCT user_id) AS new_users,
    CASE WHEN registration_date + 1 < DATE '2022-03-15' THEN count(DISTINCT user_id) FILTER (seconds < 86400) END AS ordered_1d,
    CASE WHEN registration_date + 7 < DATE '2022-03-15' THEN count(DISTINCT user_id) FILTER (seconds < 7 * 86400) END AS ordered_7d,
    CASE WHEN registration_date + 30 < DATE '2022-03-15' THEN count(DISTINCT user_id) FILTER (seconds < 30 * 86400) END AS ordered_30d
FROM waited GROUP BY registration_date
""",
}
