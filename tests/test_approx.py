"""Approximate counts stay within max(1, 5%) of the exact counts, on the same rows."""

from opsmetrics.plans import last_mile, marketplace, scan_quality


def within(exact_rows, approx_rows, key_len):
    exact = {tuple(r[:key_len]): r[key_len:] for r in exact_rows}
    approx = {tuple(r[:key_len]): r[key_len:] for r in approx_rows}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for ev, av in zip(e, approx[k]):
            assert abs(av - ev) <= max(1, 0.05 * ev), (k, ev, av)
            assert ev != 0 or av == 0


def test_approx_buyers_sellers(spark, sf001):
    within(marketplace.daily_buyers_sellers(spark, sf001).collect(),
           marketplace.approx_daily_buyers_sellers(spark, sf001).collect(), 1)


def test_approx_active_users(spark, sf001):
    within(marketplace.daily_active_users(spark, sf001).collect(),
           marketplace.approx_daily_active_users(spark, sf001).collect(), 1)


def test_approx_station_deliveries(spark, sf001):
    within(last_mile.station_daily_deliveries(spark, sf001).collect(),
           scan_quality.approx_station_daily_deliveries(spark, sf001).collect(), 2)


def test_approx_window_reach(spark, sf001):
    scans = last_mile.resolved_scans(spark, sf001)
    exact = (scans.select("shipment_id").distinct().count(),
             scans.filter("driver_id is not null").select("driver_id").distinct().count(),
             scans.select("content_station_id").distinct().count())
    (row,) = scan_quality.approx_window_reach(spark, sf001).collect()
    within([("all",) + exact], [("all",) + tuple(row)], 1)
