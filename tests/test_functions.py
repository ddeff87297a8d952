from pyspark.sql import functions as F

from opsmetrics.functions import columns as C


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_bracketed_id(spark):
    df = one_col(spark, ["[12]x", "12]x", "x", "[]x", "[7.5]x", "[3000000000]x", "", None, "[[5]]y", "[-3]z"])
    got = [r[0] for r in df.select(C.bracketed_id("s")).collect()]
    assert got == [12, 12, None, None, None, None, None, None, 5, -3]


def test_last_path_id(spark):
    df = one_col(spark, ["[1,2,3]", "[9]", "[]", "[1,2,]", None, "[1,x]"])
    assert [r[0] for r in df.select(C.last_path_id("s")).collect()] == [3, 9, None, None, None, None]


def test_json_int(spark):
    # Payloads are made up for the test; the truncated one and the last two are deliberately broken JSON.
    df = one_col(spark, ['{"pre_driver_id": 7}', "{}", '{"pre_driver_id": "123"}', '{"pre_driver_id": null}',
                         '{"pre_driver_id": 12, "remark": "cut', '{"pre_driver_id": 1.5}', None, "[1]",
                         "{'pre_driver_id': 7}", '{"pre_driver_id": 7, "remark": "a\tb"}'])
    got = [r[0] for r in df.select(C.json_int("s", "pre_driver_id")).collect()]
    assert got == [7, None, 123, None, None, None, None, None, None, None]


def test_whitespace_rules(spark):
    df = one_col(spark, ["  a  b ", "a\tb", "a \t b", "x", None, " ab"])
    got = [r[0] for r in df.select(C.collapse_whitespace("s")).collect()]
    assert got == [" a b ", "a\tb", "a b", "x", None, " ab"]
    trimmed = [r[0] for r in one_col(spark, [" A ", "\tB\n", None]).select(C.trim_whitespace("s")).collect()]
    assert trimmed == ["A", "B", None]


def test_labels_and_weight_class(spark):
    veh = one_col(spark, ["Tricycle", "3WA", "Van", "2WL", "4WAUV", None])
    assert [r[0] for r in veh.select(C.vehicle_label("s")).collect()] == ["3WC", "3WL", "Van", "2WH", "4WH", None]
    con = one_col(spark, ["Independent Contractor (IC)", None, "IC"])
    assert [r[0] for r in con.select(C.contract_label("s")).collect()] == [
        "Independent Contractor (IC)", "Subcontractor (Agency)", "Subcontractor (Agency)"]
    w = one_col(spark, [3999.0, 4000.0, None, 0.0], "w double")
    assert [r[0] for r in w.select(C.weight_class("w")).collect()] == [0, 1, None, 0]


def test_epoch_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Manila")
    try:
        df = one_col(spark, [0, 86399, 86400, -1], "t bigint")
        got = [r[0].isoformat() for r in df.select(C.utc_date_of_epoch("t")).collect()]
        assert got == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]
        shifted = df.select(C.utc_date_of_epoch("t", 8)).collect()
        assert shifted[1][0].isoformat() == "1970-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_int32_rejects_out_of_range(spark):
    df = one_col(spark, ["2147483647", "2147483648", "+5", " 5", "05"])
    assert [r[0] for r in df.select(C.parse_int32(F.col("s"))).collect()] == [2147483647, None, 5, None, 5]


def test_ids_reject_text_after_the_number_or_object(spark):
    from pyspark.sql import functions as F

    from opsmetrics.functions.columns import bracketed_id, json_int

    rows = [("[12\n]x", '{"pre_driver_id": 7} xx'), ("[12]x", ' {"pre_driver_id": 7}\n'), ("[1]", '{"pre_driver_id": 7},{}')]
    got = spark.createDataFrame(rows, "tag string, payload string").select(bracketed_id("tag"), json_int(F.col("payload"), "pre_driver_id"))
    assert [tuple(r) for r in got.collect()] == [(None, None), (12, 7), (1, None)]
