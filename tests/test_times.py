from pyspark.sql import functions as F

from klinekit.functions.times import bucket_start, month_of, parse_time_text, utc_label

CASES = [
    ("0", 0), ("1704067200", 1704067200000), ("1704067200000", 1704067200000),
    ("100000000000", 100000000000000), ("100000000001", 100000000001), ("20240101", 20240101000),
    ("2024-01-01", 1704067200000), ("2024-01-01 01:30", 1704072600000),
    ("2024-01-01 01:30:15", 1704072615000), ("2024-01-01T03:00:00+03:00", 1704067200000),
    ("2024-01-01T00:00:00Z", 1704067200000), ("2024-01-01T00:00:00.250Z", 1704067200250),
    ("Jan 2 2024", 1704153600000), ("01/02/2024", 1704153600000), ("1/2/2024", 1704153600000),
    ("１７０４０６７２００", 1704067200000),
]
INVALID = ["junk", " ", " 2024-01-01", "2024-02-30", "2024-13-45", "99999999999999999999",
           "56017-09-11T06:40:00+03:00", "2024-01-01T00:00", "1/2/2024 10:00", "yesterday",
           "2024-01-01\n", "1704067200\n", "Jan 2 2024\n", "2024-01-01 00:00:60", "2024-01-01T00:00:60Z"]


def test_time_text(spark):
    rows = [(c,) for c, _ in CASES] + [(c,) for c in INVALID] + [(None,), ("",)]
    df = spark.createDataFrame(rows, "raw string").select("raw", parse_time_text("raw").alias("ms"))
    got = {r.raw: r.ms for r in df.collect()}
    for raw, ms in CASES:
        assert got[raw] == ms, raw
    for raw in INVALID + [None, ""]:
        assert got[raw] is None, raw


def test_time_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-01-01",), ("Jan 2 2024",)], "raw string")
        assert [r[0] for r in df.select(parse_time_text("raw")).collect()] == [1704067200000, 1704153600000]
        lab = spark.range(1).select(utc_label(F.lit(1704067200999)), month_of(F.lit(1704067200000 - 1))).first()
        assert lab[0] == "2024-01-01 00:00:00 UTC" and lab[1] == 202312
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_and_buckets_before_1970(spark):
    r = spark.range(1).select(
        utc_label(F.lit(-1)).alias("l"), bucket_start(F.lit(-1), 3_600_000).alias("h"),
        bucket_start(F.lit(-1), 86_400_000).alias("d"),
    ).first()
    assert r.l == "1969-12-31 23:59:59 UTC"
    assert r.h == -3_600_000 and r.d == -86_400_000
