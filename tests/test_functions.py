import datetime

from pyspark.sql import functions as F

from domainlens.functions.domains import (
    clean_domain,
    domain_id,
    domain_id_base64,
    full_tld_of,
    leading_int,
    list_date,
    list_provider,
    month_period,
    strict_int,
    tld_of,
    week_period,
)


def _one(spark, col, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_clean_domain_removes_schemes_and_www_anywhere(spark):
    raw = [" https://www.a.com/ ", "http://x.org//", "awww.x.org", "HTTPS://WWW.B.COM", "\tcdn.y.net\r", "   ", "a.com/path/"]
    assert _one(spark, clean_domain, raw) == ["a.com", "x.org", "ax.org", "HTTPS://WWW.B.COM", "cdn.y.net", "", "a.com/path"]


def test_clean_domain_anchored(spark):
    assert _one(spark, lambda c: clean_domain(c, anchored=True), ["https://www.swww.com.cn/"]) == ["swww.com.cn"]


def test_suffixes(spark):
    assert _one(spark, tld_of, ["shop.example.co.uk", "localhost", "A.COM"]) == ["uk", "localhost", "COM"]
    assert _one(spark, full_tld_of, ["shop.example.co.uk", "localhost", "a.com"]) == ["example.co.uk", "localhost", "com"]


def test_leading_int(spark):
    assert _one(spark, leading_int, ["12abc", " 4", "x", "", None, "\t7\r", "99999999999"]) == [12, 4, None, None, None, 7, None]


def test_strict_int(spark):
    assert _one(spark, strict_int, [" 12 ", "12abc", "", "-1", None]) == [12, None, None, -1, None]


def test_list_file_metadata(spark):
    names = ["tranco-top-1m-2025-02-16.csv", "tranco-top-1m-archive.csv", "majestic-million-2024-12-16.csv"]
    assert _one(spark, list_provider, names) == ["tranco", "tranco", "majestic"]
    assert _one(spark, list_date, names) == [datetime.date(2025, 2, 16), None, datetime.date(2024, 12, 16)]
    assert _one(spark, lambda c: list_date(c, "2024-12-15"), names)[1] == datetime.date(2024, 12, 15)


def test_week_period_matches_monday_weeks(spark):
    start = datetime.date(2019, 12, 25)
    days = [start + datetime.timedelta(days=i) for i in range(0, 2200, 3)]
    got = _one(spark, week_period, days, "date")
    assert got == [d.strftime("%Y-%W") for d in days]
    assert _one(spark, week_period, [datetime.date(2025, 1, 1), datetime.date(2024, 12, 30)], "date") == ["2025-00", "2024-53"]
    assert _one(spark, month_period, [datetime.date(2025, 1, 31)], "date") == ["2025-01"]


def test_domain_ids(spark):
    import base64
    import hashlib

    names = ["a.com", "bücher.de", "x" * 80]
    assert _one(spark, domain_id, names) == [hashlib.sha256(n.encode()).hexdigest() for n in names]
    assert _one(spark, domain_id_base64, names) == [base64.b64encode(n.encode()).decode() for n in names]


def test_utc_date_ignores_session_zone(spark):
    from domainlens.functions.domains import utc_date

    df = spark.createDataFrame([("2025-01-01 23:30:00",)], "t string").select(F.to_timestamp("t").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        want = df.select(utc_date("t")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == want == datetime.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_language_model_works_where_the_package_is_missing():
    """Executors have no copy of the package: whatever the scores need must travel with them."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    from domainlens.functions.language import language_model

    code = "import pickle, sys; m = pickle.load(sys.stdin.buffer); print(m.languages[m.scores('the house and the garden').argmax()])"
    sent = cloudpickle.dumps(language_model(("de", "en", "fr")))
    done = subprocess.run([sys.executable, "-P", "-c", code], input=sent, capture_output=True, cwd="/", env={}, timeout=60)
    assert done.stdout.strip() == b"en", done.stderr
