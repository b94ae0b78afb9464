"""Property tests: merges are idempotent, enrichment keeps rows, shares sum to 1, partitioning does not matter."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from domainlens.functions.domains import clean_domain, week_period
from domainlens.operators import census as C
from domainlens.operators import ranks as R
from domainlens.operators import registry as G
from domainlens.operators.common import with_positions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

labels = st.sampled_from(["a", "b", "www", "x1", "https", "shop", "api"])
domains = st.lists(labels, min_size=1, max_size=3).map(".".join)
raw_domains = st.tuples(
    st.sampled_from(["", " ", "\t", "https://", "http://", "www.", "https://www."]),
    domains,
    st.sampled_from(["", "/", "//", "\r", " \r\n"]),
).map("".join)


def _python_clean(v):
    d = v.strip(" \t\r\n").replace("https://", "").replace("http://", "").replace("www.", "")
    return d.rstrip("/")


@SETTINGS
@given(st.lists(raw_domains, min_size=1, max_size=30))
def test_clean_domain_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(clean_domain("v")).collect()] == [_python_clean(v) for v in values]


@SETTINGS
@given(st.lists(st.dates(datetime.date(1990, 1, 1), datetime.date(2040, 12, 31)), min_size=1, max_size=40))
def test_week_period_matches_strftime(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_period("d")).collect()] == [d.strftime("%Y-%W") for d in days]


lines = st.lists(
    st.tuples(
        st.sampled_from(["tranco-top-1m-2025-01-01.csv", "tranco-top-1m-2025-01-02.csv", "umbrella-top-1m-2025-01-01.csv"]),
        st.integers(1, 6),
        st.sampled_from(["1", "2", " 3", "4x", "x", ""]),
        st.sampled_from(["a.com", "b.com", " a.com", "", "A.com"]),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=40,
)


def _rank_rows(spark, rows):
    data = [(f, n, r, d, None, datetime.datetime(2025, 1, 3, h)) for f, n, r, d, h in rows]
    return spark.createDataFrame(data, "file_name string, line_no long, rank string, domain string, open_page_rank string, landed_at timestamp")


@SETTINGS
@given(lines, st.integers(1, 5))
def test_ingest_does_not_depend_on_partitioning(spark, rows, parts):
    df = _rank_rows(spark, rows)
    one = sorted(map(tuple, R.ingest_rank_lists(df.coalesce(1)).collect()))
    many = sorted(map(tuple, R.ingest_rank_lists(df.repartition(parts)).collect()))
    assert one == many
    keys = [(r[2], r[3], r[1]) for r in one]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(lines)
def test_history_upsert_is_idempotent(spark, rows):
    hist = R.ingest_rank_lists(_rank_rows(spark, rows))
    keys = ["provider", "data_date", "domain"]
    once = G.upsert_by_key(hist, hist, keys)
    twice = G.upsert_by_key(once, hist, keys)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(map(tuple, hist.collect()))


@SETTINGS
@given(st.lists(st.tuples(domains, st.integers(1, 200), st.sampled_from([None, -2, -1, 0, 1])), min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_enrichment_keeps_rows_and_shares_sum_to_one(spark, rows):
    listed = spark.createDataFrame([(r, d) for d, r, _ in rows], "rank int, domain string")
    tlds = spark.createDataFrame([(1, "com", "gTLD"), (2, "a", "ccTLD"), (3, "a", "gTLD")], "line_no int, tld string, tld_type string")
    countries = spark.createDataFrame([(1, "AA", "Aland", "AAA", "a"), (2, "AB", "Other", "ABB", "a")], "line_no int, country_code string, country_name string, country_alpha3_code string, cctld string")
    whois = spark.createDataFrame([], "domain string, has_primary boolean, has_secondary boolean, p_code string, s_code string, p_raw string")
    resolved = C.resolve_country(listed, whois, tlds, countries)
    assert resolved.count() == listed.count()
    probes = spark.createDataFrame([(r, d, 1, s) for d, r, s in rows if s is not None], "rank int, domain string, pass_no int, dnssec_score int")
    results = probes.withColumn("dnssec_status", F.lit("x"))
    master = C.census_master(resolved, results)
    assert master.count() == listed.count()
    shares = [r.share for r in C.dnssec_distribution(master).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9
    for band in {r.band for r in C.dnssec_by_rank_band(master).collect()}:
        in_band = [r.share for r in C.dnssec_by_rank_band(master).collect() if r.band == band]
        assert abs(sum(in_band) - 1.0) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.text("abc", min_size=1, max_size=3)), min_size=1, max_size=60, unique_by=lambda t: t[1]), st.integers(1, 6))
def test_positions_are_a_permutation_in_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "rank int, domain string").repartition(parts)
    got = sorted((r.position, r.rank, r.domain) for r in with_positions(df, ["rank", "domain"]).collect())
    want = [(i + 1, r, d) for i, (r, d) in enumerate(sorted(rows))]
    assert got == want
