import datetime

from pyspark.sql import functions as F

from domainlens.operators import registry as G
from domainlens.operators.common import with_positions
from domainlens.sources import sinks


def test_register_domains_is_idempotent(spark):
    incoming = spark.createDataFrame([("a.com",), ("A.com",), ("a.com",), ("b",)], "domain string")
    first = G.registry_state(None, incoming, "2025-03-01T00:00:00Z")
    again = G.registry_state(first, incoming, "2025-04-01T00:00:00Z")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    rows = {r.domain: r for r in first.collect()}
    assert set(rows) == {"a.com", "A.com", "b"}
    assert rows["b"].tld == "b" and rows["a.com"].created_at == datetime.datetime(2025, 3, 1)


def test_profile_upsert_non_null_wins(spark):
    cols = "domain string, domain_id string, index_date string, about_the_source array<string>, in_their_own_words string, update_date string"
    old = spark.createDataFrame([("a", "ia", "2019", ["x"], "old words", "d0"), ("b", "ib", None, None, "b", "d0")], cols)
    new = spark.createDataFrame([("a", "ia", None, [], "", None)], cols).drop("update_date")
    got = {r.domain: r for r in G.upsert_source_profiles(old, new).collect()}
    assert got["a"].index_date == "2019" and got["a"].about_the_source == [] and got["a"].in_their_own_words == ""
    assert got["a"].update_date == "d0" and got["b"].in_their_own_words == "b"


def test_source_list_parsing(spark):
    # made-up description lists in the shapes the export produces
    raw = ["['a', \"it's\", None]", "plain text", "", "[]", "[1, 2]", "['unclosed", None, " ['x']"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(G.parse_source_list(F.col("raw"))).collect()]
    assert got == [["a", "it's", None], ["plain text"], [], [], ["[1, 2]"], ["['unclosed"], None, ["x"]]


def test_positions_equal_brute_force_with_hot_rank(spark):
    rows = [(1 if i % 3 == 0 else i, f"d{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "rank int, domain string").repartition(7)
    got = sorted((r.domain, r.position) for r in with_positions(df, ["rank", "domain"]).collect())
    brute = sorted(rows, key=lambda r: (r[0], r[1]))
    want = sorted((d, i + 1) for i, (_, d) in enumerate(brute))
    assert got == want


def test_partitioned_upsert_round_trip(spark, scratch):
    path = f"{scratch}/history"
    cols = "provider string, data_date date, domain string, rank int"
    d1, d2 = datetime.date(2025, 1, 1), datetime.date(2025, 1, 2)
    sinks.upsert_partitioned(spark, spark.createDataFrame([("t", d1, "a", 1), ("t", d2, "a", 2)], cols), path, ["provider", "data_date", "domain"], ["provider", "data_date"])
    late = spark.createDataFrame([("t", d1, "a", 9), ("t", d1, "b", 3)], cols)
    for _ in range(2):
        sinks.upsert_partitioned(spark, late, path, ["provider", "data_date", "domain"], ["provider", "data_date"])
    got = sorted((r.data_date, r.domain, r.rank) for r in spark.read.parquet(path).collect())
    assert got == [(d1, "a", 9), (d1, "b", 3), (d2, "a", 2)]


def test_csv_round_trip_encodes_arrays(spark, scratch):
    df = spark.createDataFrame([("a", ["x", "ü"]), ("b", [])], "domain string, links array<string>")
    sinks.write_csv_table(df, f"{scratch}/csv")
    back = spark.read.option("header", True).csv(f"{scratch}/csv")
    parsed = back.select("domain", F.from_json("links", "array<string>").alias("links"))
    assert sorted(map(tuple, parsed.collect())) == [("a", ["x", "ü"]), ("b", [])]


def test_unify_rankings_and_attach_ids(spark):
    from domainlens.operators.ranks import unify_rankings

    d = datetime.date(2025, 1, 1)
    tranco = spark.createDataFrame([("a.com", 1, d)], "domain string, rank int, data_date date")
    majestic = spark.createDataFrame([("a.com", 5, 3, d)], "domain string, global_rank int, ref_subnets int, data_date date")
    long = unify_rankings({"tranco": tranco, "majestic": majestic})
    got = sorted((r.provider, r.rank, r.ref_subnets, r.version) for r in long.collect())
    assert got == [("majestic", 5, 3, "2025-01-01"), ("tranco", 1, None, "2025-01-01")]
    registry = G.registry_state(None, spark.createDataFrame([("a.com",)], "domain string"), "2025-03-01T00:00:00Z")
    rows = spark.createDataFrame([("a.com", 1), ("zz", 2)], "domain string, rank int")
    got_ids = {r.domain: r.domain_id for r in G.attach_domain_ids(rows, registry).collect()}
    assert got_ids["zz"] is None and got_ids["a.com"] == registry.first().domain_id


def test_resume_after_log(spark):
    numbered = spark.createDataFrame([(i, f"u{i}") for i in range(1, 8)], "no long, url string")
    log = spark.createDataFrame([(1,), (3,)], "no long")
    got = sorted((r.no, r.batch_no) for r in G.resume_after_log(numbered, log, size=2).collect())
    assert got == [(4, 0), (5, 0), (6, 1), (7, 1)]
    empty_log = spark.createDataFrame([], "no long")
    assert G.resume_after_log(numbered, empty_log, size=2).count() == 7
    assert G.resume_after_log(numbered, None, size=2).count() == 7


def test_upsert_by_key_replaces_whole_rows(spark):
    cols = "provider string, data_date date, domain string, rank int"
    d = datetime.date(2025, 1, 1)
    old = spark.createDataFrame([("t", d, "a", 1), ("t", d, "b", 2)], cols)
    new = spark.createDataFrame([("t", d, "a", 9)], cols)
    merged = G.upsert_by_key(old, new, ["provider", "data_date", "domain"])
    assert sorted((r.domain, r.rank) for r in merged.collect()) == [("a", 9), ("b", 2)]
    again = G.upsert_by_key(merged, new, ["provider", "data_date", "domain"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
