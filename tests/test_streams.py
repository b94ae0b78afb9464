"""File streams: landed CSV lists ingested across a restart equal the batch ingest of the same files."""

import os

from pyspark.sql import functions as F

from domainlens.operators import ranks as R
from domainlens.sources import files, sinks
from domainlens.streaming import ranks as SR

# made-up daily lists: a late file, a repeated line and a dirty rank
DROPS = [
    {"tranco-top-1m-2025-01-01.csv": "1,a.com\n2,b.com\n", "tranco-top-1m-2025-01-02.csv": "1,b.com\n2,a.com\n2,a.com\n"},
    {"umbrella-top-1m-2025-01-02.csv": "1,api.a.com\nx,bad.com\n", "tranco-top-1m-2024-12-31.csv": "7abc,c.com\n"},
]


def test_csv_stream_equals_batch_across_restart(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    history, quarantine = f"{scratch}/history", f"{scratch}/quarantine"
    os.makedirs(landing)
    for drop in DROPS:
        for name, text in drop.items():
            with open(os.path.join(landing, name), "w") as fh:
                fh.write(text)
        SR.start_rank_file_ingest(spark, landing, history, quarantine, ckpt).awaitTermination()
    # a replay of the whole landing folder from the same checkpoint adds nothing
    SR.start_rank_file_ingest(spark, landing, history, quarantine, ckpt).awaitTermination()
    streamed = sorted(map(tuple, SR.read_history(spark, history).collect()))
    raw = files.read_rank_list(spark, landing).withColumn("open_page_rank", F.lit(None).cast("string"))
    batch = sorted(map(tuple, R.ingest_rank_lists(raw).collect()))
    assert streamed == batch and len(batch) == 6
    assert spark.read.parquet(quarantine).count() == 1


def _capture(cid, domain, path, status, body, day):
    from datetime import datetime, timezone

    at = datetime(2025, 1, day, tzinfo=timezone.utc)
    return (cid, domain, f"https://{domain}{path}", status, body, None, at)


def _files_by_bucket(root):
    out = {}
    for name in os.listdir(root):
        if name.startswith("bucket="):
            out[name] = sorted(f for f in os.listdir(os.path.join(root, name)) if f.endswith(".parquet"))
    return out


def test_pricing_batches_rewrite_touched_buckets_and_equal_batch(spark, sf001, scratch):
    from domainlens.operators import pricing as P
    from domainlens.streaming import pricing as SP

    countries = spark.read.parquet(os.path.join(sf001, "countries.parquet"))
    page = '<html lang="{0}"><body><main><p>Plan {1} 10 per month</p><a href="/pricing">pricing</a></main></body></html>'
    # made-up captures: many domains first, then a later capture for one and a 404 for another
    first = [_capture(i, f"site{i}.com", "/pricing", 200, page.format("en", "$"), 1) for i in range(1, 40)]
    second = [
        _capture(100, "site1.com", "/pricing", 200, page.format("de", "€"), 2),
        _capture(101, "site2.com", "/pricing", 404, None, 2),
    ]
    state, table = f"{scratch}/state", f"{scratch}/pricing"
    SP.merge_pricing_batch(spark, spark.createDataFrame(first, SP.CAPTURE), countries, state, table)
    before, rows_before = _files_by_bucket(state), _files_by_bucket(table)
    SP.merge_pricing_batch(spark, spark.createDataFrame(second, SP.CAPTURE), countries, state, table)
    after, rows_after = _files_by_bucket(state), _files_by_bucket(table)
    touched = {r.b for r in spark.createDataFrame([("site1.com",), ("site2.com",)], "domain string").select(SP.state_bucket().alias("b")).collect()}
    for bucket, names in before.items():
        if int(bucket.split("=")[1]) not in touched:
            assert after[bucket] == names and rows_after[bucket] == rows_before[bucket]
    assert any(after[f"bucket={b}"] != before[f"bucket={b}"] for b in touched)

    everything = spark.createDataFrame(first + second, SP.CAPTURE)
    batch = P.pricing_records(P.pick_pricing_endpoint(everything), countries)
    cols = batch.columns
    streamed = spark.read.parquet(table).select(*cols)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    assert streamed.filter(F.col("domain") == "site2.com").count() == 0
    assert streamed.count() == 38


def test_rows_in_buckets_are_replaced_and_removed(spark, scratch):
    """Against a dictionary, with a batch that only removes, one that only adds, and one repeated."""
    from domainlens.sources import sinks

    schema, path, want = "k string, v int", f"{scratch}/table", {}
    for new, gone in [({"a": 1, "b": 2, "c": 3}, []), ({}, ["a", "none"]), ({"b": 5, "d": 6}, ["c"]), ({"b": 5, "d": 6}, ["c"]), ({}, ["b", "d"]), ({"a": 7}, [])]:
        rows = spark.createDataFrame(list(new.items()), schema)
        sinks.replace_in_buckets(spark, rows, path, ["k"], spark.createDataFrame([(k,) for k in gone], "k string"), buckets=4)
        want = {k: v for k, v in want.items() if k not in gone} | new
        assert {r.k: r.v for r in spark.read.schema(schema).parquet(path).collect()} == want


def test_stored_rows_are_not_dealt_out_by_partition(spark):
    stored = spark.range(1000).selectExpr("id", "if(id < 900, 'large', 'small') kind", "id % 2 day")
    rows = spark.createDataFrame([("large", 1), ("large", 1), ("new", 0)], "kind string, day bigint")
    touched = sinks.in_partitions_of(stored, rows, ["kind", "day"])
    assert sorted(r.id for r in touched.collect()) == list(range(1, 900, 2))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = touched.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
