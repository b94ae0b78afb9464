"""Persisting jobs: outputs match the queries, and a second run changes nothing."""

import os

from domainlens.plans import  jobs, ranks, registry


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_rank_ingest_job_is_idempotent(spark, sf001, scratch):
    jobs.run_rank_ingest(spark, sf001, scratch, "2025-03-01T00:00:00Z")
    cols = ["domain_id", "domain", "provider", "data_date", "rank"]
    history = _rows(spark.read.parquet(f"{scratch}/rank_history").select(*cols))
    assert history == _rows(ranks.rank_list_ingest(spark, sf001))
    registry_1 = _rows(spark.read.parquet(f"{scratch}/registry"))
    quarantine_1 = spark.read.parquet(f"{scratch}/rank_quarantine").count()
    jobs.run_rank_ingest(spark, sf001, scratch, "2025-04-01T00:00:00Z")
    assert _rows(spark.read.parquet(f"{scratch}/rank_history").select(*cols)) == history
    assert _rows(spark.read.parquet(f"{scratch}/registry")) == registry_1
    assert spark.read.parquet(f"{scratch}/rank_quarantine").count() == quarantine_1 > 0
    reasons = {r[0] for r in spark.read.parquet(f"{scratch}/rank_quarantine").select("drop_reason").distinct().collect()}
    assert reasons <= {"blank_domain", "bad_rank"}


def test_profile_job_keeps_update_date(spark, sf001, scratch):
    jobs.run_profile_import(spark, sf001, scratch, "2025-03-01T00:00:00Z")
    first = spark.read.parquet(f"{scratch}/source_profiles")
    want = registry.source_profile_import(spark, sf001)
    assert _rows(first.select(*want.columns)) == _rows(want)
    n_first = first.count()
    jobs.run_profile_import(spark, sf001, scratch, "2025-05-01T00:00:00Z")
    again = spark.read.parquet(f"{scratch}/source_profiles")
    assert {r.update_date.year * 100 + r.update_date.month for r in again.select("update_date").distinct().collect()} == {202503}
    assert again.count() == n_first
