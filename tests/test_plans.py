"""Physical-plan properties that keep the jobs scalable."""

import re

import pytest

from domainlens.plans import census, ranks, registry
# Queries that parse HTML or Python list literals cross to Python once.
PYTHON_ALLOWED = {
    
    "source_profile_import", "domain_profile", "industry_report",
}
HELPERS = {"history", "listed", "listed_typed", "lookups", "whois_by_domain", "resolved", "master", "seen_domains", "html_captures", "stored_history"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_report_window_reuses_the_domain_partitioning(spark, sf001):
    plan = _plan(ranks.weekly_rank_report(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # one shuffle for the ingest reduction, one on domain_id shared by the period aggregate and the lag window
    assert len(exchanges) == 2
    assert any(e.startswith("domain_id") for e in exchanges)


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001):
    for df in (ranks.weekly_top_movers(spark, sf001), census.sample_per_tld(spark, sf001)):
        plan = _plan(df)
        assert plan.count("WindowGroupLimit") >= 2  # partial (map side) and final


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(census.resolve_domain_country(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_broadcast_only_within_the_checked_size(spark):
    from domainlens.operators.common import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(5).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(broadcast_if_small(side, max_rows=5), "k", "left")
        over = big.join(broadcast_if_small(side, max_rows=4), "k", "left")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(over) and "SortMergeJoin" in _plan(over)
        assert within.count() == over.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


# Queries whose plans gather to one partition, each only after an aggregation
# (one row per map task, per outcome, or per partition of the positioned list).
SINGLE_PARTITION_ALLOWED = {
    "top_n_domains", "tld_counts_top_n", "whois_work_plan", "dnssec_work_shards", "whois_coverage",
    "dnssec_distribution",
}


def test_rank_requests_read_thirty_days_of_the_stored_history(spark, sf001):
    plan = _plan(registry.domain_rank_30d(spark, sf001))
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", next(line for line in plan.splitlines() if "data_date" in line and "PartitionFilters" in line))
    assert "data_date" in filters and ">=" in filters and "<=" in filters
    assert "rank_rows" not in plan and "majestic_rows" not in plan
