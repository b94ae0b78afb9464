"""Queries read the stored rank history where the session names one."""

import pytest

from domainlens.plans import census, jobs, ranks

QUERIES = (census.tld_inventory, census.tld_counts_top_n, ranks.list_entries_exits, ranks.provider_overlap)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def stored(spark, sf001, scratch):
    jobs.run_rank_ingest(spark, sf001, scratch, "2025-03-01T00:00:00Z")
    landed = {query: _rows(query(spark, sf001)) for query in QUERIES}
    spark.conf.set(ranks.STORED_HISTORY, f"{scratch}/rank_history")
    yield landed
    spark.conf.unset(ranks.STORED_HISTORY)


def test_stored_history_gives_the_same_and_prunes_partitions(spark, sf001, stored):
    for query, landed in stored.items():
        assert _rows(query(spark, sf001)) == landed and landed
    plan = census.tld_inventory(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "provider" in filters and "data_date" in filters
