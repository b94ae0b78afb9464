"""Batch jobs that persist results, for scheduled runs.

Each job reads the landed tables from ``tables_dir`` and writes under
``out_root``. Every write is either a keyed upsert or an append of unseen
keys, so running a job twice with the same input leaves the outputs as they
were.

Output folders under ``out_root``:

* ``rank_history`` -- Parquet partitioned by provider and data_date
* ``rank_quarantine`` -- dropped lines with file, line and reason
* ``registry`` -- domain_id, domain, tld, created_at, updated_at
* ``source_profiles`` -- one profile per domain
* ``census_master`` (Parquet) and ``census_master_csv``
* ``dnssec_results`` -- numbered shards of rank, domain, score; ``dnssec_retry``
* ``whois_countries`` -- domain, country text per source
* ``tld_lists`` -- one rank-ordered list per TLD and one of TLDs per class, see ``sources.lists``
* ``whois_work_plan`` and ``dnssec_work_shards`` -- one output per shard
* ``category_reports`` -- one CSV per category
* ``pricing`` -- appendable pricing records; ``page_archive`` -- first body per domain
* ``pages`` -- first home and pricing page per domain, HTML beside text and Markdown
* ``price_links`` -- discovery results with both lists as JSON text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators import census as C
from domainlens.operators import pricing as P
from domainlens.operators import ranks as R
from domainlens.operators import registry as G
from domainlens.operators import sites
from domainlens.operators.common import shard_of, with_positions
from domainlens.plans import categories as category_plan
from domainlens.plans import census as census_plan
from domainlens.sources import sinks
from domainlens.sources.lists import publish_lists
from domainlens.sources.tables import Tables

HISTORY_KEYS = ["provider", "data_date", "domain"]
HISTORY_PARTITIONS = ["provider", "data_date"]


def _out(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def register_unseen(spark: SparkSession, domains: DataFrame, out_root: str, run_ts: str) -> None:
    """Append domains the registry lacks; existing rows keep their timestamps."""
    path = _out(out_root, "registry")
    existing = sinks.read_parquet_or_none(spark, path)
    G.register_domains(existing, domains, run_ts).write.mode("append").parquet(path)


def run_rank_ingest(spark: SparkSession, tables_dir: str, out_root: str, run_ts: str, default_date: str = R.DEFAULT_LIST_DATE) -> None:
    """Validate landed lists, quarantine dropped lines, upsert the history and register new domains."""
    t = Tables(spark, tables_dir)
    history = R.ingest_rank_lists(t.rank_rows, t.majestic_rows, default_date)
    dropped = R.quarantined_lines(t.rank_rows, t.majestic_rows, default_date)
    sinks.append_new_keys(spark, dropped, _out(out_root, "rank_quarantine"), ["file_name", "line_no"])
    sinks.upsert_partitioned(spark, history, _out(out_root, "rank_history"), HISTORY_KEYS, HISTORY_PARTITIONS)
    register_unseen(spark, history.select("domain"), out_root, run_ts)


def run_profile_import(spark: SparkSession, tables_dir: str, out_root: str, run_ts: str) -> None:
    """Upsert source profiles (new non-NULL values win) and register their domains."""
    incoming = G.import_source_profiles(Tables(spark, tables_dir).source_profiles).withColumn(
        "update_date", F.to_timestamp(F.lit(run_ts))
    )
    path = _out(out_root, "source_profiles")
    existing = sinks.read_parquet_or_none(spark, path)
    merged = G.upsert_source_profiles(existing, incoming)
    sinks.upsert_partitioned_flat(spark, merged, path, ["domain"])
    register_unseen(spark, incoming.select("domain"), out_root, run_ts)


def run_census(spark: SparkSession, tables_dir: str, out_root: str, list_date: str = census_plan.LIST_DATE, shard_size: int = 1000) -> None:
    """Persist the census master and every census output file."""
    t = Tables(spark, tables_dir)
    results = C.probe_results(t.dns_probes)
    sinks.write_shards(
        with_positions(results.select("rank", "domain", "dnssec_score"), ["rank", "domain"]).withColumn(
            "shard", shard_of("position", shard_size)
        ),
        _out(out_root, "dnssec_results"),
    )
    sinks.write_csv_table(C.still_unknown(results), _out(out_root, "dnssec_retry"))
    lookups = C.whois_lookups(t.whois_responses)
    sinks.write_csv_table(lookups.select("domain", "country_raw", "source"), _out(out_root, "whois_countries"), by=["source"])
    master = census_plan.master(spark, tables_dir, list_date)
    sinks.export_master(master, _out(out_root, "census_master"), _out(out_root, "census_master_csv"))
    typed = census_plan.listed_typed(spark, tables_dir, list_date)
    publish_lists(C.tld_lists(typed), _out(out_root, "tld_lists"), ["rank", "domain"])
    sinks.write_shards(C.whois_backlog(typed, t.whois_responses, shard_size), _out(out_root, "whois_work_plan"))
    sinks.write_shards(C.unprobed_shards(typed, t.dns_probes, shard_size), _out(out_root, "dnssec_work_shards"))
    sinks.write_csv_table(C.sample_per_tld(typed, lookups), _out(out_root, "whois_sample"))


def run_category_reports(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """One CSV with a header per category."""
    report = category_plan.category_site_report(spark, tables_dir)
    sinks.write_csv_table(report, _out(out_root, "category_reports"), by=["category"], order=["category_rank", "domain"])


def run_pricing(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Append new pricing ids, archive first pricing pages, and write discovery results."""
    t = Tables(spark, tables_dir)
    records = P.pricing_records(P.pick_pricing_endpoint(t.http_responses), t.countries)
    sinks.append_new_keys(spark, records, _out(out_root, "pricing"), ["id"])
    archive = _out(out_root, "page_archive")
    sinks.append_new_keys(spark, P.first_pricing_captures(t.http_responses), archive, ["domain"])
    pages = _out(out_root, "pages")
    fresh = sites.pages_to_archive(t.home_pages, t.http_responses, sinks.read_parquet_or_none(spark, pages))
    sinks.append_new_keys(spark, fresh, pages, ["domain", "kind"])
    sinks.write_csv_table(P.discover_price_links(t.http_responses), _out(out_root, "price_links"))
