"""Runnable census queries: DNSSEC probes, WHOIS countries, the master table and its reports.

The listed domains ``L`` are one provider's list on one date (by default the
Tranco list of the last landed day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators import census as C
from domainlens.operators.common import new_shared_folder
from domainlens.operators import ranks as R
from domainlens.plans.ranks import history
from domainlens.sources.lists import publish_lists, read_lists
from domainlens.sources.tables import Tables

LIST_DATE = "2025-02-16"
PROVIDER = "tranco"


def listed(spark: SparkSession, tables_dir: str, provider: str = PROVIDER, list_date: str = LIST_DATE) -> DataFrame:
    """The listed domains: rank and domain of one provider's list on one date."""
    hist = history(spark, tables_dir, provider=provider)
    return R.list_rows(hist, provider, list_date).select("rank", "domain")


def listed_typed(spark: SparkSession, tables_dir: str, list_date: str = LIST_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.with_tld_types(listed(spark, tables_dir, list_date=list_date), t.tld_types)


def lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.whois_lookups(Tables(spark, tables_dir).whois_responses)


def whois_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.whois_countries_by_domain(C.whois_lookups(t.whois_responses), t.countries, t.country_aliases)


def resolved(spark: SparkSession, tables_dir: str, list_date: str = LIST_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.resolve_country(listed(spark, tables_dir, list_date=list_date), whois_by_domain(spark, tables_dir), t.tld_types, t.countries)


def master(spark: SparkSession, tables_dir: str, list_date: str = LIST_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.census_master(resolved(spark, tables_dir, list_date), C.probe_results(t.dns_probes))


# --- queries ---------------------------------------------------------------------


def dnssec_probe_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.probe_results(Tables(spark, tables_dir).dns_probes)


def dnssec_retry_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.retry_set(Tables(spark, tables_dir).dns_probes)


def whois_country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups(spark, tables_dir)


def normalize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    raw = lookups(spark, tables_dir).filter(F.col("country_raw").isNotNull()).select("country_raw").distinct()
    return C.normalize_country(raw, "country_raw", t.countries, t.country_aliases).select("country_raw", "country_code")


def resolve_domain_country(spark: SparkSession, tables_dir: str, list_date: str = LIST_DATE) -> DataFrame:
    return resolved(spark, tables_dir, list_date).select("domain", "tld", "tld_type", "country")


def census_master(spark: SparkSession, tables_dir: str, list_date: str = LIST_DATE) -> DataFrame:
    return master(spark, tables_dir, list_date)


def tld_domain_lists(spark: SparkSession, tables_dir: str, list_date: str = LIST_DATE) -> DataFrame:
    return listed_typed(spark, tables_dir, list_date).select("tld", "tld_type", "tld_class", "rank", "domain")


def whois_work_plan(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.whois_backlog(listed_typed(spark, tables_dir), t.whois_responses, size)


def dnssec_work_shards(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.unprobed_shards(listed(spark, tables_dir), t.dns_probes, size)


def whois_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.whois_coverage(listed_typed(spark, tables_dir), lookups(spark, tables_dir))


def distinct_whois_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.distinct_whois_values(lookups(spark, tables_dir))


def sample_per_tld(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return C.sample_per_tld(listed_typed(spark, tables_dir), lookups(spark, tables_dir), k)


def whois_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.source_agreement(whois_by_domain(spark, tables_dir))


def dnssec_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dnssec_distribution(master(spark, tables_dir))


def dnssec_status_lists(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return C.dnssec_status_lists(dnssec_probe_results(spark, tables_dir), n)


def dnssec_rate_by_tld(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    return C.dnssec_rate_by_tld(master(spark, tables_dir), k)


def dnssec_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dnssec_by_country(master(spark, tables_dir), Tables(spark, tables_dir).countries)


def dnssec_by_rank_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dnssec_by_rank_band(master(spark, tables_dir))


def country_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.country_census(master(spark, tables_dir))


def top_tlds(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    return C.top_tlds(master(spark, tables_dir), k)


def tld_counts_top_n(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    hist = history(spark, tables_dir, provider=PROVIDER)
    return C.tld_counts(R.top_n_domains(hist, PROVIDER, n, None))


def tld_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tld_inventory(listed(spark, tables_dir))


def country_or_tld_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.country_or_tld_counts(listed(spark, tables_dir), Tables(spark, tables_dir).countries)


def dnssec_rate_by_tld_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    classes = listed_typed(spark, tables_dir).select("domain", "tld_class")
    return C.dnssec_rate_by_tld_class(master(spark, tables_dir), classes)


def tld_domain_lists_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the domains of each TLD and the TLDs of each class at ``path`` (else in a new shared folder) and read them back."""
    path = path or new_shared_folder(spark, "tld-lists")
    publish_lists(C.tld_lists(listed_typed(spark, tables_dir)), path, ["rank", "domain"])
    return read_lists(spark, path)
