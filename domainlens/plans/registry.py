"""Runnable registry queries: the domain registry, source profiles, work lists and the domain profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.domains import trim_ws
from domainlens.functions.html import parse_pages
from domainlens.operators import census as C
from domainlens.operators import categories as K
from domainlens.operators import pricing as P
from domainlens.operators import ranks as R
from domainlens.operators import registry as G
from domainlens.plans.ranks import LIST_DATE, LIST_FILE, history, stored_history
from domainlens.sources.tables import Tables

RUN_TS = "2025-03-01T00:00:00Z"


def seen_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every domain of the ingested rank lists and of the source profiles."""
    t = Tables(spark, tables_dir)
    ranked = history(spark, tables_dir).select("domain")
    profiled = t.source_profiles.select(trim_ws("domain").alias("domain")).filter(F.coalesce(F.col("domain"), F.lit("")) != "")
    return ranked.unionByName(profiled)


def domain_registry_build(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    return G.register_domains(None, seen_domains(spark, tables_dir), run_ts)


def source_profile_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.import_source_profiles(Tables(spark, tables_dir).source_profiles)


def pending_domains(spark: SparkSession, tables_dir: str, list_file: str = LIST_FILE) -> DataFrame:
    t = Tables(spark, tables_dir)
    listed = t.rank_rows.filter(F.col("file_name") == list_file).filter(F.col("domain").isNotNull())
    done = t.rank_payloads.filter(F.col("status") == 200)
    return G.pending_domains(listed, done)


def api_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.api_rank_history(Tables(spark, tables_dir).rank_payloads)


def domain_rank_30d(spark: SparkSession, tables_dir: str, as_of: str = LIST_DATE) -> DataFrame:
    return G.ranks_of_requested(Tables(spark, tables_dir).rank_payloads, stored_history(spark, tables_dir), as_of)


def domain_profile(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """One row per registry domain with its latest ranks, pricing, profile, page, industry, country and age.

    Every side is first reduced to one row per domain, so the left joins on
    ``domain`` never multiply rows.
    """
    t = Tables(spark, tables_dir)
    hist = history(spark, tables_dir)
    registry = G.register_domains(None, seen_domains(spark, tables_dir), run_ts)
    latest = hist.groupBy("domain").agg(
        *[F.max(F.when(F.col("provider") == p, F.struct("data_date", "rank")))["rank"].alias(f"latest_{p}_rank") for p in R.PROVIDERS],
        F.min("data_date").alias("first_seen_date"),
        F.max("data_date").alias("last_seen_date"),
    )
    pricing = P.pricing_records(P.pick_pricing_endpoint(t.http_responses), t.countries).select(
        "domain",
        F.col("url").alias("pricing_url"),
        "lang",
        "currency",
        F.size("links").alias("n_price_links"),
        F.coalesce(F.size("prices"), F.lit(0)).alias("n_price_lines"),
    )
    profile = G.import_source_profiles(t.source_profiles).select("domain", "index_date", "about_the_source")
    # The latest HTML page of each domain is chosen on small columns; only its body is read back.
    home = P.html_pages(t.http_responses).select("capture_id", "domain", "fetched_at")
    chosen = home.groupBy("domain").agg(F.max(F.struct("fetched_at", "capture_id")).alias("p")).select(
        "domain", F.col("p.capture_id").alias("capture_id")
    )
    page = P.with_bodies(t.http_responses, chosen)
    meta = parse_pages(page, body="body", keep=["domain"], fields=["page_title", "page_description"]).select("domain", "page_title", "page_description")
    payloads = t.category_payloads
    industry = (
        K.category_hierarchy(K.domain_categories(payloads), K.taxonomy_nodes(payloads))
        .groupBy("domain")
        .agg(
            F.transform(F.array_sort(F.collect_list(F.struct("category_id", "category"))), lambda x: x["category"]).alias("categories"),
            F.array_sort(F.collect_set("super_category")).alias("industries"),
        )
    )
    whois = C.whois_countries_by_domain(C.whois_lookups(t.whois_responses), t.countries, t.country_aliases)
    country = C.resolve_country(registry.select("domain"), whois, t.tld_types, t.countries).select("domain", "tld_type", "country")
    reg = C.registration_dates(t.whois_responses)
    out = registry.select("domain_id", "domain", "tld")
    for side in (latest, pricing, profile, meta, industry, country, reg):
        out = out.join(side, "domain", "left")
    return out
