"""Runnable category queries: industry top-site reports and the category taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domainlens.operators import categories as K
from domainlens.operators import census as C
from domainlens.plans import census as census_plan
from domainlens.plans.pricing import price_catalog
from domainlens.sources.tables import Tables


def category_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sites = K.parse_category_lists(t.category_lists).select("category", "category_rank", "domain")
    return K.category_site_report(
        sites,
        census_plan.listed(spark, tables_dir),
        census_plan.whois_by_domain(spark, tables_dir),
        C.probe_results(t.dns_probes),
        t.tld_types,
        t.countries,
    )


def dnssec_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.dnssec_by_category(category_site_report(spark, tables_dir))


def domain_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.domain_categories(Tables(spark, tables_dir).category_payloads)


def category_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = Tables(spark, tables_dir).category_payloads
    return K.category_hierarchy(K.domain_categories(payloads), K.taxonomy_nodes(payloads))


def category_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.category_roots(K.taxonomy_nodes(Tables(spark, tables_dir).category_payloads))


def industry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.industry_report(census_plan.master(spark, tables_dir), category_hierarchy(spark, tables_dir), price_catalog(spark, tables_dir))
