"""Runnable rank-history queries over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
parameters are the defaults a daily run uses and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.domains import clean_domain, full_tld_of, tld_of, trim_ws
from domainlens.operators import ranks as R
from domainlens.operators import registry as G
from domainlens.operators.census import registration_dates
from domainlens.operators.common import new_shared_folder
from domainlens.sources.sinks import upsert_partitioned
from domainlens.sources.tables import Tables

LIST_DATE = "2025-02-16"
LIST_FILE = "tranco-top-1m-2025-02-16.csv"
# Session setting that names a stored rank history, partitioned by provider and date, to read instead of landed lines.
STORED_HISTORY = "domainlens.rank_history"


def history(spark: SparkSession, tables_dir: str, default_date: str = R.DEFAULT_LIST_DATE, provider: str | None = None) -> DataFrame:
    """The validated rank history; with ``provider``, only that provider's files are read.

    Where the session setting ``domainlens.rank_history`` names the table that
    the ingest job keeps, that is read, and filters on provider and date skip
    whole partitions. Otherwise the landed lines are parsed.
    """
    stored = spark.conf.get(STORED_HISTORY, None)
    if stored:
        rows = spark.read.parquet(stored).select(*R.HISTORY_COLUMNS)
        return rows if provider is None else rows.filter(F.col("provider") == provider)
    t = Tables(spark, tables_dir)
    rank_rows, majestic_rows = t.rank_rows, t.majestic_rows
    if provider is not None:
        rank_rows, majestic_rows = R.provider_lines(rank_rows, provider), R.provider_lines(majestic_rows, provider)
    return R.ingest_rank_lists(rank_rows, majestic_rows, default_date)


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rank history, partitioned by provider and date; where the session names none, the landed lists are stored first."""
    if not spark.conf.get(STORED_HISTORY, None):
        path = new_shared_folder(spark, "rank-history")
        upsert_partitioned(spark, history(spark, tables_dir), path, ["provider", "data_date", "domain"], ["provider", "data_date"])
        return spark.read.parquet(path).select(*R.HISTORY_COLUMNS)
    return history(spark, tables_dir)


def rank_list_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir)


def period_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.period_ranks(history(spark, tables_dir), "week")


def weekly_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekly_rank_report(history(spark, tables_dir))


def monthly_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_rank_report(history(spark, tables_dir))


def weekly_top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_movers(R.weekly_rank_report(history(spark, tables_dir)), k)


def approx_rank_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rank_change_quantiles(R.weekly_rank_report(history(spark, tables_dir)))


def approx_distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_domains(history(spark, tables_dir))


def clean_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).rank_rows.select(F.col("domain").alias("raw_domain"))
    return raw.filter(F.col("raw_domain").isNotNull()).distinct().select("raw_domain", clean_domain("raw_domain").alias("domain"))


def domain_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = history(spark, tables_dir).select("domain").distinct()
    return d.select("domain", tld_of("domain").alias("tld"), full_tld_of("domain").alias("full_tld"))


def majestic_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.load_majestic_list(Tables(spark, tables_dir).majestic_rows)


def domcop_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.load_domcop_list(Tables(spark, tables_dir).rank_rows)


def majestic_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.majestic_feed_changes(Tables(spark, tables_dir).majestic_rows)


def rank_list_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.rank_list_quality(t.rank_rows, t.majestic_rows)


def top_n_domains(
    spark: SparkSession, tables_dir: str, provider: str = "tranco", n: int = 100, list_date: str | None = None
) -> DataFrame:
    return R.top_n_domains(history(spark, tables_dir, provider=provider), provider, n, list_date)


def composite_rank_30d(spark: SparkSession, tables_dir: str, as_of: str = LIST_DATE, n: int = 1000) -> DataFrame:
    return R.composite_rank(history(spark, tables_dir), as_of, n)


def rank_volatility(
    spark: SparkSession, tables_dir: str, start: str = "2024-12-16", end: str = LIST_DATE
) -> DataFrame:
    return R.rank_volatility(history(spark, tables_dir), start, end)


def list_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.list_entries_exits(history(spark, tables_dir))


def rank_presence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.presence_streaks(history(spark, tables_dir))


def provider_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.provider_overlap(history(spark, tables_dir))


def domain_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    seen = history(spark, tables_dir).groupBy("domain").agg(
        F.min("data_date").alias("first_seen_date"), F.max("data_date").alias("last_seen_date")
    )
    reg = registration_dates(t.whois_responses)
    return seen.join(reg, "domain", "left").select("domain", "registration_date", "first_seen_date", "last_seen_date")


def resume_batches(
    spark: SparkSession, tables_dir: str, list_file: str = LIST_FILE, last_no: int = 0, size: int = 10000
) -> DataFrame:
    rows = Tables(spark, tables_dir).rank_rows.filter(F.col("file_name") == list_file)
    numbered = rows.select(F.col("line_no").alias("no"), trim_ws("domain").alias("url")).dropDuplicates(["no"])
    return G.resume_batches(numbered, last_no, size)
