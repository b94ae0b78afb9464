"""Loading the landed input tables.

Each input is one Parquet dataset named ``<table>.parquet`` in a folder that
the caller passes. Reading goes through ``spark.read.parquet`` so column
pruning and filter push-down reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landed inputs every job may read.
INPUT_TABLES = (
    "rank_rows",
    "majestic_rows",
    "dns_probes",
    "whois_responses",
    "http_responses",
    "home_pages",
    "tld_types",
    "countries",
    "country_aliases",
    "category_lists",
    "source_profiles",
    "rank_payloads",
    "category_payloads",
    "documents",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, d).rank_rows``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.tables_dir, name)
