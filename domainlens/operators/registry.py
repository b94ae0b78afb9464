"""The domain registry, source profiles, work lists and keyed merges.

Merges are pure ``(existing, incoming) -> rows`` functions so a rerun with
the same input changes nothing; ``sources.sinks`` publishes their results.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from domainlens.functions.domains import clean_domain, domain_id, tld_of, trim_ws
from domainlens.operators.common import broadcast_if_small
from domainlens.operators.ranks import PROVIDERS

REGISTRY_COLUMNS = ["domain_id", "domain", "tld", "created_at", "updated_at"]
PROFILE_SOURCE_COLUMNS = {"index_date": "index_date", "about_raw": "about_raw", "in_their_own_words": "own_words"}


def _ts(value: str) -> Column:
    return F.to_timestamp(F.lit(value))


def register_domains(registry: DataFrame | None, incoming: DataFrame, run_ts: str) -> DataFrame:
    """Registry rows to insert: unseen domains with id, TLD and both timestamps set to ``run_ts``.

    Existing rows are left alone, so running again with a later ``run_ts``
    inserts nothing.
    """
    new = incoming.select("domain").filter(F.col("domain").isNotNull()).distinct()
    if registry is not None:
        new = new.join(registry.select("domain"), "domain", "left_anti")
    return new.select(
        domain_id("domain").alias("domain_id"),
        "domain",
        tld_of("domain").alias("tld"),
        _ts(run_ts).alias("created_at"),
        _ts(run_ts).alias("updated_at"),
    )


def registry_state(registry: DataFrame | None, incoming: DataFrame, run_ts: str) -> DataFrame:
    """The whole registry after registering ``incoming``."""
    added = register_domains(registry, incoming, run_ts)
    return added if registry is None else registry.select(*REGISTRY_COLUMNS).unionByName(added)


def upsert_by_key(existing: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole rows of ``existing`` that share ``keys`` with ``incoming``; keep all others."""
    if existing is None:
        return incoming
    kept = existing.join(incoming.select(*keys).distinct(), keys, "left_anti").select(*existing.columns)
    return kept.unionByName(incoming.select(*existing.columns))


def attach_domain_ids(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the registry's domain_id to rows by exact domain; rows without a registry entry keep a NULL id."""
    return rows.join(registry.select("domain", "domain_id"), "domain", "left")


# --- source profiles -------------------------------------------------------------------


def _python_list(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        try:
            parsed = ast.literal_eval(v.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
        if isinstance(parsed, list) and all(x is None or isinstance(x, str) for x in parsed):
            # Escapes can spell half of a surrogate pair, which no string column can hold.
            return [x if x is None else x.encode("utf-8", "replace").decode() for x in parsed]
        return None

    return values.map(one)


python_list = pandas_udf(_python_list, T.ArrayType(T.StringType()))


def parse_source_list(raw: Column) -> Column:
    """A Python list literal of strings/None becomes an array; other text a one-element array; '' gives [].

    Only values that look like a list (first non-blank character '[') are
    parsed by the Python literal parser; others reach it as NULL and are
    decided in the JVM.
    """
    looks_like_list = raw.rlike(r"^[\s\u00a0]*\[")
    parsed = python_list(F.when(looks_like_list, raw))
    return (
        F.when(raw.isNull(), F.lit(None).cast("array<string>"))
        .when(raw == "", F.array().cast("array<string>"))
        .otherwise(F.coalesce(parsed, F.array(raw)))
    )


def latest_non_null(lines: DataFrame, key: str, columns: dict[str, str], order: str = "line_no") -> DataFrame:
    """Per key, each output column from the latest line where its source column is non-NULL."""
    aggs = [
        F.max(F.when(F.col(src).isNotNull(), F.struct(F.col(order).alias("o"), F.col(src).alias("v"))))["v"].alias(out)
        for out, src in columns.items()
    ]
    return lines.groupBy(key).agg(*aggs)


def import_source_profiles(source_profiles: DataFrame) -> DataFrame:
    """One profile per domain: domain, domain_id, index_date, about_the_source, in_their_own_words."""
    lines = source_profiles.withColumn("domain", trim_ws("domain")).filter(F.coalesce(F.col("domain"), F.lit("")) != "")
    latest = latest_non_null(lines, "domain", PROFILE_SOURCE_COLUMNS)
    return latest.select(
        "domain",
        domain_id("domain").alias("domain_id"),
        "index_date",
        parse_source_list(F.col("about_raw")).alias("about_the_source"),
        "in_their_own_words",
    )


def upsert_source_profiles(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per column, a non-NULL new value replaces the old one; '' and [] do overwrite.

    Columns other than the profile values (such as a stored update date) keep
    their old value; a domain that is new takes the incoming one.
    """
    if existing is None:
        return incoming
    values = ["index_date", "about_the_source", "in_their_own_words"]
    old = existing.alias("o")
    new = incoming.alias("n")
    joined = old.join(new, "domain", "full_outer")
    out = [F.col("domain"), F.coalesce(F.col("n.domain_id"), F.col("o.domain_id")).alias("domain_id")]
    out += [F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in values]
    others = [c for c in existing.columns if c not in {"domain", "domain_id", *values}]
    out += [(F.when(F.col("o.domain").isNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")) if c in incoming.columns else F.col(f"o.{c}")).alias(c) for c in others]
    return joined.select(*out)


# --- work lists ----------------------------------------------------------------------------


def pending_domains(list_domains: DataFrame, done_domains: DataFrame) -> DataFrame:
    """Cleaned, de-duplicated domains split into done (already captured) and to do."""
    cleaned = list_domains.select(clean_domain("domain").alias("domain")).filter(F.col("domain") != "").distinct()
    done = done_domains.select("domain").distinct().withColumn("_done", F.lit(True))
    return cleaned.join(done, "domain", "left").select("domain", F.coalesce("_done", F.lit(False)).alias("is_done"))


def resume_batches(numbered: DataFrame, last_no: int = 0, size: int = 10000) -> DataFrame:
    """Rows after the last logged number, with batch numbers of fixed size."""
    rest = numbered.filter(F.col("no") > F.lit(last_no))
    return rest.select(
        F.col("no").cast("bigint").alias("no"),
        "url",
        F.floor((F.col("no") - F.lit(last_no) - 1) / F.lit(size)).cast("bigint").alias("batch_no"),
    )


def resume_after_log(numbered: DataFrame, log: DataFrame | None, size: int = 10000) -> DataFrame:
    """Rows after the largest number in a progress log (0 without one), in numbered batches.

    The log's maximum is a one-row aggregate joined back by broadcast, so the
    driver never collects it.
    """
    if log is None:
        return resume_batches(numbered, 0, size)
    last = F.broadcast(log.agg(F.coalesce(F.max("no"), F.lit(0)).cast("bigint").alias("_last")).withColumn("_k", F.lit(1)))
    rest = numbered.withColumn("_k", F.lit(1)).join(last, "_k").filter(F.col("no") > F.col("_last"))
    return rest.select(
        F.col("no").cast("bigint").alias("no"),
        "url",
        F.floor((F.col("no") - F.col("_last") - 1) / F.lit(size)).cast("bigint").alias("batch_no"),
    )


# --- captured rank API ----------------------------------------------------------------------

RANK_PAYLOAD_SCHEMA = "struct<domain: string, ranks: array<struct<date: string, rank: string>>>"


def api_rank_history(payloads: DataFrame) -> DataFrame:
    """One dated rank row per domain and day from each domain's latest usable payload; ranks may be numbers or numeric text."""
    usable = payloads.filter((F.col("status") == 200) & F.json_object_keys("payload").isNotNull())
    latest = usable.groupBy("domain").agg(
        F.max(F.struct("requested_at", "request_id", "payload")).alias("l")
    )
    ranks = latest.select("domain", F.from_json(F.col("l.payload"), RANK_PAYLOAD_SCHEMA)["ranks"].alias("ranks"))
    items = ranks.select("domain", F.posexplode("ranks").alias("pos", "r")).select(
        "domain", "pos", F.try_to_date(F.col("r.date"), "yyyy-MM-dd").alias("date"), F.col("r.rank").try_cast("double").try_cast("int").alias("rank")
    )
    items = items.filter(F.col("date").isNotNull() & F.col("rank").isNotNull())
    first = items.groupBy("domain", "date").agg(F.min_by("rank", "pos").alias("rank"))
    return first.select("domain", "date", "rank")


def ranks_of_requested(payloads: DataFrame, history: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Each requested domain's rank on every provider for each of the last ``days`` days, known or not.

    ``history`` is filtered on its date alone before anything else, so a table
    partitioned by date is read for these days only. Days without a tranco rank
    take the one that the captured rank API gave (``from_api``).
    """
    last = F.lit(as_of).cast("date")
    requested = payloads.select("domain").distinct()
    grid = requested.select("domain", F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("data_date"))
    recent = history.where(F.col("data_date").between(F.date_sub(last, days - 1), last)).join(broadcast_if_small(requested), "domain", "left_semi")
    ranks = recent.groupBy("domain", "data_date").agg(*[F.max(F.when(F.col("provider") == p, F.col("rank"))).alias(p) for p in PROVIDERS])
    api = api_rank_history(payloads).select("domain", F.col("date").alias("data_date"), F.col("rank").alias("api"))
    known = grid.join(ranks, ["domain", "data_date"], "left").join(api, ["domain", "data_date"], "left")
    return known.select(
        "domain",
        "data_date",
        F.coalesce("tranco", "api").alias("tranco_rank"),
        *[F.col(p).alias(f"{p}_rank") for p in ("domcop", "majestic", "umbrella")],
        (F.col("tranco").isNull() & F.col("api").isNotNull()).alias("from_api"),
    )
