"""Rank history: ingest of landed daily lists, period tables and change reports.

The landed lines of every provider are cleaned with column expressions,
reduced to one row per provider, list date and domain, and then read by the
weekly and monthly change reports. Reports shuffle once on ``domain_id`` (the
period aggregation and the ``lag`` window share that partitioning), and
per-group top-k uses ``row_number`` so Spark plans a partial
``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlens.functions.domains import (
    domain_id,
    leading_int,
    list_date,
    list_provider,
    month_period,
    strict_int,
    trim_ws,
    utc_date,
    week_period,
)

PROVIDERS = ("tranco", "domcop", "majestic", "umbrella")
DEFAULT_LIST_DATE = "2024-12-15"

HISTORY_COLUMNS = ["domain_id", "domain", "provider", "data_date", "rank"]


def rank_lines(rank_rows: DataFrame, majestic_rows: DataFrame | None = None) -> DataFrame:
    """All landed list lines in one shape: file_name, line_no, rank_text, domain_raw, open_page_rank, landed_at.

    Majestic contributes its ``global_rank`` as the rank text.
    """
    lines = rank_rows.select(
        "file_name",
        "line_no",
        F.col("rank").alias("rank_text"),
        F.col("domain").alias("domain_raw"),
        "open_page_rank",
        "landed_at",
    )
    if majestic_rows is not None:
        lines = lines.unionByName(
            majestic_rows.select(
                "file_name",
                "line_no",
                F.col("global_rank").alias("rank_text"),
                F.col("domain").alias("domain_raw"),
                F.lit(None).cast("string").alias("open_page_rank"),
                "landed_at",
            )
        )
    return lines


def unify_rankings(lists: dict[str, DataFrame]) -> DataFrame:
    """Stack per-provider typed lists into the long table: provider, domain, rank, data_date, version.

    A list may name its rank ``global_rank`` (Majestic); ``version`` defaults
    to the list date. Columns one provider lacks are NULL for it.
    """
    out = None
    for provider, df in lists.items():
        d = df.withColumnRenamed("global_rank", "rank") if "global_rank" in df.columns and "rank" not in df.columns else df
        if "version" not in d.columns:
            d = d.withColumn("version", F.date_format("data_date", "yyyy-MM-dd"))
        d = d.withColumn("provider", F.lit(provider))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def provider_lines(landed: DataFrame, provider: str) -> DataFrame:
    """Landed rows of one provider's files.

    The provider is the file name up to its first '-', so this is a prefix
    test on ``file_name`` that Parquet can push into the scan and use to skip
    row groups of other providers.
    """
    return landed.filter(F.col("file_name").startswith(f"{provider}-"))


def classify_lines(lines: DataFrame, default_date: str = DEFAULT_LIST_DATE) -> DataFrame:
    """Add provider, data_date, cleaned domain, parsed rank and a drop reason (NULL when kept)."""
    domain = trim_ws("domain_raw")
    rank = leading_int("rank_text")
    reason = F.when(F.coalesce(domain, F.lit("")) == "", F.lit("blank_domain")).when(
        rank.isNull(), F.lit("bad_rank")
    )
    return (
        lines.withColumn("provider", list_provider("file_name"))
        .withColumn("data_date", list_date("file_name", default_date))
        .withColumn("domain", domain)
        .withColumn("rank", rank)
        .withColumn("drop_reason", reason)
    )


def latest_per_list_domain(kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per provider, data_date and domain: latest landed_at, then highest line_no wins."""
    extra = extra or []
    winner = F.max(F.struct("landed_at", "line_no", "file_name", "rank", *extra)).alias("w")
    return (
        kept.groupBy("provider", "data_date", "domain")
        .agg(winner)
        .select("provider", "data_date", "domain", "w.rank", *[f"w.{c}" for c in extra])
    )


def ingest_rank_lists(
    rank_rows: DataFrame,
    majestic_rows: DataFrame | None = None,
    default_date: str = DEFAULT_LIST_DATE,
) -> DataFrame:
    """Validated rank history: domain_id, domain, provider, data_date, rank.

    Provider and date come from the file name (the date defaults to
    ``default_date`` for undated archives). Domains are trimmed of edge
    whitespace only; ranks are the leading digits of the rank text. Lines with
    a blank domain or no leading digits are dropped.
    """
    lines = classify_lines(rank_lines(rank_rows, majestic_rows), default_date)
    kept = lines.filter(F.col("drop_reason").isNull())
    best = latest_per_list_domain(kept)
    return best.select(domain_id("domain").alias("domain_id"), "domain", "provider", "data_date", "rank")


def quarantined_lines(
    rank_rows: DataFrame,
    majestic_rows: DataFrame | None = None,
    default_date: str = DEFAULT_LIST_DATE,
) -> DataFrame:
    """Dropped lines with file, line and reason, one row per distinct line."""
    lines = classify_lines(rank_lines(rank_rows, majestic_rows), default_date)
    return (
        lines.filter(F.col("drop_reason").isNotNull())
        .select("file_name", "line_no", "provider", "data_date", "rank_text", "domain_raw", "drop_reason", "landed_at")
        .dropDuplicates(["file_name", "line_no"])
    )


def load_domcop_list(rank_rows: DataFrame, default_date: str = DEFAULT_LIST_DATE) -> DataFrame:
    """DomCop lines cleaned as in the ingest, with their Open PageRank: data_date, rank, domain, open_page_rank."""
    domcop = rank_rows.filter(F.col("file_name").startswith("domcop-"))
    lines = classify_lines(rank_lines(domcop), default_date).filter(F.col("drop_reason").isNull())
    opr_text = F.trim(F.col("open_page_rank"))
    opr = F.when(opr_text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), opr_text.try_cast("double"))
    best = latest_per_list_domain(lines.withColumn("opr", opr), extra=["opr"])
    return best.select("data_date", "rank", "domain", F.col("opr").alias("open_page_rank"))


def load_majestic_list(majestic_rows: DataFrame) -> DataFrame:
    """Typed Majestic lists: one row per distinct landed line with a non-blank domain."""
    m = majestic_rows.dropDuplicates(["file_name", "line_no"])
    domain = trim_ws("domain")
    return m.filter(F.coalesce(domain, F.lit("")) != "").select(
        list_date("file_name").alias("data_date"),
        strict_int("global_rank").alias("global_rank"),
        strict_int("tld_rank").alias("tld_rank"),
        domain.alias("domain"),
        trim_ws("tld").alias("tld"),
        strict_int("ref_subnets", "bigint").alias("ref_subnets"),
        strict_int("ref_ips", "bigint").alias("ref_ips"),
        trim_ws("idn_domain").alias("idn_domain"),
        trim_ws("idn_tld").alias("idn_tld"),
        strict_int("prev_global_rank").alias("prev_global_rank"),
        strict_int("prev_tld_rank").alias("prev_tld_rank"),
        strict_int("prev_ref_subnets", "bigint").alias("prev_ref_subnets"),
        strict_int("prev_ref_ips", "bigint").alias("prev_ref_ips"),
    )


def majestic_feed_changes(majestic_rows: DataFrame) -> DataFrame:
    """Rank and referring-subnet changes against the feed's own previous-day values.

    ``is_new`` is true exactly when the feed's previous rank is -1 (false when
    it is missing); changes are NULL for new domains and missing values.
    """
    m = majestic_rows.dropDuplicates(["file_name", "line_no"]).select(
        list_date("file_name").alias("data_date"),
        F.col("domain"),
        strict_int("global_rank").alias("global_rank"),
        strict_int("prev_global_rank").alias("prev_global_rank"),
        strict_int("ref_subnets", "bigint").alias("ref_subnets"),
        strict_int("prev_ref_subnets", "bigint").alias("prev_ref_subnets"),
    )
    is_new = F.col("prev_global_rank").eqNullSafe(F.lit(-1))
    return m.withColumn("is_new", is_new).select(
        "data_date",
        "domain",
        "global_rank",
        "prev_global_rank",
        "is_new",
        F.when(~F.col("is_new"), F.col("global_rank") - F.col("prev_global_rank")).alias("rank_change"),
        F.when(~F.col("is_new"), F.col("ref_subnets") - F.col("prev_ref_subnets")).alias("subnets_change"),
    )


def rank_list_quality(
    rank_rows: DataFrame,
    majestic_rows: DataFrame | None = None,
    default_date: str | None = None,
) -> DataFrame:
    """Per landed file: lines, repeats, drops by reason, kept lines and days late."""
    lines = rank_lines(rank_rows, majestic_rows)
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("rank_text").alias("rank_text"),
        F.first("domain_raw").alias("domain_raw"),
        F.min("landed_at").alias("landed_at"),
    )
    blank = F.coalesce(trim_ws("domain_raw"), F.lit("")) == ""
    bad = ~blank & leading_int("rank_text").isNull()
    per_file = per_line.groupBy("file_name").agg(
        F.sum("copies").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(blank).alias("n_blank_domain"),
        F.count_if(bad).alias("n_bad_rank"),
        F.min("landed_at").alias("first_landed_at"),
    )
    data_date = list_date("file_name", default_date)
    return per_file.select(
        "file_name",
        data_date.alias("data_date"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        (F.col("n_lines") - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
        "n_blank_domain",
        "n_bad_rank",
        (F.col("n_distinct") - F.col("n_blank_domain") - F.col("n_bad_rank")).alias("n_kept"),
        F.date_diff(utc_date("first_landed_at"), data_date).cast("int").alias("days_late"),
    )


# --- period tables and change reports ---------------------------------------


def period_ranks(history: DataFrame, grain: str = "week") -> DataFrame:
    """Wide table: each domain's rank on each provider's latest list date within the period.

    The rows are hash-partitioned on ``domain_id`` before the aggregation, so the
    change reports' window over ``domain_id`` needs no second shuffle.
    """
    period = week_period("data_date") if grain == "week" else month_period("data_date")
    h = history.select("domain_id", "provider", "data_date", "rank").withColumn("period", period)
    cols = [
        F.max(F.when(F.col("provider") == p, F.struct("data_date", "rank")))["rank"].alias(f"{p}_rank")
        for p in PROVIDERS
    ]
    return h.repartition("domain_id").groupBy("domain_id", "period").agg(*cols)


def rank_change_report(periods: DataFrame, require_pair: bool = False) -> DataFrame:
    """Current, previous and change per provider for each domain and period.

    ``previous`` is the domain's immediately preceding row, however many
    periods back, and a NULL there is not skipped. The weekly report keeps rows
    with any previous rank; the monthly one (``require_pair=True``) keeps rows
    where some provider has both a current and a previous rank.
    """
    w = Window.partitionBy("domain_id").orderBy("period")
    out = [F.col("domain_id"), F.col("period")]
    prev_any: Column = F.lit(False)
    pair_any: Column = F.lit(False)
    for p in PROVIDERS:
        cur = F.col(f"{p}_rank")
        prev = F.lag(cur).over(w)
        out += [
            cur.alias(f"current_{p}_rank"),
            prev.alias(f"previous_{p}_rank"),
            (cur - prev).alias(f"{p}_rank_change"),
        ]
    report = periods.select(*out)
    for p in PROVIDERS:
        prev_any = prev_any | F.col(f"previous_{p}_rank").isNotNull()
        pair_any = pair_any | F.col(f"{p}_rank_change").isNotNull()
    return report.filter(pair_any if require_pair else prev_any)


def weekly_rank_report(history: DataFrame) -> DataFrame:
    return rank_change_report(period_ranks(history, "week"), require_pair=False)


def monthly_rank_report(history: DataFrame) -> DataFrame:
    return rank_change_report(period_ranks(history, "month"), require_pair=True)


def provider_changes(report: DataFrame) -> DataFrame:
    """Long form of a change report: provider, period, domain_id, previous_rank, current_rank, rank_change."""
    parts = ", ".join(
        f"'{p}', previous_{p}_rank, current_{p}_rank, {p}_rank_change" for p in PROVIDERS
    )
    return report.selectExpr(
        "domain_id",
        "period",
        f"stack({len(PROVIDERS)}, {parts}) AS (provider, previous_rank, current_rank, rank_change)",
    )


def top_movers(report: DataFrame, k: int = 10) -> DataFrame:
    """Per provider and period, the k largest rises (most negative change), ties by domain_id."""
    changes = provider_changes(report).filter(F.col("rank_change").isNotNull())
    w = Window.partitionBy("provider", "period").orderBy("rank_change", "domain_id")
    return (
        changes.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("provider", "period", "position", "domain_id", "previous_rank", "current_rank", "rank_change")
    )


def rank_change_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of absolute rank change per provider and period."""
    changes = provider_changes(report).filter(F.col("rank_change").isNotNull())
    q = F.percentile_approx(F.abs("rank_change"), [0.5, 0.9], accuracy)
    return (
        changes.groupBy("provider", "period")
        .agg(F.count(F.lit(1)).alias("n_changes"), q.alias("q"))
        .select(
            "provider",
            "period",
            "n_changes",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


# --- list-level queries -------------------------------------------------------


def latest_list_date(history: DataFrame, provider: str) -> DataFrame:
    """One-row frame with the provider's latest list date."""
    return history.filter(F.col("provider") == provider).agg(F.max("data_date").alias("data_date"))


def list_rows(history: DataFrame, provider: str, list_date_: str | None = None) -> DataFrame:
    """Rows of one provider's list on a date, or on its latest date when ``list_date_`` is None."""
    rows = history.filter(F.col("provider") == provider)
    if list_date_ is None:
        # A one-row aggregate.
        return rows.join(F.broadcast(latest_list_date(history, provider)), "data_date")
    return rows.filter(F.col("data_date") == F.lit(list_date_).cast("date"))


def top_n_domains(history: DataFrame, provider: str = "tranco", n: int = 100, list_date_: str | None = None) -> DataFrame:
    """The n best-ranked rows of a list, ties by domain."""
    return list_rows(history, provider, list_date_).orderBy("rank", "domain").limit(n).select("rank", "domain", "data_date")


def composite_rank(history: DataFrame, as_of: str, n: int = 1000, days: int = 30) -> DataFrame:
    """Mean observed rank over all providers in the ``days`` days up to ``as_of``; the best n."""
    end = F.lit(as_of).cast("date")
    window = history.filter((F.col("data_date") >= F.date_sub(end, days - 1)) & (F.col("data_date") <= end))
    return (
        window.groupBy("domain")
        .agg(F.avg("rank").alias("mean_rank"), F.count(F.lit(1)).alias("n_obs"))
        .orderBy("mean_rank", "domain")
        .limit(n)
    )


def rank_volatility(history: DataFrame, start: str, end: str) -> DataFrame:
    """Per provider and domain with two or more rows in the range: count, mean, sample stddev, min, max."""
    rows = history.filter(F.col("data_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (
        rows.groupBy("provider", "domain")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg("rank").alias("mean_rank"),
            F.stddev_samp("rank").alias("stddev_rank"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
        )
        .filter(F.col("n_obs") >= 2)
    )


def _list_dates(history: DataFrame) -> DataFrame:
    """Distinct list dates per provider with their sequence number (small: one row per list)."""
    w = Window.partitionBy("provider").orderBy("data_date")
    return (
        history.select("provider", "data_date")
        .distinct()
        .select(
            "provider",
            "data_date",
            F.row_number().over(w).alias("list_no"),
        )
    )


def list_entries_exits(history: DataFrame) -> DataFrame:
    """Per provider and list date with a previous list: listed, entered and exited domain counts.

    A domain stayed when its own previous appearance is the provider's
    previous list. Who did not stay entered, and who was on the previous list
    and did not stay exited, so the history is read once and only counts per
    list meet their neighbours.
    """
    own_prev = F.lag("data_date").over(Window.partitionBy("provider", "domain").orderBy("data_date"))
    seen = history.select("provider", "data_date", own_prev.alias("own_prev"))
    came_from = F.when(F.col("own_prev").isNotNull(), F.struct("own_prev", "n"))
    lists = (
        seen.groupBy("provider", "data_date", "own_prev")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("provider", "data_date")
        .agg(F.sum("n").alias("n_listed"), F.map_from_entries(F.collect_list(came_from)).alias("came_from"))
    )
    # One row per provider and list day: thousands of rows after years of lists.
    w = Window.partitionBy("provider").orderBy("data_date")
    lists = lists.withColumns({"prev_date": F.lag("data_date").over(w), "prev_listed": F.lag("n_listed").over(w)})
    stayed = F.coalesce(F.try_element_at("came_from", F.col("prev_date")), F.lit(0))
    return lists.filter(F.col("prev_date").isNotNull()).select(
        "provider",
        "data_date",
        "prev_date",
        "n_listed",
        (F.col("n_listed") - stayed).alias("n_entered"),
        (F.col("prev_listed") - stayed).alias("n_exited"),
    )


def presence_streaks(history: DataFrame) -> DataFrame:
    """Per provider and domain: lists carrying it and its longest run of consecutive lists (earliest on ties)."""
    # One row per provider and list day: thousands of rows after years of lists.
    dates = _list_dates(history)
    rows = history.select("provider", "domain", "data_date").join(F.broadcast(dates), ["provider", "data_date"])
    w = Window.partitionBy("provider", "domain").orderBy("list_no")
    runs = (
        rows.withColumn("grp", F.col("list_no") - F.row_number().over(w))
        .groupBy("provider", "domain", "grp")
        .agg(
            F.count(F.lit(1)).alias("len"),
            F.min("data_date").alias("start"),
            F.max("data_date").alias("end"),
            F.min("list_no").alias("first_no"),
        )
    )
    best = F.max(F.struct(F.col("len"), (-F.col("first_no")).alias("neg_first"), "start", "end"))
    return (
        runs.groupBy("provider", "domain")
        .agg(F.sum("len").alias("n_lists"), best.alias("b"))
        .select(
            "provider",
            "domain",
            F.col("n_lists").cast("bigint").alias("n_lists"),
            F.col("b.len").cast("bigint").alias("longest_streak"),
            F.col("b.start").alias("streak_start"),
            F.col("b.end").alias("streak_end"),
        )
    )


def provider_overlap(history: DataFrame) -> DataFrame:
    """For each date and pair of providers listing that day: distinct domains of each and in common.

    Domains are counted by the set of providers that list them, of which a day
    has a handful; all three numbers are sums over those sets.
    """
    per_domain = history.groupBy("data_date", "domain").agg(F.array_sort(F.collect_set("provider")).alias("ps"))
    per_set = per_domain.groupBy("data_date", "ps").agg(F.count(F.lit(1)).alias("n"))
    days = per_set.groupBy("data_date").agg(F.collect_list(F.struct("ps", "n")).alias("sets"))
    days = days.withColumn("listing", F.array_distinct(F.flatten("sets.ps")))
    pairs = days.withColumn("provider_a", F.explode("listing")).withColumn("provider_b", F.explode("listing"))

    def listed_by(*providers: str) -> Column:
        def n(s: Column) -> Column:
            held = [F.array_contains(s.ps, F.col(p)) for p in providers]
            return F.when(held[0] & held[-1], s.n).otherwise(0)

        return F.aggregate("sets", F.lit(0).cast("bigint"), lambda total, s: total + n(s))

    return pairs.filter(F.col("provider_a") < F.col("provider_b")).select(
        "data_date",
        "provider_a",
        "provider_b",
        listed_by("provider_a").alias("n_a"),
        listed_by("provider_b").alias("n_b"),
        listed_by("provider_a", "provider_b").alias("n_common"),
    )


def approx_distinct_domains(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct domains per provider and month."""
    return history.groupBy("provider", month_period("data_date").alias("month")).agg(
        F.approx_count_distinct("domain", rsd).cast("double").alias("n_domains_approx")
    )
