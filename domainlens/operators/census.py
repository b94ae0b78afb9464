"""DNSSEC and country census: probe scoring, WHOIS countries, the master table and its reports.

Dimensions (TLD types, countries, aliases) have a fixed size and are reduced
to one row per key (the later file line wins) before a broadcast join, so an
enrichment never adds rows. Everything keyed by domain joins with sort-merge
joins that share one hash partitioning on ``domain``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlens.functions.domains import tld_of
from domainlens.operators.common import broadcast_if_small, fits_broadcast, last_by_line, shard_of, with_positions

# DNSSEC outcome names per score.
DNSSEC_STATUS = {1: "validated", 0: "unsigned", -1: "failed", -2: "unknown"}

GENERIC_TYPES = ("gTLD", "sTLD", "grTLD")


# --- dimensions -----------------------------------------------------------------


def tld_type_dim(tld_types: DataFrame) -> DataFrame:
    """tld -> tld_type, the later line winning for a repeated TLD."""
    return last_by_line(tld_types.select("line_no", "tld", "tld_type"), "tld").select("tld", "tld_type")


def cctld_country_dim(countries: DataFrame) -> DataFrame:
    """cctld -> country_code, the later line winning (``gp`` is listed three times)."""
    return last_by_line(countries.select("line_no", "cctld", "country_code"), "cctld").select(
        "cctld", F.col("country_code").alias("cctld_country")
    )


def country_by_code(countries: DataFrame, *cols: str) -> DataFrame:
    """One countries row per country_code (the later line wins) with the requested columns."""
    return last_by_line(countries.select("line_no", "country_code", *cols), "country_code").drop("line_no")


def tld_class(tld_type: Column) -> Column:
    """country for ccTLD, generic for gTLD/sTLD/grTLD, error when unknown, odd otherwise."""
    return (
        F.when(tld_type.isNull(), "error")
        .when(tld_type == "ccTLD", "country")
        .when(tld_type.isin(*GENERIC_TYPES), "generic")
        .otherwise("odd")
    )


def with_tld_types(df: DataFrame, tld_types: DataFrame) -> DataFrame:
    """Add tld (after the last dot) and tld_type and tld_class from the dictionary."""
    out = df.withColumn("tld", tld_of("domain")).join(broadcast_if_small(tld_type_dim(tld_types)), "tld", "left")
    return out.withColumn("tld_class", tld_class(F.col("tld_type")))


# --- DNSSEC probes ----------------------------------------------------------------


def dnssec_score(stdout: Column, stderr: Column | None = None) -> Column:
    """Ordered, case-sensitive substring test on resolver output: 1, 0, -1 or -2.

    With ``stderr`` given, the failure test also looks at stderr.
    """
    out = F.coalesce(stdout, F.lit(""))
    failed = out.contains("SERVFAIL") | out.contains("resolution failed")
    if stderr is not None:
        err = F.coalesce(stderr, F.lit(""))
        failed = failed | err.contains("SERVFAIL") | err.contains("resolution failed")
    return (
        F.when(out.contains("fully validated"), 1)
        .when(out.contains("unsigned answer"), 0)
        .when(failed, -1)
        .otherwise(-2)
    )


def dnssec_status(score: Column) -> Column:
    expr = F.lit(None).cast("string")
    for s, name in DNSSEC_STATUS.items():
        expr = F.when(score == s, name).otherwise(expr)
    return expr


# Outcome names of the label-producing probe variant, per score.
PROBE_OUTCOME_NAMES = {1: "fully_validated", 0: "partially_validated", -1: "not_supported", -2: "weird"}


def classify_dnssec(probes: DataFrame, use_stderr: bool = False, labels: dict[int, str] | None = None) -> DataFrame:
    """Add dnssec_score and dnssec_status to probe rows.

    ``use_stderr`` also looks for failures on stderr; ``labels`` replaces the
    status names (``PROBE_OUTCOME_NAMES`` gives the label-producing variant).
    """
    score = dnssec_score(F.col("stdout"), F.col("stderr") if use_stderr else None)
    names = labels or DNSSEC_STATUS
    status = F.lit(None).cast("string")
    for s, name in names.items():
        status = F.when(F.col("dnssec_score") == s, name).otherwise(status)
    return probes.withColumn("dnssec_score", score).withColumn("dnssec_status", status)


def score_probes(probes: DataFrame) -> DataFrame:
    """Each probe row with its dnssec_score (stdout only)."""
    return probes.withColumn("dnssec_score", dnssec_score(F.col("stdout")))


def probe_results(probes: DataFrame) -> DataFrame:
    """One result per domain: the highest pass wins, then its lowest score; rank is the pass's smallest rank.

    Both choices are maxima over (pass, negated value) pairs, so a single
    aggregation with map-side partial results does it: a domain probed very
    often never sends all its rows to one task.
    """
    scored = score_probes(probes)
    best = scored.groupBy("domain").agg(
        F.max(F.struct(F.col("pass_no"), (-F.col("dnssec_score")).alias("neg_score"))).alias("s"),
        F.max(F.struct(F.col("pass_no"), (-F.col("rank")).alias("neg_rank"))).alias("r"),
    )
    score = (-F.col("s.neg_score")).cast("int")
    return best.select(
        (-F.col("r.neg_rank")).cast("int").alias("rank"),
        "domain",
        F.col("s.pass_no").alias("pass_no"),
        score.alias("dnssec_score"),
        dnssec_status(score).alias("dnssec_status"),
    )


def retry_set(probes: DataFrame) -> DataFrame:
    """Domains whose first pass has a row scored -2, with their smallest such rank."""
    first = score_probes(probes).filter((F.col("pass_no") == 1) & (F.col("dnssec_score") == -2))
    return first.groupBy("domain").agg(F.min("rank").alias("rank")).select("rank", "domain")


def still_unknown(results: DataFrame) -> DataFrame:
    """Merged results still scored -2: the next retry set."""
    return results.filter(F.col("dnssec_score") == -2).select("rank", "domain")


def valid_flag(score: Column) -> Column:
    """1 when the score is 1, else 0 (also for NULL)."""
    return F.when(score == 1, 1).otherwise(0)


# --- WHOIS ------------------------------------------------------------------------


def registrant_country(body: Column) -> Column:
    """Raw registrant country: the text after the last ':' of the last 'Registrant Country' line."""
    lines = F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    matching = F.filter(lines, lambda line: line.contains("Registrant Country"))
    last = F.try_element_at(matching, F.lit(-1))
    value = F.regexp_replace(F.substring_index(last, ":", -1), r"^[ \t]+|[ \t]+$", "")
    return F.when(value != "", value)


def whois_lookups(responses: DataFrame) -> DataFrame:
    """Latest capture per domain and source, with its raw country: domain, source, seq, country_raw.

    The country is read from every capture before the reduction, so only the
    short value, not the WHOIS text, travels through the shuffle; the value of
    the highest ``seq`` is kept (NULL when that capture names no country).
    """
    per_capture = responses.select("domain", "source", "seq", registrant_country(F.col("body")).alias("country_raw"))
    latest = per_capture.groupBy("domain", "source").agg(
        F.max_by("country_raw", "seq").alias("country_raw"), F.max("seq").alias("seq")
    )
    return latest.select("domain", "source", "seq", "country_raw")


def normalize_country(df: DataFrame, raw: str, countries: DataFrame, aliases: DataFrame, out: str = "country_code") -> DataFrame:
    """Map free-text country values to codes: exact code, upper-cased code, country name, then alias.

    The value is cut at its first comma; names in the dictionary are cut the
    same way. Aliases are matched trimmed and lower-cased and may map to NULL.
    """
    v = F.substring_index(F.col(raw), ",", 1)
    small = fits_broadcast(countries)
    codes = broadcast_if_small(countries.select(F.col("country_code").alias("_code")).distinct(), small=small)
    names = broadcast_if_small(
        last_by_line(
            countries.select("line_no", F.lower(F.substring_index("country_name", ",", 1)).alias("_name"), "country_code"),
            "_name",
        ).select("_name", F.col("country_code").alias("_by_name")),
        small=small,
    )
    alias = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"), F.col("country_code").alias("_by_alias")))
    c1 = codes.select(F.col("_code").alias("_exact"))
    c2 = codes.select(F.col("_code").alias("_upper"))
    keyed = df.withColumns(
        {"_v": v, "_vu": F.upper(v), "_vl": F.lower(v), "_va": F.lower(F.regexp_replace(v, r"^\s+|\s+$", ""))}
    )
    joined = (
        keyed.join(c1, F.col("_v") == F.col("_exact"), "left")
        .join(c2, F.col("_vu") == F.col("_upper"), "left")
        .join(names, F.col("_vl") == F.col("_name"), "left")
        .join(alias, F.col("_va") == F.col("_alias"), "left")
    )
    code = F.coalesce("_exact", "_upper", "_by_name", "_by_alias")
    return joined.withColumn(out, code).drop("_v", "_vu", "_vl", "_va", "_exact", "_upper", "_name", "_by_name", "_alias", "_by_alias")


def whois_countries_by_domain(lookups: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per domain: presence of each source's lookup and its normalised code (p_code, s_code) and raw values."""
    coded = normalize_country(lookups, "country_raw", countries, aliases)
    prim = F.col("source") == "primary"
    sec = F.col("source") == "secondary"
    return coded.groupBy("domain").agg(
        (F.count_if(prim) > 0).alias("has_primary"),
        (F.count_if(sec) > 0).alias("has_secondary"),
        F.max(F.when(prim, F.col("country_code"))).alias("p_code"),
        F.max(F.when(sec, F.col("country_code"))).alias("s_code"),
        F.max(F.when(prim, F.col("country_raw"))).alias("p_raw"),
    )


def source_agreement(by_domain: DataFrame) -> DataFrame:
    p, s = F.col("p_code"), F.col("s_code")
    outcome = (
        F.when(p.isNull() & s.isNull(), "both_missing")
        .when(s.isNull(), "primary_only")
        .when(p.isNull(), "secondary_only")
        .when(p == s, "agree")
        .otherwise("disagree")
    )
    return by_domain.select("domain", "has_primary", "has_secondary", "p_code", "s_code", outcome.alias("outcome"))


def registration_dates(responses: DataFrame) -> DataFrame:
    """Registration date per domain from the highest-seq capture that has a 'Creation Date:' line."""
    date_text = F.regexp_extract(F.col("body"), r"(?d)(?m)^Creation Date: *(\d{4}-\d{2}-\d{2})", 1)
    found = responses.select("domain", "seq", date_text.alias("d")).filter(F.col("d") != "")
    return found.groupBy("domain").agg(F.max_by("d", "seq").alias("d")).select(
        "domain", F.try_to_date(F.col("d"), "yyyy-MM-dd").alias("registration_date")
    )


# --- the listed domains and their country -----------------------------------------


def resolve_country(
    listed: DataFrame,
    whois_by_domain: DataFrame,
    tld_types: DataFrame,
    countries: DataFrame,
    cctld_first: bool | Column = False,
) -> DataFrame:
    """Add tld, tld_type, tld_class and country by the precedence rules.

    ccTLD domains take the first non-null of S, P and the ccTLD's country
    (``cctld_first`` puts the ccTLD country first; a boolean column chooses
    per row). Other domains take S when a secondary lookup row exists, even
    if S is NULL, and P otherwise.
    """
    d = with_tld_types(listed, tld_types)
    d = d.join(broadcast_if_small(cctld_country_dim(countries)), F.col("tld") == F.col("cctld"), "left").drop("cctld")
    d = d.join(whois_by_domain, "domain", "left")
    is_cc = F.col("tld_type") == "ccTLD"
    cc = F.when(is_cc, F.col("cctld_country"))
    whois_first = F.coalesce("s_code", "p_code", cc)
    if isinstance(cctld_first, Column):
        cc_rule = F.when(cctld_first, F.coalesce(cc, "s_code", "p_code")).otherwise(whois_first)
    elif cctld_first:
        cc_rule = F.coalesce(cc, "s_code", "p_code")
    else:
        cc_rule = whois_first
    other = F.when(F.coalesce(F.col("has_secondary"), F.lit(False)), F.col("s_code")).otherwise(F.col("p_code"))
    return d.withColumn("country", F.when(is_cc, cc_rule).otherwise(other))


def census_master(resolved: DataFrame, results: DataFrame) -> DataFrame:
    """One row per listed domain: rank, tld, tld_type, country and the DNSSEC score (NULL if not probed)."""
    scores = results.select("domain", "dnssec_score")
    return resolved.join(scores, "domain", "left").select("domain", "rank", "tld", "tld_type", "country", "dnssec_score")


def whois_backlog(listed_typed: DataFrame, responses: DataFrame, size: int = 1000) -> DataFrame:
    """Listed domains outside ccTLDs with no WHOIS capture, numbered by rank and cut into shards."""
    done = responses.select("domain").distinct()
    todo = listed_typed.filter(~F.coalesce(F.col("tld_type") == "ccTLD", F.lit(False))).join(done, "domain", "left_anti")
    return numbered_shards(todo.select("rank", "domain"), size)


def unprobed_shards(listed: DataFrame, probes: DataFrame, size: int = 1000) -> DataFrame:
    """Listed domains not yet probed, numbered by rank and cut into shards."""
    done = probes.select("domain").distinct()
    todo = listed.select("rank", "domain").join(done, "domain", "left_anti")
    return numbered_shards(todo, size)


def numbered_shards(rows: DataFrame, size: int) -> DataFrame:
    positioned = with_positions(rows.select("rank", "domain"), ["rank", "domain"])
    return positioned.select("rank", "domain", "position", shard_of("position", size).alias("shard"))


def whois_coverage(listed_typed: DataFrame, lookups: DataFrame) -> DataFrame:
    primary = lookups.filter(F.col("source") == "primary").select(
        "domain", F.lit(True).alias("_looked"), F.col("country_raw").isNotNull().alias("_ok")
    )
    d = listed_typed.join(primary, "domain", "left")
    generic = F.col("tld_class") == "generic"
    return d.agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(generic).alias("n_need"),
        F.count_if(F.col("tld_class") == "country").alias("n_cctld"),
        F.count_if(generic & F.coalesce("_looked", F.lit(False))).alias("n_looked_up"),
        F.count_if(generic & F.coalesce("_ok", F.lit(False))).alias("n_success"),
    ).withColumn("n_none", F.col("n_looked_up") - F.col("n_success"))


def distinct_whois_values(lookups: DataFrame) -> DataFrame:
    return (
        lookups.filter(F.col("country_raw").isNotNull())
        .groupBy("country_raw")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def sample_per_tld(listed_typed: DataFrame, lookups: DataFrame, k: int = 5) -> DataFrame:
    """The k best-ranked domains of each generic TLD with the raw primary WHOIS country."""
    generic = listed_typed.filter(F.col("tld_class") == "generic")
    w = Window.partitionBy("tld").orderBy("rank", "domain")
    top = generic.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k)
    primary = lookups.filter(F.col("source") == "primary").select("domain", "country_raw")
    return top.join(primary, "domain", "left").select("tld", "rank", "domain", "country_raw")


# --- census reports -----------------------------------------------------------------


def _with_total_share(counts: DataFrame, n: str, out: str = "share", by: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn(out, (F.col(n) / F.sum(n).over(w)).cast("double"))


def dnssec_distribution(master: DataFrame) -> DataFrame:
    counts = master.groupBy("dnssec_score").agg(F.count(F.lit(1)).alias("n_domains"))
    return _with_total_share(counts, "n_domains")


def dnssec_status_lists(results: DataFrame, n: int = 100) -> DataFrame:
    top = results.orderBy(F.asc_nulls_last("rank"), "domain").limit(n)
    key = F.struct(F.col("rank").isNull().alias("no_rank"), "rank", "domain")
    return top.groupBy("dnssec_status").agg(
        F.transform(F.array_sort(F.collect_list(key)), lambda x: x["domain"]).alias("domains")
    )


def dnssec_rate_by_tld(master: DataFrame, k: int = 25) -> DataFrame:
    per = master.groupBy("tld").agg(
        F.count(F.lit(1)).alias("n_domains"), F.count_if(F.col("dnssec_score") == 1).alias("n_valid")
    )
    return (
        per.withColumn("rate", (F.col("n_valid") / F.col("n_domains")).cast("double"))
        .orderBy(F.desc("n_domains"), "tld")
        .limit(k)
    )


def dnssec_by_country(master: DataFrame, countries: DataFrame) -> DataFrame:
    complete = master.dropna(how="any")
    per = complete.groupBy("country").agg(F.count_if(F.col("dnssec_score") == 1).alias("n_valid"))
    alpha3 = country_by_code(countries, "country_alpha3_code").select(
        F.col("country_code").alias("country"), F.col("country_alpha3_code").alias("alpha3")
    )
    return per.join(broadcast_if_small(alpha3), "country").select("country", "alpha3", "n_valid")


RANK_BANDS = ((100, "1-100"), (1000, "101-1000"), (10000, "1001-10000"), (100000, "10001-100000"))


def rank_band(rank: Column) -> Column:
    expr = F.lit("100001+")
    for upper, name in reversed(RANK_BANDS):
        expr = F.when(rank <= upper, name).otherwise(expr)
    return expr


def dnssec_by_rank_band(master: DataFrame) -> DataFrame:
    counts = master.groupBy(rank_band(F.col("rank")).alias("band"), "dnssec_score").agg(
        F.count(F.lit(1)).alias("n_domains")
    )
    return _with_total_share(counts, "n_domains", by=["band"])


def country_census(master: DataFrame) -> DataFrame:
    return master.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count("dnssec_score").alias("n_probed"),
        F.count_if(F.col("dnssec_score") == 1).alias("n_valid"),
    )


def top_tlds(master: DataFrame, k: int = 25) -> DataFrame:
    return master.groupBy("tld").agg(F.count(F.lit(1)).alias("n_domains")).orderBy(F.desc("n_domains"), "tld").limit(k)


def tld_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(tld_of("domain").alias("tld")).agg(F.count(F.lit(1)).alias("n_domains"))


def tld_inventory(rows: DataFrame) -> DataFrame:
    return rows.groupBy(tld_of("domain").alias("tld")).agg(
        F.min("rank").alias("first_rank"), F.count(F.lit(1)).alias("n_domains")
    )


def country_or_tld_counts(rows: DataFrame, countries: DataFrame) -> DataFrame:
    names = broadcast_if_small(country_by_code(countries, "country_name"))
    d = rows.withColumn("tld", tld_of("domain"))
    d = d.join(names, F.upper(F.col("tld")) == F.col("country_code"), "left")
    return d.groupBy(F.coalesce("country_name", "tld").alias("label")).agg(F.count(F.lit(1)).alias("n_domains"))


def dnssec_rate_by_tld_class(master: DataFrame, classes: DataFrame) -> DataFrame:
    d = master.join(classes.select("domain", "tld_class"), "domain", "left")
    per = d.groupBy("tld_class").agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count("dnssec_score").alias("n_probed"),
        F.count_if(F.col("dnssec_score") == 1).alias("n_valid"),
    )
    return per.withColumn("rate", (F.col("n_valid") / F.col("n_domains")).cast("double"))


def tld_lists(typed: DataFrame) -> DataFrame:
    """Lines of the published lists: the domains of each TLD and the TLDs of each class, both ordered by ``rank``, then ``domain``."""
    domains = typed.select(F.lit("tld").alias("list_kind"), F.col("tld").alias("list_name"), "rank", "domain", F.col("domain").alias("line"))
    first = typed.groupBy("tld_class", "tld").agg(F.min(F.struct("rank", "domain")).alias("first"), F.first("tld_type", ignorenulls=True).alias("tld_type"))
    described = F.when(F.col("tld_class") == "odd", F.concat("tld", F.lit(","), F.coalesce("tld_type", F.lit("")))).otherwise(F.col("tld"))
    classes = first.select(F.lit("class").alias("list_kind"), F.col("tld_class").alias("list_name"), "first.rank", "first.domain", described.alias("line"))
    return domains.unionByName(classes)
