"""Pricing discovery and extraction over captured HTTP responses.

Captures are first reduced to the latest one per URL (latest ``fetched_at``,
then highest ``capture_id``). URL is the join key throughout, not domain, so a
platform host that serves many sites' sitemap shards spreads evenly over the
shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.functions.domains import domain_id, utc_date
from domainlens.functions.html import PLAN_WORDS, parse_pages
from domainlens.functions.language import with_language
from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir, fits_broadcast, last_by_line

# Keywords of price links, in the order they are looked for.
PRICE_LINK_KEYWORDS = ("price", "pricing", "purchase", "premium", "upgrade")
# Candidate endpoints per domain: (purpose, priority, scheme, path).
CANDIDATE_ENDPOINTS = (
    ("robots", 0, "http://", "/robots.txt"),
    ("fallback", 1, "http://", "/price"),
    ("fallback", 2, "http://", "/price-plan"),
    ("pricing", 1, "https://", "/pricing"),
    ("pricing", 2, "https://", "/price-plan"),
)


def latest_by_url(responses: DataFrame) -> DataFrame:
    """The latest capture of each URL (latest fetched_at, then highest capture_id), with the columns it has."""
    rest = [c for c in ("domain", "status", "body", "error") if c in responses.columns]
    w = F.max(F.struct("fetched_at", "capture_id", *rest)).alias("c")
    return responses.groupBy("url").agg(w).select("url", "c.capture_id", *[f"c.{c}" for c in rest], "c.fetched_at")


def candidate_urls(domains: DataFrame, purpose: str | None = None) -> DataFrame:
    """domain, purpose, priority, url for each domain and candidate endpoint."""
    items = [
        F.struct(F.lit(p).alias("purpose"), F.lit(prio).alias("priority"), F.lit(scheme).alias("scheme"), F.lit(path).alias("path"))
        for p, prio, scheme, path in CANDIDATE_ENDPOINTS
        if purpose is None or p == purpose
    ]
    exploded = domains.select("domain", F.inline(F.array(*items)))
    return exploded.select(
        "domain", "purpose", "priority", F.concat("scheme", "domain", "path").alias("url")
    )


# --- price-link discovery -------------------------------------------------------------


def robots_sitemaps(robots: DataFrame) -> DataFrame:
    """Sitemap URLs named in robots bodies: lines starting 'sitemap:' in any case, without indent."""
    lines = robots.filter(F.col("status") == 200).select(
        "domain", F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line")
    )
    line = F.regexp_replace("line", "\r$", "")
    return lines.filter(F.lower(line).startswith("sitemap:")).select(
        "domain",
        "pos",
        F.regexp_replace(F.substr(line, F.lit(9)), r"^\s+|\s+$", "").alias("sitemap_url"),
    )


# What may stand before a document's root element: byte-order mark, declarations, instructions and comments.
_XML_PROLOG = r"(?s)^\x{FEFF}?(?:\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*+"


def sitemap_price_urls(sitemaps: DataFrame, keyword: str = "price") -> DataFrame:
    """``url/loc`` values of well-formed urlset bodies that contain ``keyword`` (case-sensitive), in order.

    One row per location of each sitemap ``url``: ``url``, ``lpos`` and ``loc``.
    The root element decides what is a urlset. Sitemap indexes and malformed
    XML give nothing; ``from_xml`` returns NULL for them instead of failing.
    """
    root = F.regexp_replace("body", _XML_PROLOG, "")
    listed = sitemaps.filter(F.col("status") == 200).select("url", root.alias("root")).filter(F.col("root").rlike(r"^<urlset[\s>/]"))
    parsed = listed.select("url", F.from_xml("root", "url array<struct<loc: string>>")["url"].alias("urls"))
    locs = parsed.select("url", F.posexplode("urls").alias("lpos", "u")).select(
        "url", "lpos", F.regexp_replace(F.col("u.loc"), r"^\s+|\s+$", "").alias("loc")
    )
    return locs.filter(F.col("loc").contains(keyword))


def fallback_status() -> Column:
    """Message for a fallback URL check: not found, transport error, or found with its status."""
    return (
        F.when(F.col("status") == 404, F.format_string("404 Not Found: %s", F.col("url")))
        .when(F.col("status").isNull(), F.format_string("Error: %s - %s", F.col("url"), F.coalesce(F.col("error"), F.lit(""))))
        .otherwise(F.format_string("Found: %s (Status: %d)", F.col("url"), F.col("status")))
    )


def _url_is(*paths: tuple[str, str]) -> Column:
    """The capture's URL is one of ``scheme + domain + path`` for its own domain."""
    cond = F.lit(False)
    for scheme, path in paths:
        cond = cond | (F.col("url") == F.concat(F.lit(scheme), F.col("domain"), F.lit(path)))
    return cond


def _url_shaped(scheme: str, *paths: str) -> Column:
    """Cheap pre-filter: the URL starts with ``scheme`` and ends with one of ``paths``."""
    ends = F.lit(False)
    for path in paths:
        ends = ends | F.col("url").endswith(path)
    return F.col("url").startswith(scheme) & ends


# Most capture ids broadcast to pick their bodies out of the capture scan (8-byte ids: tens of
# MB); beyond it the bodies are picked by a shuffle semi-join.
CAPTURE_ID_BROADCAST_ROWS = 4_000_000


def with_bodies(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` captures with their ``body``.

    Captures are chosen on their small columns first; this reads the bodies of
    only those back from the scan, by a broadcast semi-join when the ids are
    within ``CAPTURE_ID_BROADCAST_ROWS``, so other bodies never enter a shuffle.
    The choice is checkpointed: it runs once, for the size check and the result.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    chosen = chosen.checkpoint()
    ids = broadcast_if_small(chosen.select("capture_id"), CAPTURE_ID_BROADCAST_ROWS)
    return chosen.join(responses.select("capture_id", "body").join(ids, "capture_id", "left_semi"), "capture_id")


def discover_price_links(responses: DataFrame) -> DataFrame:
    """One row per domain with a robots capture: found_price_urls and, when none, checked_urls.

    Only the captures the rules can use are reduced to their latest version:
    robots files and fallback URLs are picked out by a row filter. Sitemaps
    are found by a semi-join on the URLs the robots files name, run over the
    captures without their bodies; the bodies of the chosen captures are then
    picked out of the scan by capture id (``with_bodies``), so the page bodies of
    other captures never enter a shuffle.
    """
    robots_caps = responses.filter(_url_is(("http://", "/robots.txt")))
    robots_domains = robots_caps.select("domain").distinct()
    robots = latest_by_url(robots_caps)
    sitemap_refs = robots_sitemaps(robots)
    wanted = sitemap_refs.select(F.col("sitemap_url").alias("url")).distinct()
    heads = responses.select("capture_id", "url", "fetched_at", "status")
    sitemap_heads = latest_by_url(heads.join(wanted, "url", "left_semi"))
    sitemap_latest = with_bodies(responses, sitemap_heads)
    # Each sitemap is parsed once, however many robots files name it; only its price URLs meet them.
    price_urls = sitemap_price_urls(sitemap_latest).withColumnRenamed("url", "sitemap_url")
    found = (
        sitemap_refs.join(price_urls, "sitemap_url")
        .groupBy("domain")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "lpos", "loc"))).alias("f"))
        .select("domain", F.transform("f", lambda x: x["loc"]).alias("found_price_urls"))
    )
    base = robots_domains.join(found, "domain", "left").withColumn(
        "found_price_urls", F.coalesce("found_price_urls", F.array().cast("array<string>"))
    )
    needs_check = base.filter(F.size("found_price_urls") == 0).select("domain")
    fallback = latest_by_url(responses.filter(_url_shaped("http://", "/price", "/price-plan")).drop("body"))
    checks = (
        candidate_urls(needs_check, "fallback")
        .join(fallback.drop("domain"), "url")
        .select("domain", "priority", fallback_status().alias("msg"))
        .groupBy("domain")
        .agg(F.array_sort(F.collect_list(F.struct("priority", "msg"))).alias("c"))
        .select("domain", F.transform("c", lambda x: x["msg"]).alias("checked_urls"))
    )
    return base.join(checks, "domain", "left").select(
        "domain",
        "found_price_urls",
        F.coalesce("checked_urls", F.array().cast("array<string>")).alias("checked_urls"),
    )


def discovery_summary(discovered: DataFrame) -> DataFrame:
    found = F.size("found_price_urls") > 0
    checked = F.size("checked_urls") > 0
    return discovered.agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count_if(found).alias("n_sitemap_hits"),
        F.count_if(checked).alias("n_fallback_checked"),
        F.count_if(F.exists("checked_urls", lambda m: m.startswith("Found:"))).alias("n_fallback_found"),
        F.count_if(~found & ~checked).alias("n_nothing"),
    )


def encode_list_columns(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, for CSV and other flat sinks."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


# --- pricing pages ------------------------------------------------------------------


def pick_pricing_endpoint(responses: DataFrame) -> DataFrame:
    """Per domain: the first of /pricing, /price-plan whose latest capture has a 2xx status.

    Returns domain, url, capture_id, status, fetched_at and html (the body, only when status is 200).
    The endpoint is chosen on small columns; only the chosen capture's body is
    read back (``with_bodies``).
    """
    latest = latest_by_url(responses.filter(_url_shaped("https://", "/pricing", "/price-plan")).drop("body"))
    domains = responses.select("domain").distinct()
    cands = candidate_urls(domains, "pricing").join(latest.drop("domain"), "url")
    ok = cands.filter(F.col("status").between(200, 299))
    best = ok.groupBy("domain").agg(F.min(F.struct("priority", "url", "capture_id", "status", "fetched_at")).alias("b"))
    chosen = best.select(
        "domain",
        F.col("b.url").alias("url"),
        F.col("b.capture_id").alias("capture_id"),
        F.col("b.status").alias("status"),
        F.col("b.fetched_at").alias("fetched_at"),
    )
    return with_bodies(responses, chosen).select(
        "domain",
        "url",
        "capture_id",
        "status",
        "fetched_at",
        F.when(F.col("status") == 200, F.col("body")).otherwise(F.lit("")).alias("html"),
    )


def first_links(hrefs: Column, keywords: tuple[str, ...] = PRICE_LINK_KEYWORDS) -> Column:
    """For each keyword in order, the first href whose lower-cased value contains it.

    The first ``premium`` link is dropped when it contains ``css``.
    """
    def containing(kw: str):
        return lambda h: F.lower(h).contains(kw)

    picks = []
    for kw in keywords:
        first = F.get(F.filter(hrefs, containing(kw)), 0)
        if kw == "premium":
            first = F.when(~first.contains("css"), first)
        picks.append(first)
    return F.array_compact(F.array(*picks))


def page_locale(pages: DataFrame, countries: DataFrame, lang: str = "lang") -> DataFrame:
    """Add lang_name (countries row with that lang_code, else English) and currency.

    The currency is the symbol of the country whose code is the upper-cased
    language code, else ``$``; rows of the dictionary repeat, the later line wins.
    """
    names = last_by_line(countries.select("line_no", "lang_code", "lang_name").filter(F.col("lang_code").isNotNull()), "lang_code")
    symbols = last_by_line(countries.select("line_no", "country_code", "currency_symbol"), "country_code")
    small = fits_broadcast(countries)
    out = pages.join(
        broadcast_if_small(names.select(F.col("lang_code").alias("_lc"), F.col("lang_name").alias("_ln")), small=small),
        F.col(lang) == F.col("_lc"),
        "left",
    )
    out = out.join(
        broadcast_if_small(symbols.select(F.col("country_code").alias("_cc"), F.col("currency_symbol").alias("_cs")), small=small),
        F.upper(F.col(lang)) == F.col("_cc"),
        "left",
    )
    return (
        out.withColumn("lang_name", F.coalesce("_ln", F.lit("English")))
        .withColumn("currency", F.coalesce("_cs", F.lit("$")))
        .drop("_lc", "_ln", "_cc", "_cs")
    )


def price_lines(text: Column, currency: Column) -> Column:
    """Lines of the text that contain the currency symbol, in order; NULL when none."""
    lines = F.filter(F.split(text, "\n"), lambda ln: ln.contains(currency))
    return F.when(F.size(lines) > 0, lines)


def plan_blocks(blocks: Column, currency: Column) -> Column:
    """Blocks whose lower-cased tokens include price/pricing, year/month and the currency; NULL when none."""

    def is_plan(b: Column) -> Column:
        tokens = F.split(F.lower(F.trim(b)), r"\s+")
        fits = F.array_contains(tokens, F.lower(currency))
        for group in PLAN_WORDS:
            fits = fits & F.arrays_overlap(tokens, F.array(*map(F.lit, sorted(group))))
        return fits

    plans = F.filter(F.coalesce(blocks, F.array().cast("array<string>")), lambda b: F.coalesce(is_plan(b), F.lit(False)))
    return F.when(F.size(plans) > 0, plans)


def pricing_row_id(domain: Column, currency: Column, fetched_at: Column) -> Column:
    """SHA-256 of ``domain-currency-yyyy-MM-dd`` of the capture time."""
    return domain_id(F.concat_ws("-", domain, currency, F.date_format(utc_date(fetched_at), "yyyy-MM-dd")))


def pricing_records(endpoints: DataFrame, countries: DataFrame) -> DataFrame:
    """Pricing rows from chosen endpoint pages: id, domain, url, fetched_at, lang, lang_name, currency, links, prices, price_plans."""
    parsed = parse_pages(endpoints.select("domain", "url", "fetched_at", "html"), body="html", fields=["main_text", "plan_blocks", "hrefs"])
    with_lang = with_language(parsed, "main_text", "lang")
    located = page_locale(with_lang, countries)
    return located.select(
        pricing_row_id(F.col("domain"), F.col("currency"), F.col("fetched_at")).alias("id"),
        "domain",
        "url",
        "fetched_at",
        "lang",
        "lang_name",
        "currency",
        first_links(F.col("hrefs")).alias("links"),
        price_lines(F.col("main_text"), F.col("currency")).alias("prices"),
        plan_blocks(F.col("plan_blocks"), F.col("currency")).alias("price_plans"),
    )


def price_links(endpoints: DataFrame) -> DataFrame:
    parsed = parse_pages(endpoints.select("domain", "url", "html"), body="html", fields=["hrefs"])
    return parsed.select("domain", "url", first_links(F.col("hrefs")).alias("links"))


def earliest_by_domain(captures: DataFrame) -> DataFrame:
    """Each domain's earliest capture, without its body: domain, capture_id, url, fetched_at."""
    first = captures.groupBy("domain").agg(F.min(F.struct("fetched_at", "capture_id", "url")).alias("f"))
    return first.select("domain", "f.capture_id", "f.url", "f.fetched_at")


def pricing_pages(responses: DataFrame) -> DataFrame:
    """Status-200 captures of the pricing endpoints of their own domain."""
    urls = F.concat(F.lit("https://"), F.col("domain"), F.lit("/pricing"))
    plan = F.concat(F.lit("https://"), F.col("domain"), F.lit("/price-plan"))
    return responses.filter((F.col("status") == 200) & ((F.col("url") == urls) | (F.col("url") == plan)))


def first_pricing_captures(responses: DataFrame) -> DataFrame:
    """Earliest status-200 capture of each domain's pricing endpoints: domain, capture_id, url, fetched_at, html."""
    chosen = earliest_by_domain(pricing_pages(responses))
    return with_bodies(responses, chosen).select(
        "domain", "capture_id", "url", "fetched_at", F.col("body").alias("html")
    )


def archive_pages(existing: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Archive rows to append: first pricing capture of each domain not yet archived."""
    first = first_pricing_captures(responses)
    if existing is None:
        return first
    return first.join(existing.select("domain"), "domain", "left_anti")


def html_pages(responses: DataFrame) -> DataFrame:
    """Captures with status 200 whose body contains '<html' in any case."""
    return responses.filter((F.col("status") == 200) & F.lower(F.col("body")).contains("<html"))
