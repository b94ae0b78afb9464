"""Published lists, the page table, site languages and the industry report on rows made up for these tests."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from domainlens.operators import categories, sites
from domainlens.sources import sinks

CAPTURE = "capture_id long, domain string, url string, status int, body string, error string, fetched_at timestamp"


def capture(number, domain, url, body, day, status=200):
    return number, domain, url, status, body, None, dt.datetime(2025, 1, day)


def test_archived_pages_never_change(spark, scratch):
    page = "<html><head><title>T</title><meta name=description content=D></head><body><h1>H</h1><p>text"
    home = [capture(1, "a.com", "https://a.com/", page, 2), capture(2, "a.com", "https://a.com/", "later", 3), capture(3, "b.com", "https://b.com/", None, 1), capture(4, "c.com", "https://c.com/", "x", 1, 500)]
    other = [capture(1, "a.com", "https://a.com/pricing", "<p>$5", 5), capture(2, "a.com", "https://b.com/pricing", "<p>$6", 1)]
    later_home = home + [capture(9, "a.com", "https://a.com/", "<p>earlier", 1), capture(10, "c.com", "http://c.com/", "plain", 9)]
    path, seen = f"{scratch}/pages", None
    for rows in (home, later_home, later_home):
        frames = [spark.createDataFrame(r, CAPTURE) for r in (rows, other)]
        sinks.append_new_keys(spark, sites.pages_to_archive(*frames, sinks.read_parquet_or_none(spark, path)), path, ["domain", "kind"])
        table = {(r.domain, r.kind): r for r in spark.read.parquet(path).collect()}
        assert seen is None or seen.items() <= table.items()
        seen = table
    assert set(table) == {("a.com", "home"), ("b.com", "home"), ("a.com", "pricing"), ("c.com", "home")} and spark.read.parquet(path).count() == 4
    first = table["a.com", "home"]
    assert tuple(first)[3:] == (1, "https://a.com/", dt.datetime(2025, 1, 2), "T", "D", "H", "H\ntext", "# H\n\ntext", page)
    assert tuple(table["b.com", "home"])[6:] == (None,) * 6
    assert (table["c.com", "home"].page_text, table["c.com", "home"].page_md) == ("plain", "plain")


def test_site_language_uses_the_first_source_with_text(spark):
    page = "<html lang=fr><body><p>{}</p></html>"
    german, polish, czech = "Wir sind nicht von hier und das ist gut", "To jest nasza strona i bardzo dobrze", "Toto je naše stránka a také velmi dobře"
    home = [capture(1, "a", "u", page.format(german), 1), capture(2, "b", "u", page.format(""), 1), capture(3, "d", "u", page.format("123"), 1)]
    other = [capture(1, "a", "u", page.format(polish * 9), 1), capture(2, "b", "u", page.format(polish), 1), capture(3, "c", "u", "no page", 1)]
    profiles = [(" a\n", polish), ("b", czech), ("c ", czech), ("", czech), ("e", None)]
    countries = [(1, "de", "German", "DE", "€"), (2, "pl", "Polish", "PL", "zł"), (3, "cs", "Czech", "CZ", "Kč"), (4, "xx", "Unknown", "XX", None), (5, None, None, "YY", None), (6, "cs", "Czech new", "ZZ", None)]
    frames = [spark.createDataFrame(rows, CAPTURE) for rows in (home, other)]
    got = sites.site_language(*frames, spark.createDataFrame(profiles, "domain string, own_words string"), spark.createDataFrame(countries, "line_no int, lang_code string, lang_name string, country_code string, currency_symbol string"))
    assert {tuple(r) for r in got.collect()} == {("a", "de", "German"), ("b", "pl", "Polish"), ("c", "cs", "Czech new"), ("d", "en", "English")}


def test_industries_overlap_but_domains_count_once_per_row(spark):
    master = [("a", 3, "DE", 1), ("b", 1, "DE", 0), ("c", 2, None, None), ("d", 9, "FR", 1)]
    hierarchy = [("a", "Tech"), ("a", "Tech"), ("a", "News"), ("b", None), ("b", "Tech"), ("x", "Tech")]
    priced = [("a",), ("a",), ("c",), ("x",)]
    report = categories.industry_report(
        spark.createDataFrame(master, "domain string, rank int, country string, dnssec_score int"),
        spark.createDataFrame(hierarchy, "domain string, super_category string"),
        spark.createDataFrame(priced, "domain string"),
    )
    member = {"a": ["Tech", "News"], "b": [None, "Tech"], "c": [None], "d": [None]}
    groups = defaultdict(list)
    for row in master:
        keys = {("total", None, None), ("country", None, row[2])} | {k for i in member[row[0]] for k in (("industry", i, None), ("industry_country", i, row[2]))}
        for key in keys:
            groups[key].append(row)
    want = {(*k, len(v), min(r[1] for r in v), sum(r[3] == 1 for r in v), sum(r[0] in "ac" for r in v)) for k, v in groups.items()}
    assert {tuple(r) for r in report.collect()} == want
