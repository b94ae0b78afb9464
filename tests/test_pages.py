import os
import time

import pytest
from pyspark.sql import functions as F

from domainlens.functions.html import parse_page, parse_pages
from domainlens.functions.language import detect_language
from domainlens.operators import pricing as P

# A made-up page exercising the traps: a closing tag inside a script, a
# commented-out link, entities, an unclosed tag and a stylesheet link.
PAGE = """<!DOCTYPE html><html lang="en"><head><title> Plans &amp; Pricing </title>
<meta name="Description" content=" Cheap &amp; fast ">
<script>var t="</p>"; if (a<b) {}</script></head>
<body><nav><a href="/">Home</a></nav>
<article><h1>Our  <em>plans</em></h1><p>Basic price $ 5 per month</p>
<!-- <a href="/pricing-old">old</a> -->
<div class="plan"><p>Pro pricing: $ 50 per year</p></div>
<a href="/Pricing?x=1&amp;y=2">See</a> <a href="/premium.css">css</a> <a href="/upgrade">Up</a>
<ul><li>one<li>two</ul></article><footer>(c)</footer></body></html>"""


def test_parse_page_fields():
    r = parse_page(PAGE)
    assert r["page_title"] == "Plans & Pricing"
    assert r["page_description"] == "Cheap & fast"
    assert r["h1_title"] == "Our plans"
    assert r["hrefs"] == ["/", "/Pricing?x=1&amp;y=2", "/premium.css", "/upgrade"]
    assert "Home" not in r["main_text"] and "(c)" not in r["main_text"]
    assert "Home" in r["text"]
    assert r["main_text"].splitlines()[1] == "Basic price $ 5 per month"
    assert "var t" not in r["text"] and "pricing-old" not in r["markdown"]
    assert "# Our *plans*" in r["markdown"] and "- one" in r["markdown"]
    assert "[See](/Pricing?x=1&amp;y=2)" in r["markdown"]
    assert r["blocks"] == ["Pro pricing: $ 50 per year"]


def test_parse_page_never_fails():
    for body in [None, "", "<html><body><p>unclosed", "<<<>>>", "<div><section>x</div>"]:
        r = parse_page(body)
        assert set(r) >= {"text", "hrefs"}


@pytest.mark.parametrize("part", ["text <a ", "<div>x ", "<td>c ", "<b> ", "<a href=x>y ", "<a / ", "<p></x>", "x <!-- y ", "<li></ol>"])
def test_parsing_takes_time_in_line_with_the_page(part):
    def seconds(size):
        began = time.process_time()
        parse_page("<html><body>" + part * (size // len(part)), frozenset(["text", "markdown", "plan_blocks", "hrefs"]))
        return time.process_time() - began

    assert seconds(400_000) < 8 * seconds(100_000) + 0.5


def test_only_blocks_with_plan_words_are_put_together():
    page = "<div>a <section>Price <i>5 €</i> per <b>month</b></section></div><div>Pricing</div><div>year " + "<div>" * 9000 + "x"
    blocks = parse_page(page)["plan_blocks"]
    assert blocks == ["a Price 5 € per month", "Price 5 € per month"]


def test_price_columns(spark):
    r = parse_page(PAGE)
    df = spark.createDataFrame([(r["hrefs"], r["main_text"], r["blocks"], "$")], "hrefs array<string>, t string, b array<string>, c string")
    row = df.select(
        P.first_links(F.col("hrefs")).alias("links"),
        P.price_lines(F.col("t"), F.col("c")).alias("prices"),
        P.plan_blocks(F.col("b"), F.col("c")).alias("plans"),
    ).first()
    # 'pricing' link for both price-ish keywords? 'price' is not contained in 'pricing'.
    assert row.links == ["/Pricing?x=1&amp;y=2", "/upgrade"]
    assert row.prices == ["Basic price $ 5 per month", "Pro pricing: $ 50 per year"]
    assert row.plans is None  # "pricing:" is not the bare token "pricing"


def test_plan_block_tokens(spark):
    df = spark.createDataFrame([(["Pro pricing € 9 month", "price $9 year", "x"], "€")], "b array<string>, c string")
    assert df.select(P.plan_blocks(F.col("b"), F.col("c"))).first()[0] == ["Pro pricing € 9 month"]


def test_pages_reach_python_in_small_batches(spark):
    pages = spark.range(0, 2000, 1, 1).select("id", F.concat(F.lit("<html><body>"), F.repeat(F.lit("word "), 2000), F.lit("</body>")).alias("body"))
    assert parse_pages(pages, fields=["text"]).where("length(text) = 9999").count() == 2000
    sizes = pages.mapInPandas(lambda batches: (b[["id"]].assign(size=b["body"].str.len().sum())[:1] for b in batches), "id bigint, size bigint")
    assert sizes.agg(F.max("size"), F.sum("size")).first()[0] < 5_000_000


def test_detect_language_small_cases(spark):
    texts = ["the cat and the dog", "über die Straße", "le café est là", "mañana y más", "こんにちは", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(detect_language(F.col("t"))).collect()] == ["en", "de", "fr", "es", "ja", "en", "en"]


def test_discovery_rules(spark):
    rows = [
        (1, "a.com", "http://a.com/robots.txt", 200, "User-agent: *\r\nSITEMAP: https://a.com/s.xml\r\n  Sitemap: https://a.com/indented.xml\nsitemap:https://a.com/bad.xml", None, "2025-01-01 00:00:00"),
        (2, "a.com", "https://a.com/s.xml", 200, "<?xml version=\"1.0\"?><urlset><url><loc>https://a.com/pricing</loc></url><url><loc> https://a.com/price </loc></url><url><loc>https://a.com/Price-x</loc></url></urlset>", None, "2025-01-01 00:00:00"),
        (3, "a.com", "https://a.com/bad.xml", 200, "<urlset><url><loc>https://a.com/price2", None, "2025-01-01 00:00:00"),
        (4, "b.com", "http://b.com/robots.txt", 200, "nothing", None, "2025-01-01 00:00:00"),
        (5, "b.com", "http://b.com/price", 404, "", None, "2025-01-01 00:00:00"),
        (6, "b.com", "http://b.com/price-plan", None, None, "ConnectTimeout", "2025-01-01 00:00:00"),
        (7, "b.com", "http://b.com/price-plan", 200, "ok", None, "2025-01-02 00:00:00"),
        (8, "c.com", "http://c.com/robots.txt", 500, "x", None, "2025-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "capture_id long, domain string, url string, status int, body string, error string, fetched_at string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at")
    )
    got = {r.domain: (r.found_price_urls, r.checked_urls) for r in P.discover_price_links(df).collect()}
    assert got == {
        "a.com": (["https://a.com/price"], []),
        "b.com": ([], ["404 Not Found: http://b.com/price", "Found: http://b.com/price-plan (Status: 200)"]),
        "c.com": ([], []),
    }
