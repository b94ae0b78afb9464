"""Untidy landed data and interrupted writes; all inputs are made up for these tests."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from domainlens.functions.html import parse_page
from domainlens.operators import categories, pricing, registry
from domainlens.sources import files, sinks
from domainlens.streaming import ranks as streaming

URLS = "<url><loc> http://d/price </loc></url><url><loc>http://d/about</loc></url>"


@pytest.mark.parametrize(
    "before, found",
    [
        ('<?xml version="1.0"?>\n<?xml-stylesheet type="text/xsl" href="s.xsl"?>\n', True),
        ("<!-- made\nby -- hand -->\n<!-- twice -->", True),
        ('<?xml version="1.0"?><!DOCTYPE urlset [<!ELEMENT loc ANY>]>', True),
        ("﻿<?xml version='1.0'?>", True),
        ("<!-- <urlset> -->text", False),
    ],
)
def test_sitemaps_with_any_prolog(spark, before, found):
    body = f'{before}<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">{URLS}</urlset>'
    rows = [("u", 200, body), ("cut", 200, body[:-20]), ("index", 200, before + "<sitemapindex><url><loc>http://d/price</loc></url></sitemapindex>")]
    got = pricing.sitemap_price_urls(spark.createDataFrame(rows, "url string, status int, body string")).collect()
    assert [(r.url, r["loc"]) for r in got] == ([("u", "http://d/price")] if found else [])


def test_pages_without_optional_tags():
    page = parse_page("<html><head><title>T</title><meta name=description><meta name=description content=late><p>Hello <b>you</b><i class=icon></i></html>")
    assert (page["page_title"], page["text"], page["page_description"]) == ("T", "Hello you", None)
    assert page["markdown"] == "Hello **you**"
    page = parse_page('<body><noscript><h1>First</h1><b></b></noscript><h1>Second</h1><a data-href="/x" title="href=/t" href="/pricing?a&amp;b">P</a>')
    assert page["h1_title"] == "First" and page["hrefs"] == ["/pricing?a&amp;b"] and "First" not in page["text"]
    page = parse_page("<body><ol><li>one<li>two</ol><ul><li>three</ul><a href=/p><h2>Block</h2></a>")
    assert page["markdown"].split("\n\n") == ["1. one", "2. two", "- three", "## Block"]


def test_latest_payload_counts_whatever_json_it_is(spark):
    old = '{"loaderData":{"routes/domains/feedback/$domain":{"domainCategories":{"content_categories":[{"id":1,"name":"n"}]}}}}'
    rows = [(1, "a", 1, old), (2, "a", 2, "[]"), (3, "b", 1, old), (4, "b", 2, "<html>")]
    payloads = spark.createDataFrame(rows, "request_id long, domain string, t int, payload string").withColumn("requested_at", F.timestamp_seconds("t"))
    assert [r.domain for r in categories.domain_categories(payloads).collect()] == ["b"]


def test_list_literals_with_half_surrogates(spark):
    rows = spark.createDataFrame([(r"['\ud83d', 'ok']",)], "raw string")
    assert rows.select(registry.parse_source_list(F.col("raw"))).first()[0] == ["?", "ok"]


def test_new_profile_takes_the_incoming_update_date(spark):
    schema = "domain string, domain_id string, index_date string, about_the_source array<string>, in_their_own_words string, update_date string"
    old = spark.createDataFrame([("a", "1", "x", None, None, "old")], schema)
    new = spark.createDataFrame([("a", "1", "y", None, None, "new"), ("b", "2", "z", None, None, "new")], schema)
    assert {r.domain: r.update_date for r in registry.upsert_source_profiles(old, new).collect()} == {"a": "old", "b": "new"}


def test_corpus_tells_files_of_one_name_apart(spark, scratch):
    wide = ",".join(f"c{i}" for i in range(80))
    for folder, text in (("a", "domain,x\na.com,1\n"), ("b", f"{wide},my domain\n{'0,' * 80}b.com\n")):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/list.csv", "w") as f:
            f.write(text)
    assert sorted(r.domain for r in files.read_domain_corpus(spark, scratch).collect()) == ["a.com", "b.com"]


def test_zipped_days_keep_the_archive_name(spark, scratch):
    for day in ("01", "02"):
        with zipfile.ZipFile(f"{scratch}/tranco-2025-01-{day}.zip", "w") as z:
            z.writestr("top-1m.csv", f"1,d{day}.com\n")
    with open(f"{scratch}/tranco-2025-01-03.zip", "wb") as f:
        f.write(b"not a zip file")
    rows = sorted(files.read_zipped_lists(spark, scratch).collect(), key=lambda r: r.file_name)
    assert [(r.file_name, r.line_no, r.domain) for r in rows] == [("tranco-2025-01-01.zip", 1, "d01.com"), ("tranco-2025-01-02.zip", 1, "d02.com"), ("tranco-2025-01-03.zip", None, None)]
    assert rows[2].error and not rows[0].error


def test_upserts_go_on_after_an_empty_or_stopped_write(spark, scratch):
    rows = spark.createDataFrame([("a", 1, 0)], "k string, v int, p int")
    table, flat = f"{scratch}/parts", f"{scratch}/flat"
    os.makedirs(f"{table}/_temporary/0")
    sinks.upsert_partitioned(spark, rows.limit(0), table, ["k"], ["p"])
    sinks.upsert_partitioned(spark, rows, table, ["k"], ["p"])
    sinks.upsert_partitioned(spark, rows.limit(0), table, ["k"], ["p"])
    assert spark.read.parquet(table).count() == 1
    # The whole copy is written, but the table lost its files before it could be written again.
    rows.write.parquet(f"{flat}_next")
    os.makedirs(flat)
    sinks.upsert_partitioned_flat(spark, rows.withColumn("k", F.lit("b")), flat, ["k"])
    assert {r.k for r in spark.read.parquet(flat).collect()} == {"a", "b"}


def test_first_sighting_is_the_earliest_in_any_order(spark, scratch):
    schema = streaming.LANDED_LINE
    for number, day in enumerate((5, 2, 9)):
        line = {"file_name": f"tranco-top-1m-2025-01-0{day}.csv", "line_no": 1, "rank": "1", "domain": "a.com"}
        batch = spark.createDataFrame([tuple(line.get(f.name) for f in schema)], schema).withColumn("landed_at", F.lit(f"2025-01-0{day}").cast("timestamp"))
        batch.write.mode("append").parquet(f"{scratch}/landing")
        streaming.start_new_domains(spark, f"{scratch}/landing", f"{scratch}/feed", f"{scratch}/checkpoint").awaitTermination()
    (row,) = spark.read.parquet(f"{scratch}/feed").collect()
    assert str(row.first_landed_at) == "2025-01-02 00:00:00"


def test_ranks_written_as_text_or_fractions(spark):
    payload = '{"ranks":[{"date":"2025-01-01","rank":"7"},{"date":"2025-01-02","rank":5.0},{"date":"2025-01-03","rank":"none"},{"date":"2025-01-04","rank":3}]}'
    rows = spark.createDataFrame([(1, "a", 200, 1, payload)], "request_id long, domain string, status int, requested_at int, payload string")
    assert [(r.date.day, r.rank) for r in registry.api_rank_history(rows).orderBy("date").collect()] == [(1, 7), (2, 5), (4, 3)]


def test_reports_are_one_ordered_file_per_category(spark, scratch):
    rows = spark.createDataFrame([(f"c{i % 3}", 100 - i) for i in range(90)], "category string, category_rank int").repartition(7)
    sinks.write_csv_table(rows, f"{scratch}/csv", by=["category"], order=["category_rank"])
    for i in range(3):
        (name,) = [f for f in os.listdir(f"{scratch}/csv/category=c{i}") if f.endswith(".csv")]
        ranks = [int(line) for line in open(f"{scratch}/csv/category=c{i}/{name}").read().split()[1:]]
        assert len(ranks) == 30 and ranks == sorted(ranks)
