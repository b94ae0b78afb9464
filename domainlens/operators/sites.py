"""What the captured pages say about each site: its language and its archived pages."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.functions.domains import domain_id, trim_ws
from domainlens.functions.html import parse_pages
from domainlens.functions.language import LanguageModel, best_language, language_model, language_scores
from domainlens.operators import pricing as P
from domainlens.operators.common import ensure_checkpoint_dir


def _scores_by_domain(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``domain`` and the summed ``scores`` of its texts; only numbers are shuffled, and texts of any number add up."""
    scored = texts.where("text <> ''").select("domain", language_scores("text", model).alias("s"))
    sums = scored.groupBy("domain").agg(*[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(len(model.languages))])
    return sums.select("domain", F.array(*[f"s{i}" for i in range(len(model.languages))]).alias("scores")).checkpoint()


def site_language(home_pages: DataFrame, responses: DataFrame, profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """The language most of each site's text is written in: ``domain``, ``lang_code``, ``lang_name``.

    A site is read by its home pages, else by its other pages, else by how it
    describes itself. Each source is only read for sites that those before
    it say nothing about. Candidates are the languages of the country table.
    """
    ensure_checkpoint_dir(home_pages.sparkSession)
    codes = countries.select("lang_code").where("lang_code is not null").distinct().collect()
    model = language_model(tuple(r[0] for r in codes))
    described = profiles.select(trim_ws("domain").alias("domain"), trim_ws("own_words").alias("text")).where("domain <> ''")
    found: list[DataFrame] = []
    for source in (P.html_pages(home_pages), P.html_pages(responses), described):
        for known in found:
            source = source.join(known.select("domain"), "domain", "left_anti")
        texts = source if "text" in source.columns else parse_pages(source.select("domain", "body"), body="body", fields=["text"])
        found.append(_scores_by_domain(texts, model))
    scores = functools.reduce(DataFrame.unionByName, found)
    named = P.page_locale(scores.select("domain", best_language("scores", model).alias("lang_code")), countries, "lang_code")
    return named.select("domain", "lang_code", "lang_name")


PAGE_FIELDS = {"page_title": "page_title", "page_description": "page_description", "h1_title": "h1_title", "main_text": "page_text", "markdown": "page_md"}


def pages_to_archive(home_pages: DataFrame, responses: DataFrame, archived: DataFrame | None = None) -> DataFrame:
    """Rows to add to the page table: each domain's first home page and first pricing page that it lacks.

    HTML and Markdown stand side by side. What ``archived`` holds is left out
    before any body is read, so a run costs what is new.
    """
    parts = []
    for kind, captures, pages in (("home", home_pages.where("status = 200"), home_pages), ("pricing", P.pricing_pages(responses), responses)):
        first = P.earliest_by_domain(captures)
        if archived is not None:
            first = first.join(archived.where(F.col("kind") == kind).select("domain"), "domain", "left_anti")
        parts.append(P.with_bodies(pages, first).select("domain", F.lit(kind).alias("kind"), "capture_id", "url", "fetched_at", F.col("body").alias("html")))
    fresh = parts[0].unionByName(parts[1]).withColumn("body", F.col("html"))
    read = parse_pages(fresh, body="body", fields=list(PAGE_FIELDS))
    texts = [F.when(F.col("html").isNotNull(), F.col(field)).alias(name) for field, name in PAGE_FIELDS.items()]
    return read.select(domain_id("domain").alias("domain_id"), "domain", "kind", "capture_id", "url", "fetched_at", *texts, "html")
