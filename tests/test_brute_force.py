"""Queries without exact SQL, checked against straightforward Python versions of their rules."""

import ast
import math
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from domainlens.plans import ranks, registry


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_approx_distinct_within_five_percent(spark, tables):
    hist = ranks.rank_list_ingest(spark, tables)
    exact = {
        (r.provider, r.month): r.n
        for r in hist.groupBy("provider", F.date_format("data_date", "yyyy-MM").alias("month")).agg(F.count_distinct("domain").alias("n")).collect()
    }
    approx = {(r.provider, r.month): r.n_domains_approx for r in ranks.approx_distinct_domains(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_rank_change_quantiles_positions(spark, tables):
    report = ranks.weekly_rank_report(spark, tables).collect()
    groups = {}
    for r in report:
        for p in ("tranco", "domcop", "majestic", "umbrella"):
            c = r[f"{p}_rank_change"]
            if c is not None:
                groups.setdefault((p, r.period), []).append(abs(c))
    got = {(r.provider, r.period): r for r in ranks.approx_rank_change_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n_changes == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(values) if x == v)


def _latest_by_url(caps):
    best = {}
    for c in caps:
        k = c["url"]
        if k not in best or (c["fetched_at"], c["capture_id"]) > (best[k]["fetched_at"], best[k]["capture_id"]):
            best[k] = c
    return best


def _locs(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return []
    if root.tag.split("}")[-1] != "urlset":
        return []
    out = []
    for url in root:
        if url.tag.split("}")[-1] != "url":
            continue
        for loc in url:
            if loc.tag.split("}")[-1] == "loc" and loc.text is not None:
                out.append(loc.text.strip())
    return out


@pytest.fixture(params=["broadcast", "shuffle"])
def sitemap_join(request, spark, monkeypatch):
    """Run discovery with the sitemap bodies picked by broadcast, or with every broadcast switched off."""
    if request.param == "broadcast":
        yield request.param
        return
    from domainlens.operators import pricing as pricing_ops

    monkeypatch.setattr(pricing_ops, "CAPTURE_ID_BROADCAST_ROWS", 0)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield request.param
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_source_profiles_brute_force(spark, tables):
    lines = sorted(_table(tables, "source_profiles"), key=lambda r: r["line_no"])
    state = {}
    for r in lines:
        d = (r["domain"] or "").strip(" \t\r\n")
        if not d:
            continue
        s = state.setdefault(d, {"index_date": None, "about_raw": None, "own_words": None})
        for k in s:
            if r[k] is not None:
                s[k] = r[k]

    def parse(raw):
        if raw is None:
            return None
        if raw == "":
            return []
        try:
            v = ast.literal_eval(raw.strip())
            if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
                return v
        except (ValueError, SyntaxError):
            pass
        return [raw]

    want = {d: (s["index_date"], parse(s["about_raw"]), s["own_words"]) for d, s in state.items()}
    got = {r.domain: (r.index_date, r.about_the_source, r.in_their_own_words) for r in registry.source_profile_import(spark, tables).collect()}
    assert got == want


def _first_text(body, tag):
    m = re.search(rf"<{tag}\b[^>]*>(.*?)</{tag}\s*>", body, flags=re.S | re.I)
    if not m:
        return None
    import html as htmlmod

    text = re.sub(r"<[^>]+>", "", m.group(1))
    text = re.sub(r"\s+", " ", htmlmod.unescape(text)).strip()
    return text or None
