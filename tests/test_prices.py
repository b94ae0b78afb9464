"""Prices on pages against a plain-Python reading of the same texts."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from domainlens.operators import prices

SYMBOLS = ["R$", "TSh", "CHF", "$", "€", "kr", "Kč", "zł"]


def priced(text, symbols):
    """All prices of a text, found number by number."""
    out = []
    for line in text.split("\n"):
        found = []
        for m in re.finditer(r"[0-9](?:[0-9.,]*[0-9])?", line):
            before, after = line[: m.start()], line[m.end() :]
            touches = lambda a, b: a[-1:].isalpha() and b[:1].isalpha()
            left = [s for s in symbols for b in (before, before[:-1] if before.endswith(" ") else before) if b.endswith(s) and not touches(b[: len(b) - len(s)], s)]
            right = [s for s in symbols for a in (after, after[1:] if after.startswith(" ") else after) if a.startswith(s) and not touches(s, a[len(s) :])]
            fits = left or right
            if fits and sum(c.isdigit() for c in m[0]) <= 15:
                whole, mark, cents = re.fullmatch(r"(.*?)(?:([.,])(\d{1,2}))?", m[0]).groups()
                found.append((m.start(), m.end(), Decimal(re.sub("[.,]", "", whole) + "." + (cents or "").ljust(2, "0")), max(fits, key=len)))
        for i, (_, end, value, symbol) in enumerate(found):
            period = re.search("month|year", line[end : found[i + 1][0] if i + 1 < len(found) else None].lower())
            out.append((value, symbol, period and period[0], line))
    return out


TEXT = """€1.299 or 1.299,00 € a year, R$ 5 per MONTH then $7
Skr 5 kr5 5krona 5 kr
12 months for $ 99.5 each Month of the year; AR$ 3, TShirt 4, TSh4
$1234567890123456 $123456789012345 1,2,3.45CHF $.5 $5. $ 6
5 $ 6  €  7 € 8,9, zł 10.000.000 Kč
€ one 1 two $ 3 for 12 or 24 years $4"""


def test_prices_in_a_text(spark):
    rows = spark.createDataFrame([(TEXT,), ("",), (None,), ("1" * 50_000 + "." * 50_000 + "$ " * 30_000,)], "t string").select(prices.stated_prices(F.col("t"), SYMBOLS).alias("p")).collect()
    assert [tuple(p) for p in rows[0].p] == priced(TEXT, SYMBOLS)
    first = [(str(p.amount), p.currency, p.period) for p in rows[0].p]
    assert first[:4] == [("1299.00", "€", None), ("1299.00", "€", "year"), ("5.00", "R$", "month"), ("7.00", "$", None)]
    assert rows[1].p == [] and rows[2].p is None and rows[3].p == []
    assert spark.createDataFrame([("$5",)], "t string").select(prices.stated_prices(F.col("t"), [])).first()[0] == []


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_order_and_repeats_are_no_change(spark):
    # Captures made up for this test.
    bodies = ["<p>$5 a month<p>$6", "<p>$6<p>$5 / Month<p>$6", "<p>$6", "<p>$6 year", "<p>free"]
    rows = [("s", i, "d", "u", dt.datetime(2025, 1, 1 + i), body) for i, body in enumerate(bodies)] + [("t", 9, "d", "u", dt.datetime(2025, 1, 1), "<p>$1")]
    captures = spark.createDataFrame(rows, "source string, capture_id long, domain string, url string, fetched_at timestamp, body string")
    countries = spark.createDataFrame([("$",), (None,)], "currency_symbol string")
    got = prices.price_changes(captures, countries).orderBy("capture_id", "change").collect()
    assert [(r.prev_capture_id, r.capture_id, r.change, int(r.amount), r.period) for r in got] == [
        (1, 2, "removed", 5, "month"), (2, 3, "added", 6, "year"), (2, 3, "removed", 6, None), (3, 4, "removed", 6, "year")
    ]
