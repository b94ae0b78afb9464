"""Prices stated in the text of pages, and what changed between two captures of a page.

Everything after the HTML pass is column expressions: a page's lines are cut
into numbers and the text between them, so each number sees only the few
characters beside it, whatever the length of the line.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlens.functions.domains import tld_of
from domainlens.functions.html import parse_pages
from domainlens.operators import pricing as P

# A number and the text before it: digits with separators between them.
_NUMBER = r"([^0-9]*+)([0-9](?:[0-9.,]*[0-9])?)"
MAX_DIGITS = 15


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also inside array functions."""
    return F.transform(F.array(value), use)[0]


def currency_symbols(countries: DataFrame) -> list[str]:
    """All currency symbols of the country table, longest first; one row per country makes this a short list."""
    rows = countries.select("currency_symbol").where(F.col("currency_symbol") != "").distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: (-len(s), s))


def _symbol_pattern(symbols: list[str]) -> str:
    """Any of the symbols, longest first; a letter at a symbol's edge must not touch another letter."""
    edges = [("(?<!\\p{L})" * s[0].isalpha(), re.escape(s), "(?!\\p{L})" * s[-1].isalpha()) for s in symbols]
    return "|".join(map("".join, edges)) or "(?!)"


def amount(number: Column) -> Column:
    """A written number as a decimal: its last separator marks decimals if one or two digits follow, others group digits."""
    decimals = F.regexp_extract(number, r"[.,]([0-9]{1,2})$", 1)
    whole = F.regexp_replace(F.regexp_replace(number, r"[.,][0-9]{1,2}$", ""), "[.,]", "")
    return F.concat(whole, F.lit("."), decimals, F.lit("0")).cast("decimal(18,2)")


def stated_prices(text: Column, symbols: list[str]) -> Column:
    """Prices of a text in order, as an array of ``amount``, ``currency``, ``period`` and ``line``.

    A price is a number with a currency symbol right before it, else right
    after it, with at most a space between, and ``MAX_DIGITS`` digits at most.
    Its period is the first ``month`` or ``year``, in any case, before the next
    price of its line, else NULL.
    """
    symbol, beside = _symbol_pattern(symbols), max(map(len, symbols), default=0) + 2

    def matched(part: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(part, pattern, 1), F.lit(""))

    def prices(line: Column) -> Column:
        # One more number at the end closes the text after the last one.
        ended = F.concat(line, F.lit(" 0"))
        cut = F.struct(F.regexp_extract_all(ended, F.lit(_NUMBER), F.lit(1)).alias("gaps"), F.regexp_extract_all(ended, F.lit(_NUMBER), F.lit(2)).alias("numbers"))

        def found(parts: Column) -> Column:
            def number(value: Column, i: Column) -> Column:
                before = matched(F.right(parts["gaps"][i], F.lit(beside)), f"({symbol}) ?$")
                after = matched(F.left(F.get(parts["gaps"], i + 1), F.lit(beside)), f"^ ?({symbol})")
                return F.struct(i.alias("at"), value.alias("number"), F.coalesce(before, after).alias("currency"))

            def is_price(n: Column) -> Column:
                digits = F.length(F.regexp_replace(n["number"], "[.,]", ""))
                return n["currency"].isNotNull() & (digits <= MAX_DIGITS) & (n["at"] < F.size(parts["numbers"]) - 1)

            def described(all_: Column) -> Column:
                def price(n: Column, i: Column) -> Column:
                    last = F.coalesce(F.get(all_, i + 1)["at"], F.size(parts["gaps"]) - 1)
                    following = F.array_join(F.slice(parts["gaps"], n["at"] + 2, last - n["at"]), " ")
                    period = F.nullif(F.regexp_extract(F.lower(following), "month|year", 0), F.lit(""))
                    return F.struct(amount(n["number"]).alias("amount"), n["currency"].alias("currency"), period.alias("period"), line.alias("line"))

                return F.transform(all_, price)

            return _let(F.filter(F.transform(parts["numbers"], number), is_price), described)

        return _let(cut, found)

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[0-9]") & line.rlike(symbol))
    return F.flatten(F.transform(lines, prices))


def latest_home_pages(home_pages: DataFrame) -> DataFrame:
    """Each domain's latest home page with status 200: ``domain``, ``capture_id``, ``url``, ``fetched_at``, ``html``."""
    heads = home_pages.where("status = 200").groupBy("domain").agg(F.max(F.struct("fetched_at", "capture_id", "url")).alias("l"))
    return P.with_bodies(home_pages, heads.select("domain", "l.*")).withColumnRenamed("body", "html")


def price_catalog(responses: DataFrame, home_pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Every price on each domain's pricing page and home page, numbered by ``position`` within its page."""
    columns = ["domain", "url", "fetched_at", "html"]
    pricing = P.pick_pricing_endpoint(responses).where("status = 200").select(*columns)
    pages = parse_pages(pricing.unionByName(latest_home_pages(home_pages).select(*columns)), body="html", fields=["main_text"])
    found = stated_prices(F.col("main_text"), currency_symbols(countries))
    priced = pages.select("domain", tld_of("domain").alias("tld"), "url", "fetched_at", F.posexplode(found).alias("at", "price"))
    return priced.select("domain", "tld", "url", "fetched_at", (F.col("at") + 1).alias("position"), "price.*")


def price_changes(captures: DataFrame, countries: DataFrame) -> DataFrame:
    """Prices that appeared on (``added``) or vanished from (``removed``) a page since its capture before.

    ``captures`` has ``source``, ``capture_id`` (unique within its source),
    ``domain``, ``url``, ``fetched_at`` and ``body``. Only pages captured more
    than once are parsed; what is then compared are short lists of prices.
    """
    order = Window.partitionBy("source", "url").orderBy("fetched_at", "capture_id")
    heads = captures.select("source", "capture_id", "url").groupBy("source", "url").agg(F.count("*").alias("n")).where("n > 1")
    again = captures.join(heads.select("source", "url"), ["source", "url"], "left_semi")
    pages = parse_pages(again, body="body", fields=["main_text"])
    price = F.transform(stated_prices(F.col("main_text"), currency_symbols(countries)), lambda p: F.struct(p["currency"].alias("currency"), p["amount"].alias("amount"), p["period"].alias("period")))
    lists = pages.select("source", "domain", "url", "capture_id", "fetched_at", F.array_distinct(price).alias("prices"))
    pairs = lists.withColumns({"prev_capture_id": F.lag("capture_id").over(order), "earlier": F.lag("prices").over(order)}).where("prev_capture_id is not null")

    def marked(change: str, prices: Column) -> Column:
        return F.transform(prices, lambda p: F.struct(F.lit(change).alias("change"), p["currency"].alias("currency"), p["amount"].alias("amount"), p["period"].alias("period")))

    changes = F.concat(marked("added", F.array_except("prices", "earlier")), marked("removed", F.array_except("earlier", "prices")))
    return pairs.select("source", "domain", "url", "prev_capture_id", "capture_id", "fetched_at", F.inline(changes))
