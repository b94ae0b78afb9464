"""Secrets in texts: fixed patterns, and weaker parts that count only beside their complement.

DataFrame functions only. Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.operators.common import ensure_checkpoint_dir, unused_names

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
LOGIN = r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20{0,8}[:=]\x20{0,8}["']?[\w.@-]{3,}|[\w.%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"""
ENDPOINT = r"""(?i)\bhttps?://[^\s"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b"""
# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "login", "endpoint", "weak")
# Shortest assigned value that is a secret by itself, and shortest that is one beside a login or an endpoint.
STRONG_VALUE, WEAK_VALUE = 12, 6
# Parts belong together when their starts are at most this many characters apart.
REACH = 200
_CHUNK = 128


def _running_totals(lengths: Column) -> Column:
    """Running totals of an array, in two levels so that very many matches in a text stay cheap."""
    empty = F.array().cast("array<bigint>")

    def totals(items: Column, before: Column) -> Column:
        start = F.struct(before.cast("bigint").alias("at"), empty.alias("ends"))
        step = lambda acc, x: F.struct((acc.at + x).alias("at"), F.concat(acc.ends, F.array(acc.at + x)).alias("ends"))
        return F.aggregate(items, start, step, lambda acc: acc.ends)

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _CHUNK)), lambda c: F.slice(lengths, c.cast("int") * _CHUNK + 1, _CHUNK))
    sums = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + x))
    before = totals(sums, F.lit(0))
    return F.flatten(F.transform(chunks, lambda c, i: totals(c, F.coalesce(F.get(before, i - 1), F.lit(0)))))


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first, as structs of start, end and the matched string.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = lambda m: F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(m)), m, lambda gap, x: (F.length(gap) + F.length(x)).cast("bigint"))
    ends = lambda m: F.get(F.transform(F.array(sizes(m)), _running_totals), F.lit(0))
    spans = F.transform(
        F.array(found),
        lambda m: F.zip_with(ends(m), m, lambda end, x: F.struct((end - F.length(x)).alias("start"), end.alias("end"), x.alias("found"))),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    return F.when(text.rlike(pattern), F.get(spans, F.lit(0))).otherwise(none)


def _as(kind: str, spans: Column) -> Column:
    code = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda x: F.struct(x.start.alias("start"), code.alias("kind"), x.end.alias("end")))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find credentials in every whole text.

    Assigned values of 12 or more characters, access keys and long hex runs
    always count. A shorter assigned value counts only when a login, an access
    key or an endpoint starts within ``REACH`` characters of it; a login or an
    endpoint counts only that close to an assigned secret. A hex run links to
    nothing, since most are digests of public things. Candidates meet their
    complements through cells of ``REACH`` characters, each summed up by its
    first and last start, so a text full of candidates is never paired up.

    Returns one row per input row: the id, ``text_hash``, ``base`` and
    ``linked`` (arrays of structs of start, kind and end, kinds numbered as in
    ``KINDS``). Null and empty texts give empty arrays; rows equal in id and
    text get equal results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = found.withColumn("assigned", matches(F.col("text"), ASSIGNMENT))
    value = lambda x: F.length(F.regexp_extract(x.found, ASSIGNMENT, 2))
    base = F.concat(
        _as("assign", F.filter("assigned", lambda x: value(x) >= STRONG_VALUE)),
        _as("access", matches(F.col("text"), ACCESS_KEY)),
        _as("hex", matches(F.col("text"), HEX_RUN)),
    )
    found = found.withColumn("base", base)
    weak = F.concat(
        _as("weak", F.filter("assigned", lambda x: (value(x) < STRONG_VALUE) & (value(x) >= WEAK_VALUE))),
        _as("login", matches(F.col("text"), LOGIN)),
        _as("endpoint", matches(F.col("text"), ENDPOINT)),
    )
    some = (F.size("base") > 0) | (F.size("assigned") > 0)
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    found = found.withColumn("weak", F.when(some, weak).otherwise(none)).select("id", "text_hash", "base", "weak").checkpoint()

    key = ["id", "text_hash"]
    hides = F.col("part.kind").isin([KINDS.index(k) for k in ("assign", "weak")])
    parts = found.where("size(weak) > 0").select(*key, F.explode(F.concat("base", "weak")).alias("part")).where(F.col("part.kind") != KINDS.index("hex"))
    cells = parts.groupBy(*key, F.floor(F.col("part.start") / REACH).alias("cell"), hides.alias("secret")).agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    cells = cells.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "cell", "secret", "first", "last")
    open_ = found.where("size(weak) > 0").select(*key, F.explode("weak").alias("part")).distinct().withColumn("needs", ~hides)
    cell = F.floor(F.col("part.start") / REACH)
    open_ = open_.withColumn("near", F.explode(F.array(cell - 1, cell, cell + 1)))
    within = F.least(F.abs(F.col("first") - F.col("part.start")), F.abs(F.col("last") - F.col("part.start"))) <= REACH
    meets = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (F.col("near") == F.col("cell")) & (F.col("needs") == F.col("secret"))
    linked = open_.join(cells, meets & within, "left_semi").groupBy(*key).agg(F.collect_set("part").alias("linked"))
    linked = linked.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "linked")
    return (
        found.join(linked, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .select(F.col("id").alias(id_col), "text_hash", "base", F.coalesce("linked", none).alias("linked"))
    )


def secret_report(found: DataFrame) -> DataFrame:
    """Counts, listed spans and a digest of the always-counted spans, from the rows of ``find_secrets``."""
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == KINDS.index(kind))).cast("bigint")
    return (
        found.withColumns({f"n_{kind}": count(kind) for kind in KINDS[:3]})
        .withColumn("base_sha256", F.sha2(_listed(F.col("base")), 256))
        .withColumn("spans", _listed(F.concat("base", "linked")))
        .drop("base", "linked", "text_hash")
    )


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[removed]") -> DataFrame:
    """Replace every found secret by ``mark``; logins, endpoints, other texts and all other columns stay as they are."""
    key, digest, found_at = unused_names(docs, "key", "digest", "found_at")
    secret = F.filter(F.concat("base", "linked"), lambda x: ~x.kind.isin(KINDS.index("login"), KINDS.index("endpoint")))
    found = find_secrets(docs, id_col, text_col).withColumn("secret", F.sort_array(secret))
    hit = found.where("size(secret) > 0").select(F.col(id_col).alias(key), F.col("text_hash").alias(digest), F.col("secret").alias(found_at)).distinct()

    def merged(acc: Column, x: Column) -> Column:
        top = F.element_at(acc, -1)
        longer = F.struct(top.start.alias("start"), F.greatest(top.end, x.end).alias("end"))
        head = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        overlaps = (F.size(acc) > 0) & (F.coalesce(F.get(acc, F.size(acc) - 1).end, F.lit(-1)) >= x.start)
        return F.when(overlaps, F.concat(head, F.array(longer))).otherwise(F.concat(acc, F.array(F.struct(x.start.alias("start"), x.end.alias("end")))))

    text = F.col(text_col)
    before = lambda all_, x, i: F.coalesce(F.get(all_, i - 1).end, F.lit(0))
    piece = lambda all_, x, i: F.concat(F.substring(text, (before(all_, x, i) + 1).cast("int"), (x.start - before(all_, x, i)).cast("int")), F.lit(mark))
    start = F.array().cast("array<struct<start:bigint,end:bigint>>")
    rebuilt = F.get(
        F.transform(
            F.array(F.aggregate(found_at, start, merged)),
            lambda all_: F.concat(F.array_join(F.transform(all_, lambda x, i: piece(all_, x, i)), ""), F.substring(text, (F.element_at(all_, -1).end + 1).cast("int"), F.length(text))),
        ),
        F.lit(0),
    )
    joined = docs.join(hit, F.col(id_col).eqNullSafe(F.col(key)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(digest)), "left")
    return joined.withColumn(text_col, F.when(F.col(found_at).isNotNull(), rebuilt).otherwise(text)).select(*docs.columns)
