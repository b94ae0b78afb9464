"""Quality rules with host-level verdicts, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.llm.words import WORD, words
from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

WINDOW = 5
# A document fails a rule beyond these shares of its words or lines.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
# A host is poor when its shrunken failure rate is above this,
MAX_HOST_FAILURES = 0.5
# or above the mean of all documents by this many standard deviations (19 times in 20 not by chance).
CLEARLY_ABOVE = 1.645


def _once(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use`` as a variable."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more, given one hash per window start.

    Equal hashes become neighbours when sorted with their positions. Each
    repeated window then adds the words up to the next one, at most its own.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (F.get(s, k - 1).h == x.h) | (F.get(s, k + 1).h == x.h))
        return F.sort_array(F.transform(again, lambda x: x.i))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    count = _once(_once(pairs, starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(F.lit(0).cast("bigint"))


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-word counts of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    hashed = docs.withColumn("_words", words(text_col)).withColumn("_lines", lines)
    hashed = hashed.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("_hashes") >= WINDOW, F.sequence(F.lit(0), F.size("_hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)]))
    return (
        hashed.withColumn("_windows", windows)
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"))
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .withColumn("n_repeat_words", repeated_words(F.col("_windows")))
        .drop("_words", "_lines", "_hashes", "_windows")
    )


def host_rates(hosts: DataFrame) -> DataFrame:
    """Add ``failure_rate`` and ``poor`` to ``hosts(n, failed)``: failures shrunk towards the mean by a beta prior.

    The prior is fitted to the hosts themselves by the moments of their rates,
    weighted by documents. When rates vary no more than chance explains, the
    prior is strong, every host gets nearly the mean and none stands out. A host
    is poor when most of its documents fail, or clearly more than elsewhere.
    """
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("f"), F.count("*").alias("k"), F.sum(F.col("failed") ** 2 / F.col("n")).alias("sq")).first()
    n, k = total.n or 0, total.k
    mean = (total.f or 0) / n if n else 0.0
    spread = ((total.sq or 0.0) / n - mean**2) if n else 0.0
    noise = mean * (1 - mean) * k / n if n else 0.0
    between = max(spread - noise, 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    rate = F.col("failure_rate")
    error = F.sqrt(rate * (1 - rate) / (F.col("n") + F.lit(strength + 1)))
    return hosts.withColumn("failure_rate", (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))).withColumn(
        "poor", (rate > MAX_HOST_FAILURES) | (rate - CLEARLY_ABOVE * error > mean)
    )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document by its own counts and by how its host does.

    Returns one row per input row: the id, the counts of ``with_text_counts``,
    ``base_failed`` (under 10 words, or over 20 % of words repeated),
    ``rule_failed`` (that, many symbols or many repeated lines),
    ``host_failure_rate`` and ``kept``. A document that fails the base rules
    goes; from a poor host (see ``host_rates``), one that fails any rule goes too. Documents that
    pass every rule stay whatever their host. A null host is a host of its own;
    repeated ids are judged row by row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = with_text_counts(docs.select(F.col(id_col).alias("_id"), F.col(host_col).alias("_host"), F.col(text_col).alias("_text")), "_text").drop("_text")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rule = F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")) | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    judged = counts.withColumn("base_failed", base).withColumn("rule_failed", rule).checkpoint()
    hosts = judged.groupBy(F.col("_host").alias("host")).agg(F.count("*").alias("n"), F.sum(F.col("rule_failed").cast("bigint")).alias("failed")).checkpoint()
    rates = broadcast_if_small(host_rates(hosts).select("host", F.col("failure_rate").alias("host_failure_rate"), "poor"))
    kept = ~F.col("base_failed") & ~(F.col("rule_failed") & F.col("poor"))
    return (
        judged.join(rates, F.col("_host").eqNullSafe(F.col("host")), "left")
        .withColumn("kept", kept)
        .drop("_host", "host", "poor")
        .withColumnRenamed("_id", id_col)
    )
