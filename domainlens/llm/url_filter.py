"""URL filter: explicit host and path rules, then boosted trees over lexical features.

DataFrame functions and Spark's own tree learner only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

# Most labelled URLs that the trees are fitted on.
MAX_FIT_URLS = 20_000
FEATURES = ("url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "suffix_rate", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """Allow or block what lies under ``prefix``: a host with its subdomains, then the start of a path."""

    verdict: str
    prefix: str

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return self.prefix[len(self.host) :]


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", F.translate(host, ascii_uppercase, ascii_lowercase)).withColumn("path", path)


def matching_rule(rules: Iterable[Rule], value: str) -> Column:
    """``prefix`` or ``verdict`` of the longest rule that fits the row's host and path, else null. For a short list of rules."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        under = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        chosen = F.when(under & F.col("path").startswith(rule.path), getattr(rule, value)).otherwise(chosen)
    return chosen


def with_lexical_features(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add length, depth, digit share, character entropy, parameter count and host suffix of each URL."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return pages.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.regexp_count("path", F.lit("[^/]+")).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
            "entropy": entropy,
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


class UrlClassifier:
    """Boosted trees over lexical features, trained from labelled URLs; calls a URL bad at a probability over one half."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame, rate: float):
        self.trees, self.suffixes, self.rate = trees, suffixes, rate

    @classmethod
    def fit(cls, labelled: DataFrame, url_col: str = "url", label_col: str = "bad", max_urls: int = MAX_FIT_URLS, seed: int = 7) -> UrlClassifier:
        """Fit on at most ``max_urls`` distinct labelled URLs, drawn by a hash of the URL.

        Suffix statistics (share of bad URLs, pulled towards the mean, and share
        of all) cover every labelled URL. Without both kinds of label there are
        no trees, and every URL is judged by the only kind seen.
        """
        featured = with_lexical_features(with_host_and_path(labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")).where("label is not null")))
        total = featured.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
        rate, count = total.rate or 0.0, max(total.n, 1)
        suffixes = featured.groupBy("suffix").agg(((F.sum("label") + 10 * rate) / (F.count("*") + 10)).alias("suffix_rate"), (F.count("*") / count).alias("suffix_share")).checkpoint()
        model = cls(None, suffixes, rate)
        if 0 < rate < 1:
            drawn = featured.dropDuplicates(["url", "label"]).orderBy(F.xxhash64("url"), "url", "label").limit(max_urls)
            learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=4, stepSize=0.3, seed=seed)
            # The learner reads its rows many times; the labelled URLs are read once for them.
            model.trees = learner.fit(model._assembled(drawn).select("features", "label").checkpoint())
        return model

    def _assembled(self, featured: DataFrame) -> DataFrame:
        joined = featured.join(broadcast_if_small(self.suffixes), "suffix", "left").fillna({"suffix_rate": self.rate, "suffix_share": 0.0})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(joined)

    def judge(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add boolean ``bad`` to rows that have ``host`` and ``path``."""
        if self.trees is None:
            return pages.withColumn("bad", F.lit(self.rate > 0.5))
        scored = self.trees.transform(self._assembled(with_lexical_features(pages, url_col)))
        return scored.withColumn("bad", F.col("prediction") == 1.0).select(*pages.columns, "bad")


def filter_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by trees trained on the URLs that rules decide.

    Returns one row per input row with its id, host, path, ``rule`` (prefix or
    null) and ``verdict``. Null, empty and malformed URLs fit no rule and are
    left to the trees.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rules = list(rules)
    parsed = with_host_and_path(pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url")), "_url")
    ruled = parsed.withColumn("rule", matching_rule(rules, "prefix")).withColumn("ruled", matching_rule(rules, "verdict"))
    labelled = ruled.where("ruled is not null").select(F.col("_url").alias("url"), (F.col("ruled") == "block").alias("bad"))
    judged = UrlClassifier.fit(labelled).judge(ruled, "_url")
    verdict = F.coalesce("ruled", F.when(F.col("bad"), "block").otherwise("allow"))
    return judged.select(F.col("_id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))
