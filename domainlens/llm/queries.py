"""Ready-made runs of the corpus operators over the stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.llm import collocations, credentials, language_codes, mixing, near_text, near_vectors, packing, quality, render, training_order, url_filter
from domainlens.llm.words import words
from domainlens.operators.common import broadcast_if_small
from domainlens.sources.tables import load

SEQUENCE_TOKENS = 2048
URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their 4-word shingles."""
    return near_text.near_duplicates(load(spark, tables_dir, "documents"), 80, 4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, rule outcomes and verdict of every document."""
    return quality.quality_verdicts(load(spark, tables_dir, "documents"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth one, by its id's checksum, is held out of learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_codes.fit_language_model(docs.where(~held_out))
    return language_codes.detect_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text", "rejected")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, spans and a digest."""
    return credentials.secret_report(credentials.find_secrets(load(spark, tables_dir, "documents")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    pieces = packing.token_pieces(load(spark, tables_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def rendered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laid-out visible text of every page."""
    return render.render_pages(load(spark, tables_dir, "pages"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.filter_urls(load(spark, tables_dir, "pages"), URL_RULES)


def documents_in_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, into the shared folder, and return the manifest."""
    output = training_order.shared_folder(spark, "training-order")
    return training_order.write_training_order(load(spark, tables_dir, "documents"), tokenizer_path(), output).withColumn("folder", F.lit(output))


def rising_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2 and 3 in turn."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources by weight."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    mixed, sizes, targets = mixing.mix_sources(docs, F.size(words("text")), rising_weights)
    totals = spark.createDataFrame([(s, int(sizes[s]), float(targets[s])) for s in sizes], "source string, source_size bigint, target double")
    own = F.get(F.from_json("key", "array<string>"), F.lit(0))
    return mixed.join(broadcast_if_small(totals), own.eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(load(spark, tables_dir, "embeddings"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(load(spark, tables_dir, "documents"))
