"""From stored documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Between stages the documents are written as Parquet and read
again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.llm import credentials, language_codes, mixing, near_text, packing, training_order
from domainlens.llm.queries import SEQUENCE_TOKENS, rising_weights, tokenizer_path
from domainlens.llm.words import words
from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir, unused_names
from domainlens.sources.tables import load

# Most ids sent to every executor to pick documents by (about 16 MB); more are joined by shuffle.
PICKED_MAX = 1_000_000


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, written out so that it stays the same, and the name of its column."""
    ensure_checkpoint_dir(docs.sparkSession)
    (row,) = unused_names(docs, "row")
    return docs.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts, texts without a letter and texts unlike every labelled language.

    When no document is labelled, all texts with a letter stay.
    """
    model = language_codes.fit_language_model(docs)
    return language_codes.detect_languages(docs, model).where(~F.col("rejected")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, that with the smallest id; rows without an id come last.

    Rows are told apart by a number of their own, since ids may repeat or be null.
    """
    rows, row = numbered(docs)
    groups = near_text.near_duplicates(rows, id_col=row).select(row, "component_id")
    members = groups.join(rows.select(row, "doc_id"), row).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    firsts = members.groupBy("component_id").agg(F.count("*").alias("n"), F.min(order).getField(row).alias("first")).where("n > 1")
    copies = members.join(broadcast_if_small(firsts, PICKED_MAX), "component_id").where(F.col(row) != F.col("first")).select(row)
    return rows.join(broadcast_if_small(copies, PICKED_MAX), row, "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts and bring ``n_chars`` up to date."""
    clean = credentials.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources by weight: a document comes once for each pass the mix makes over it, or not at all."""
    rows, row = numbered(docs)
    size, (times, turn) = F.size(words("text")), unused_names(rows, "times", "turn")
    chosen, _, _ = mixing.mix_sources(rows.select(row, "text", F.array("source").alias("sources")), size, rising_weights, id_col=row)
    taken = chosen.where("taken > 0").select(row, (F.col("taken") / F.col("size")).cast("int").alias(times))
    repeated = rows.join(broadcast_if_small(taken, PICKED_MAX), row)
    return repeated.withColumn(turn, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the stored documents and return the packed pieces."""
    docs, folder = load(spark, tables_dir, "documents"), training_order.shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
