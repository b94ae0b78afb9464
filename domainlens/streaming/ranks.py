"""Structured Streaming ingest of landed rank-list lines.

Landed lines arrive as files in a landing folder. Each stream reads them
with the file source (``maxFilesPerTrigger`` bounds a micro-batch) and hands
every micro-batch to a ``foreachBatch`` merge. The merges are idempotent, so
a batch replayed after a failure or restart changes nothing:

* the rank history keeps, per provider, list date and domain, the line with
  the latest ``landed_at`` and then the highest ``line_no`` -- the same
  winner as the batch ingest -- and rewrites only touched partitions;
* the new-domain feed appends a domain only when the registry lacks it.

No watermark applies: the merge key is the list's own date, so a late file
lands under its own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from domainlens.functions.domains import domain_id
from domainlens.operators import ranks as R
from domainlens.sources import files, sinks

# Shape of a landed list line (both providers' files are normalised to it on landing).
LANDED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("rank", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("open_page_rank", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
# Schema of the binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
# Ordering columns kept beside the history so later merges pick the same winner.
ORDER_COLUMNS = ["landed_at", "line_no", "file_name"]


def landed_lines(rank_rows: DataFrame, majestic_rows: DataFrame | None = None) -> DataFrame:
    """Landed lines of all providers in the streamed shape (Majestic's global rank as rank)."""
    lines = R.rank_lines(rank_rows, majestic_rows)
    return lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("rank_text").alias("rank"),
        F.col("domain_raw").alias("domain"),
        "open_page_rank",
        "landed_at",
    )


def _batch_history(batch: DataFrame, default_date: str) -> tuple[DataFrame, DataFrame]:
    lines = R.classify_lines(
        batch.select(
            "file_name", "line_no", F.col("rank").alias("rank_text"), F.col("domain").alias("domain_raw"),
            "open_page_rank", "landed_at",
        ),
        default_date,
    )
    kept = lines.filter(F.col("drop_reason").isNull())
    best = kept.groupBy("provider", "data_date", "domain").agg(
        F.max(F.struct(*ORDER_COLUMNS, "rank")).alias("w")
    )
    rows = best.select(
        domain_id("domain").alias("domain_id"),
        "domain",
        "provider",
        "data_date",
        F.col("w.rank").alias("rank"),
        *[F.col(f"w.{c}").alias(f"_{c}") for c in ORDER_COLUMNS],
    )
    dropped = lines.filter(F.col("drop_reason").isNotNull()).select(
        "file_name", "line_no", "provider", "data_date", "rank_text", "domain_raw", "drop_reason", "landed_at"
    )
    return rows, dropped


def merge_history(spark: SparkSession, rows: DataFrame, history_path: str) -> None:
    """Merge rows into the partitioned history; an existing row with a later line survives."""
    keys = ["provider", "data_date", "domain"]
    existing = sinks.read_parquet_or_none(spark, history_path)
    if existing is not None:
        old = sinks.in_partitions_of(existing, rows, ["provider", "data_date"]).join(rows.select(*keys), keys, "left_semi")
        both = old.select(*rows.columns).unionByName(rows)
        order = F.struct(*[F.col(f"_{c}") for c in ORDER_COLUMNS])
        best = both.groupBy(*keys).agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in rows.columns if c not in keys])).alias("b"))
        rows = best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in rows.columns if c not in keys]).select(*rows.columns)
    sinks.upsert_partitioned(spark, rows, history_path, keys, ["provider", "data_date"])


def start_rank_ingest(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    default_date: str = R.DEFAULT_LIST_DATE,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest landed files into the rank history, each file once."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows, dropped = _batch_history(batch, default_date)
        merge_history(batch.sparkSession, rows, history_path)
        sinks.append_new_keys(batch.sparkSession, dropped, quarantine_path, ["file_name", "line_no"])

    stream = (
        spark.readStream.schema(LANDED_LINE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hash buckets of the new-domain feed.
DOMAIN_BUCKETS = 32


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The streamed history in the batch ingest's columns."""
    return spark.read.parquet(history_path).select(*R.HISTORY_COLUMNS)


def start_new_domains(
    spark: SparkSession,
    landing_dir: str,
    registry_path: str,
    checkpoint_dir: str,
    default_date: str = R.DEFAULT_LIST_DATE,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one row per cleaned domain with the earliest time at which any kept line of it landed.

    Files can arrive in any order, so a line that landed earlier than those
    seen before corrects its domain's row. The feed is stored in hash buckets
    of domains; a micro-batch reads only the buckets of its own domains and
    rewrites only those with new or corrected rows.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        lines = R.classify_lines(
            batch.select("file_name", "line_no", F.col("rank").alias("rank_text"), F.col("domain").alias("domain_raw"),
                         "open_page_rank", "landed_at"),
            default_date,
        ).filter(F.col("drop_reason").isNull())
        first = lines.groupBy("domain").agg(F.min("landed_at").alias("first_landed_at"))
        out = first.select("domain", domain_id("domain").alias("domain_id"), "first_landed_at")
        out = out.withColumn("bucket", sinks.key_bucket(["domain"], DOMAIN_BUCKETS))
        known = sinks.read_parquet_or_none(batch.sparkSession, registry_path)
        if known is not None:
            touched = [r.bucket for r in out.select("bucket").distinct().collect()]
            seen = known.where(F.col("bucket").isin(touched)).select("domain", F.col("first_landed_at").alias("_seen"))
            out = out.join(seen, "domain", "left").filter("_seen IS NULL OR first_landed_at < _seen").drop("_seen")
        sinks.upsert_partitioned(batch.sparkSession, out, registry_path, ["domain"], ["bucket"])

    stream = spark.readStream.schema(LANDED_LINE).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_rank_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    default_date: str = R.DEFAULT_LIST_DATE,
    glob: str = "*.csv",
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest headerless ``rank,domain`` CSV files as they land, each file once.

    The ``binaryFile`` stream hands whole files to each micro-batch, which
    numbers their lines and merges them exactly like landed-line files.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = files.rank_list_fields(files.lines_of_files(batch)).withColumn("open_page_rank", F.lit(None).cast("string"))
        rows, dropped = _batch_history(lines.select(*LANDED_LINE.fieldNames()), default_date)
        merge_history(batch.sparkSession, rows, history_path)
        sinks.append_new_keys(batch.sparkSession, dropped, quarantine_path, ["file_name", "line_no"])

    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
