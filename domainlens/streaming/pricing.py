"""Structured Streaming extraction of pricing records from newly captured pages.

Captures stream in from a landing folder. Each micro-batch keeps only
captures of pricing endpoints, merges them into a state table of the latest
capture per URL, re-chooses the endpoint of the domains it touched and
replaces their pricing rows. Both tables are partitioned by a hash bucket of
the domain: a micro-batch reads and rewrites only the buckets of the domains it
touched. Ids hash the capture's own ``fetched_at``, so a
replayed batch or a restart from the checkpoint reproduces the same ids and
rows instead of adding new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from domainlens.operators import pricing as P
from domainlens.sources import sinks

CAPTURE = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def endpoint_captures(captures: DataFrame) -> DataFrame:
    """Captures of a domain's https /pricing or /price-plan URL."""
    pricing = F.concat(F.lit("https://"), F.col("domain"), F.lit("/pricing"))
    plan = F.concat(F.lit("https://"), F.col("domain"), F.lit("/price-plan"))
    return captures.filter((F.col("url") == pricing) | (F.col("url") == plan))


# Hash buckets of the capture state and of the pricing table; a micro-batch rewrites only the buckets it touches.
STATE_BUCKETS = 256


def state_bucket(domain: str = "domain") -> F.Column:
    """Bucket of a domain in either table."""
    return sinks.key_bucket([domain], STATE_BUCKETS)


def merge_pricing_batch(spark: SparkSession, batch: DataFrame, countries: DataFrame, state_path: str, table_path: str) -> None:
    new = endpoint_captures(batch).select(*CAPTURE.fieldNames())
    state = sinks.read_parquet_or_none(spark, state_path)
    touched = new.select("domain").distinct().withColumn("bucket", state_bucket())
    if state is not None:
        old = state.join(touched, ["bucket", "domain"], "left_semi").select(*CAPTURE.fieldNames())
        relevant = old.unionByName(new)
    else:
        relevant = new
    latest = P.latest_by_url(relevant).select(*CAPTURE.fieldNames()).withColumn("bucket", state_bucket())
    sinks.upsert_partitioned(spark, latest, state_path, ["url"], ["bucket"])
    stored = spark.read.parquet(state_path).join(touched, ["bucket", "domain"], "left_semi").select(*CAPTURE.fieldNames())
    records = P.pricing_records(P.pick_pricing_endpoint(stored), countries)
    sinks.replace_in_buckets(spark, records, table_path, ["domain"], touched, STATE_BUCKETS)


def start_pricing_records(
    spark: SparkSession,
    landing_dir: str,
    countries: DataFrame,
    state_path: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the pricing table equal to the batch extraction over every capture seen so far."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_pricing_batch(batch.sparkSession, batch, countries, state_path, table_path)

    stream = spark.readStream.schema(CAPTURE).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
