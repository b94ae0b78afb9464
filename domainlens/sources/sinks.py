"""Writing results: CSV exports, partitioned Parquet tables, numbered shards and keyed upserts.

Upserts never overwrite a path while reading it: the merged rows of the
touched partitions are staged under the table's own folder, then published
with dynamic partition overwrite, and the staging folder (made by this run)
is removed. This assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators.pricing import encode_list_columns


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_csv_table(df: DataFrame, path: str, by: list[str] | None = None, mode: str = "overwrite", order: list[str] | None = None) -> None:
    """CSV with a header, arrays as JSON text; ``by`` writes one folder with one file per value, its rows in ``order``."""
    rows = encode_list_columns(df)
    writer = (rows.repartition(*by).sortWithinPartitions(*by, *(order or [])) if by else rows).write.mode(mode).option("header", True)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def write_shards(df: DataFrame, path: str, shard: str = "shard", order: list[str] | None = None) -> None:
    """One numbered output per shard, rows in ``order`` within it."""
    order = order or ["position"]
    out = df.repartition(shard).sortWithinPartitions(shard, *order)
    out.write.mode("overwrite").option("header", True).partitionBy(shard).csv(path)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where there is none yet: no folder, or one without any data file.

    A first write that was stopped leaves such a folder, as does a first batch
    without rows for a partitioned table.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def in_partitions_of(existing: DataFrame, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Stored rows of the partitions that ``rows`` has rows for.

    There are no more partitions than folders, so their names are broadcast and
    the stored rows stay where they are read; dealt out by partition, all rows of
    a large one would meet in one task.
    """
    return existing.join(F.broadcast(rows.select(*partition_by).distinct()), partition_by, "left_semi")


def upsert_partitioned(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str],
) -> None:
    """Replace rows of ``path`` sharing ``keys`` with ``incoming``; rewrite only touched partitions."""
    incoming = incoming.dropDuplicates(keys)
    existing = read_parquet_or_none(spark, path)
    if existing is None:
        incoming.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    old = in_partitions_of(existing, incoming, partition_by)
    kept = old.join(incoming.select(*keys), keys, "left_anti")
    merged = kept.select(*existing.columns).unionByName(incoming.select(*existing.columns))
    staging = f"{path.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    try:
        merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        staged = read_parquet_or_none(spark, staging)
        if staged is None:
            return
        staged = staged.select(*existing.columns)
        with_mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            staged.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_mode)
    finally:
        remove_own_folder(spark, staging)


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Hash bucket of a row by its ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def replace_in_buckets(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str], replaced: DataFrame, buckets: int = 256) -> None:
    """Remove the stored rows whose ``keys`` are in ``replaced`` or ``incoming``, and add ``incoming``.

    The table is partitioned by a hash ``bucket`` of the keys, and only buckets
    with such keys are read and rewritten. A bucket that loses its last row is
    overwritten with an empty file. Repeating a call gives the same table.
    """
    bucket = key_bucket(keys, buckets)
    incoming = incoming.dropDuplicates(keys).withColumn("bucket", bucket)
    existing = read_parquet_or_none(spark, path)
    if existing is None:
        incoming.write.mode("overwrite").partitionBy("bucket").parquet(path)
        return
    gone = replaced.select(*keys).union(incoming.select(*keys)).distinct().withColumn("bucket", bucket)
    touched = [r.bucket for r in gone.select("bucket").distinct().collect()]
    old = existing.where(F.col("bucket").isin(touched))
    stored = {r.bucket for r in old.select("bucket").distinct().collect()}
    kept = old.join(gone, [*keys, "bucket"], "left_anti")
    staging = f"{path.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    try:
        kept.select(*existing.columns).unionByName(incoming).write.partitionBy("bucket").parquet(staging)
        staged = read_parquet_or_none(spark, staging)
        filled = set()
        if staged is not None:
            filled = {r.bucket for r in staged.select("bucket").distinct().collect()}
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
        for emptied in stored - filled:
            incoming.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/bucket={emptied}")
    finally:
        remove_own_folder(spark, staging)


def append_new_keys(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose key is not stored yet (an append-only table keyed by ``keys``)."""
    fresh = incoming.dropDuplicates(keys)
    existing = read_parquet_or_none(spark, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys), keys, "left_anti").select(*existing.columns)
    fresh.write.mode("append").parquet(path)


def upsert_partitioned_flat(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: list[str],
    replace_keys_of: DataFrame | None = None,
) -> None:
    """Replace rows of an unpartitioned table sharing ``keys`` with ``incoming``.

    With ``replace_keys_of``, every stored row whose keys appear there is
    removed first, even if ``incoming`` has no row for it.

    The new state is written whole beside the table, to ``<path>_next``, and
    then over it. A run that stops in between leaves the table without its
    success marker; the next run then first puts the whole copy in its place.
    """
    staging = f"{path.rstrip('/')}_next"
    if path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{path}/_SUCCESS"):
        spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    incoming = incoming.dropDuplicates(keys)
    existing = read_parquet_or_none(spark, path)
    if existing is None:
        incoming.write.mode("overwrite").parquet(path)
        return
    drop_keys = (replace_keys_of if replace_keys_of is not None else incoming).select(*keys)
    kept = existing.join(drop_keys.unionByName(incoming.select(*keys)).distinct(), keys, "left_anti")
    merged = kept.select(*existing.columns).unionByName(incoming.select(*existing.columns))
    merged.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    remove_own_folder(spark, staging)


# --- JDBC -------------------------------------------------------------------------------


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 10000, properties: dict | None = None) -> None:
    """Write a table to an SQL database in batches; array columns go as JSON text."""
    writer = encode_list_columns(df).write.mode(mode).option("batchsize", batchsize)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table from an SQL database, split on a numeric column when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties or {}
    )


def export_master(master: DataFrame, table_path: str, csv_path: str) -> None:
    """Persist the census master as Parquet and export it as CSV with a header."""
    master.write.mode("overwrite").parquet(table_path)
    stored = master.sparkSession.read.parquet(table_path)
    write_csv_table(stored, csv_path)
