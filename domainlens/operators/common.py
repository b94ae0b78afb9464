"""Small building blocks shared by the operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id() that hold the record number within a partition.
_RECORD_BITS = 33

# Most rows a dictionary side may have to be broadcast; larger sides join by shuffle.
BROADCAST_MAX_ROWS = 200_000


def last_by_line(df: DataFrame, key: str | list[str], order: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the highest ``order`` value ("the later line wins")."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_w")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order, *others]])


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; every task counts its own, so no rows are gathered."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    Dictionary sides (TLD types, countries, aliases) are small by nature, but
    their size is checked rather than assumed, and a side over the bound is
    left to Spark, which then plans a shuffle join (with adaptive skew
    splitting) instead of shipping the table to every executor. ``small``
    passes in a check already made on the table ``df`` is derived from (a
    projection or reduction of it has no more rows), so several sides of one
    dictionary cost one count.
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only where the session names none.

    On a cluster the shared folder comes from ``spark.checkpoint.dir``; a
    local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="domainlens-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have yet, in any case."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder that every executor can reach, beside the session's checkpoints."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def with_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based global position in ``order`` without a single-partition window.

    Rows are range-partitioned on the order keys (Spark samples the split
    points, so one hot leading value is split on the later keys) and sorted
    within partitions. Each row's partition id and record number are fixed by
    a reliable checkpoint; partition sizes are summed into offsets over a
    table of one row per partition, which is broadcast back.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    record = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _RECORD_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + record + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def shard_of(position: Column | str, size: int) -> Column:
    """Fixed-size shard number of a 1-based position."""
    p = F.col(position) if isinstance(position, str) else position
    return F.floor((p - 1) / F.lit(size)).cast("bigint")
