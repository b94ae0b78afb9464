"""Readers for landed files in the formats the providers and tools deliver.

Line-oriented files are read through one shared reader, ``read_landed_lines``,
which gives every line its file name, 1-based line number and the file's
arrival time, the same shape as the stored landed tables. Fields are then
parsed with ``from_csv`` (quote-aware) inside Spark. Only zip archives need a
Python step (``mapInPandas`` with ``zipfile``), because Spark's text reader
does not unzip.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainlens.functions.domains import leading_int, list_date, list_provider, trim_ws
from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

# Majestic's header names and the column names used here, in file order.
MAJESTIC_COLUMNS = {
    "GlobalRank": "global_rank",
    "TldRank": "tld_rank",
    "Domain": "domain",
    "TLD": "tld",
    "RefSubNets": "ref_subnets",
    "RefIPs": "ref_ips",
    "IDN_Domain": "idn_domain",
    "IDN_TLD": "idn_tld",
    "PrevGlobalRank": "prev_global_rank",
    "PrevTldRank": "prev_tld_rank",
    "PrevRefSubNets": "prev_ref_subnets",
    "PrevRefIPs": "prev_ref_ips",
}
COUNTRY_COLUMNS = [
    "country_code", "country_name", "country_alpha3_code", "country_numeric_code", "capital", "country_demonym",
    "total_area", "population", "idd_code", "currency_code", "currency_name", "currency_symbol", "lang_code",
    "lang_name", "cctld",
]


def _strings(names: list[str]) -> str:
    return ", ".join(f"`{n}` STRING" for n in names)


def read_landed_lines(
    spark: SparkSession, path: str, glob: str | None = None, encoding: str = "UTF-8", recursive: bool = False, whole_path: bool = False
) -> DataFrame:
    """Every line of every file: file_name, line_no (1-based), line (without CR), landed_at.

    A large file is read in splits by several tasks. Each task numbers the lines
    of its splits, and the lines of a file's earlier splits are added to that. The
    numbered lines are checkpointed, so a repeated task can't number them anew.
    The arrival time is the file's modification time. A final empty line after
    the last newline is not a line. Bytes that are no valid UTF-8 are replaced.
    ``file_name`` is the last part of the path, or all of it with ``whole_path``.

    Encodings whose line ends take several bytes (UTF-16, UTF-32) can't be split:
    their files are read whole, one row each.
    """
    split = not encoding.upper().startswith(("UTF-16", "UTF-32"))
    reader = spark.read.format("text").option("lineSep", "\n") if split else spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if not split:
        return lines_of_files(reader.load(path), encoding, whole_path)
    ensure_checkpoint_dir(spark)
    utf8 = encoding.upper() in ("UTF-8", "UTF8")
    text = F.make_valid_utf8("value") if utf8 else F.decode(F.col("value").cast("binary"), encoding)
    read = reader.load(path).select(
        F.col("_metadata.file_path").alias("file"),
        # Spark gives names as in a URI; a plus sign stands for itself there.
        F.url_decode(F.replace("_metadata.file_path" if whole_path else "_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace(text, "\r$", "").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("at"),
    ).checkpoint()
    splits = read.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = read.join(broadcast_if_small(splits), ["file", "start"])
    return numbered.select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line", "landed_at")


def lines_of_files(binary_files: DataFrame, encoding: str = "UTF-8", whole_path: bool = False) -> DataFrame:
    """Split rows of the ``binaryFile`` source (path, modificationTime, content) into numbered lines.

    ``file_name`` is the last part of the path, or all of it with ``whole_path``.
    """
    files = binary_files.select(
        (F.col("path") if whole_path else F.regexp_extract("path", r"([^/]*)$", 1)).alias("file_name"),
        F.decode("content", encoding).alias("text"),
        F.col("modificationTime").alias("landed_at"),
    )
    text = F.regexp_replace("text", r"\n\z", "")
    lines = files.select("file_name", "landed_at", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
        "landed_at",
    )


def _fields(line: Column, names: list[str]) -> Column:
    return F.from_csv(line, _strings(names), {"mode": "PERMISSIVE"})


def rank_list_fields(lines: DataFrame, header: bool = False) -> DataFrame:
    """Parse numbered lines of ``rank,domain`` files into file_name, line_no, rank, domain, landed_at."""
    if header:
        lines = lines.filter(F.col("line_no") > 1)
    parsed = lines.withColumn("f", _fields(F.col("line"), ["rank", "domain"]))
    return parsed.select("file_name", "line_no", F.col("f.rank").alias("rank"), F.col("f.domain").alias("domain"), "landed_at")


def read_rank_list(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Two-column ``rank,domain`` lists: file_name, line_no, rank, domain (raw text), landed_at.

    ``header=True`` skips each file's first line.
    """
    return rank_list_fields(read_landed_lines(spark, path), header)


def typed_rank_list(raw: DataFrame, keep_null_rank: bool = False) -> DataFrame:
    """rank INT and trimmed domain; blank domains go, and bad ranks go unless ``keep_null_rank``."""
    out = raw.withColumn("domain", trim_ws("domain")).withColumn("rank", leading_int("rank"))
    out = out.filter(F.coalesce(F.col("domain"), F.lit("")) != "")
    return out if keep_null_rank else out.filter(F.col("rank").isNotNull())


def read_domcop_list(spark: SparkSession, path: str) -> DataFrame:
    """DomCop lists with a header ``Rank,Domain,Open Page Rank``: the landed ``rank_rows`` shape."""
    lines = read_landed_lines(spark, path).filter(F.col("line_no") > 1)
    parsed = lines.withColumn("f", _fields(F.col("line"), ["rank", "domain", "open_page_rank"]))
    return parsed.select(
        "file_name", "line_no", F.col("f.rank").alias("rank"), F.col("f.domain").alias("domain"),
        F.col("f.open_page_rank").alias("open_page_rank"), "landed_at",
    )


def read_majestic_list(spark: SparkSession, path: str) -> DataFrame:
    """Majestic daily lists with their header: the landed ``majestic_rows`` shape (all text, line 1 is the header)."""
    lines = read_landed_lines(spark, path).filter(F.col("line_no") > 1)
    names = list(MAJESTIC_COLUMNS.values())
    parsed = lines.withColumn("f", _fields(F.col("line"), names))
    return parsed.select("file_name", "line_no", *[F.col(f"f.{n}").alias(n) for n in names], "landed_at")


def read_dated_snapshots(spark: SparkSession, path: str, default_date: str) -> DataFrame:
    """Backfill lists: provider and date from each file name (date defaults to ``default_date``), rank, domain."""
    raw = read_rank_list(spark, path)
    typed = typed_rank_list(raw)
    return typed.select(
        list_provider("file_name").alias("provider"),
        list_date("file_name", default_date).alias("data_date"),
        "rank",
        "domain",
    )


def read_domain_corpus(spark: SparkSession, root: str, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """Domains of every CSV under ``root``: the column of each file's first header field containing 'domain'.

    Files may have different layouts; each file's own header decides the
    column, and later headers are never read as data. Files of one name in
    different folders are told apart by their whole path, which ``file_name``
    holds here.
    """
    lines = read_landed_lines(spark, root, glob, encoding, recursive=True, whole_path=True)
    # The widest header tells how many fields a line can need.
    widest = lines.filter(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    names = [f"c{i}" for i in range(widest)]
    fields = lines.select("file_name", "line_no", _fields(F.col("line"), names).alias("f0"))
    parsed = fields.select("file_name", "line_no", F.array(*[F.col(f"f0.{n}") for n in names]).alias("f"))
    headers = parsed.filter(F.col("line_no") == 1).select(
        "file_name",
        F.array_position(F.transform("f", lambda h: F.coalesce(F.lower(h).contains("domain"), F.lit(False))), True).alias("idx"),
    )
    data = parsed.filter(F.col("line_no") > 1).join(headers.filter(F.col("idx") > 0), "file_name")
    return data.select("file_name", F.element_at("f", F.col("idx").cast("int")).alias("domain"))


def read_tld_types(spark: SparkSession, path: str) -> DataFrame:
    """TLD dictionary: line_no, tld, tld_type from the first two fields of a quoted CSV."""
    lines = read_landed_lines(spark, path).filter(F.col("line") != "")
    parsed = lines.withColumn("f", _fields(F.col("line"), ["tld", "tld_type"]))
    return parsed.select("line_no", F.col("f.tld").alias("tld"), F.col("f.tld_type").alias("tld_type"))


def read_countries(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Country dictionary with 15 columns; in short rows the last field is still the ccTLD."""
    lines = read_landed_lines(spark, path).filter(F.col("line") != "")
    if header:
        lines = lines.filter(F.col("line_no") > 1)
    parsed = lines.withColumn("f", _fields(F.col("line"), COUNTRY_COLUMNS))
    short = F.col("f.capital").isNull() & F.col("f.cctld").isNull()
    cols = []
    for i, name in enumerate(COUNTRY_COLUMNS):
        c = F.col(f"f.{name}")
        if name == "cctld":
            c = F.when(short, F.col("f.country_alpha3_code")).otherwise(c)
        elif name == "country_alpha3_code":
            c = F.when(short, F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(name))
    return parsed.select("line_no", *cols)


def read_probe_shards(spark: SparkSession, path: str, kind: str = "dnssec") -> DataFrame:
    """Numbered result shards as one table with their shard name: DNSSEC ``rank,domain,score`` or WHOIS ``domain,country``."""
    schema = "rank INT, domain STRING, dnssec_score INT" if kind == "dnssec" else "domain STRING, country_raw STRING"
    df = spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE").csv(path)
    return df.withColumn("shard", F.col("_metadata.file_name"))


def read_category_lists(spark: SparkSession, path: str) -> DataFrame:
    """Category list files (``<Category>.txt``), skipping ``_Data`` outputs: file_name, line_no, line."""
    lines = read_landed_lines(spark, path, glob="*.txt")
    return lines.filter(~F.col("file_name").contains("_Data")).select("file_name", "line_no", "line")


def read_source_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Site self-descriptions from a quoted, multi-line CSV with a header, invalid UTF-8 replaced.

    Columns: line_no (order over all files: by file name, then by record),
    domain, index_date, about_raw, own_words. A multi-line CSV file is read by
    one task in file order, so the record order is the file order.
    """
    ensure_checkpoint_dir(spark)
    schema = "domain STRING, index_date STRING, about_raw STRING, own_words STRING"
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint()
    )
    # One row per file: its records follow those of the files before it.
    files = df.groupBy("_file").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    cleaned = [F.make_valid_utf8(F.col(c)).alias(c) for c in ("domain", "index_date", "about_raw", "own_words")]
    return df.join(broadcast_if_small(files), "_file").select((F.col("_at") + F.col("shift")).alias("line_no"), *cleaned)


# --- zipped lists --------------------------------------------------------------------

ZIP_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("rank", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name, rows = path.rsplit("/", 1)[-1], []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in zf.namelist():
                        with zf.open(member) as fh:
                            text = io.TextIOWrapper(fh, encoding="utf-8", errors="replace", newline="")
                            for rec in csv.reader(text):
                                rows.append((name, len(rows) + 1, rec[0] if rec else None, rec[1] if len(rec) > 1 else None, None))
            except (zipfile.BadZipFile, zlib.error, EOFError, csv.Error, RuntimeError) as error:
                rows.append((name, None, None, None, str(error) or type(error).__name__))
            yield pd.DataFrame(rows, columns=ZIP_LINE.fieldNames()).astype({"line_no": "Int64"})


def read_zipped_lists(spark: SparkSession, path: str) -> DataFrame:
    """Zipped daily lists: one row per CSV line of each archive (file_name, line_no, rank, domain, error).

    ``file_name`` is the archive's, which carries the provider and date; lines
    are numbered through all its members. Each archive is unzipped by one task.
    A damaged or encrypted one gives the lines read before the damage and one row
    with the ``error`` and no line number.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")
    return files.mapInPandas(_unzip, ZIP_LINE)
