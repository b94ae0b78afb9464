"""Column expressions for domain names and landed list files.

Every function takes and returns a ``Column`` so it stays inside Spark's
generated code; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CRs and LFs at both ends (plain ``trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(" \t\r\n"))


def trim_spaces(c: Column | str) -> Column:
    """Trim spaces only."""
    return F.trim(_col(c))


def leading_int(c: Column | str) -> Column:
    """Integer of the leading digits of the trimmed text: ``'12abc'`` gives 12, ``'x'`` NULL."""
    digits = F.regexp_extract(trim_ws(c), r"^[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def strict_int(c: Column | str, type_: str = "int") -> Column:
    """Integer of text trimmed of spaces, NULL when it is not an integer."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_))


def clean_domain(c: Column | str, anchored: bool = False) -> Column:
    """Bare host name from raw list text.

    Trims edge whitespace, removes every ``https://``, then every ``http://``,
    then every ``www.`` (anywhere, case-sensitively, so ``awww.x.org`` gives
    ``ax.org``), then trailing slashes. With ``anchored=True`` the scheme and
    ``www.`` are removed only at the start of the name.
    """
    d = trim_ws(c)
    if anchored:
        d = F.regexp_replace(d, r"^(https://|http://)?(www\.)?", "")
    else:
        d = F.replace(d, F.lit("https://"), F.lit(""))
        d = F.replace(d, F.lit("http://"), F.lit(""))
        d = F.replace(d, F.lit("www."), F.lit(""))
    return F.regexp_replace(d, r"/+$", "")


def tld_of(c: Column | str) -> Column:
    """Text after the last dot; a dotless name gives itself. No public-suffix list."""
    return F.substring_index(_col(c), ".", -1)


def full_tld_of(c: Column | str) -> Column:
    """Text after the first dot; a dotless name gives itself."""
    d = _col(c)
    return F.when(F.instr(d, ".") > 0, F.substr(d, F.instr(d, ".") + 1)).otherwise(d)


def domain_id(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the name."""
    return F.sha2(_col(c), 256)


def domain_id_base64(c: Column | str) -> Column:
    """Base64 of the name without the line breaks Spark inserts in long values."""
    return F.regexp_replace(F.base64(F.encode(_col(c), "UTF-8")), r"[\r\n]", "")


def list_provider(file_name: Column | str) -> Column:
    """Provider of a landed list: the file name up to its first ``-``."""
    return F.substring_index(_col(file_name), "-", 1)


def list_date(file_name: Column | str, default: str | None = None) -> Column:
    """The first ``YYYY-MM-DD`` in a file name as a date, else ``default`` (or NULL)."""
    text = F.regexp_extract(_col(file_name), r"(\d{4}-\d{2}-\d{2})", 1)
    d = F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")
    if default is not None:
        d = F.coalesce(d, F.lit(default).cast("date"))
    return d


def week_period(d: Column | str) -> Column:
    """``YYYY-WW`` with weeks starting Monday and days before the first Monday in week 00."""
    d = _col(d)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def month_period(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
