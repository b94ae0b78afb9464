"""Round trips for the file readers: files written here, read back, compared with what was written."""

import datetime
import io
import os
import zipfile

from pyspark.sql import functions as F

from domainlens.sources import files


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode(encoding))


def test_rank_list_lines_and_dated_snapshots(spark, scratch):
    # made-up list files: dirty ranks and domains, CRLF endings
    _write(f"{scratch}/lists", "tranco-top-1m-2025-02-16.csv", "1,a.com\r\n 2,B.com \r\n3abc,c.org\r\nx,d.net\r\n4,\r\n")
    _write(f"{scratch}/lists", "umbrella-top-1m-archive.csv", '1,"api.x.com"\n')
    raw = files.read_rank_list(spark, f"{scratch}/lists")
    got = sorted((r.file_name, r.line_no, r.rank, r.domain) for r in raw.collect())
    assert got == [
        ("tranco-top-1m-2025-02-16.csv", 1, "1", "a.com"),
        ("tranco-top-1m-2025-02-16.csv", 2, " 2", "B.com "),
        ("tranco-top-1m-2025-02-16.csv", 3, "3abc", "c.org"),
        ("tranco-top-1m-2025-02-16.csv", 4, "x", "d.net"),
        ("tranco-top-1m-2025-02-16.csv", 5, "4", None),
        ("umbrella-top-1m-archive.csv", 1, "1", "api.x.com"),
    ]
    snap = files.read_dated_snapshots(spark, f"{scratch}/lists", "2024-12-15")
    assert sorted(map(tuple, snap.collect())) == [
        ("tranco", datetime.date(2025, 2, 16), 1, "a.com"),
        ("tranco", datetime.date(2025, 2, 16), 2, "B.com"),
        ("tranco", datetime.date(2025, 2, 16), 3, "c.org"),
        ("umbrella", datetime.date(2024, 12, 15), 1, "api.x.com"),
    ]
    kept_null = files.typed_rank_list(raw, keep_null_rank=True)
    assert kept_null.filter(F.col("rank").isNull()).count() == 1


def test_majestic_and_domcop_headers(spark, scratch):
    header = ",".join(files.MAJESTIC_COLUMNS)
    _write(f"{scratch}/maj", "majestic-million-2025-01-02.csv", header + "\n1,1,a.com,com,10,,a.com,com,-1,-1,-1,-1\n")
    m = files.read_majestic_list(spark, f"{scratch}/maj").first()
    assert (m.line_no, m.global_rank, m.domain, m.ref_ips, m.prev_ref_ips) == (2, "1", "a.com", None, "-1")
    _write(f"{scratch}/dc", "domcop-top-10m-2025-01-06.csv", "Rank,Domain,Open Page Rank\n1,a.com,9.5\n2,b.com,n/a\n")
    d = sorted(map(tuple, files.read_domcop_list(spark, f"{scratch}/dc").select("rank", "domain", "open_page_rank").collect()))
    assert d == [("1", "a.com", "9.5"), ("2", "b.com", "n/a")]


def test_domain_corpus_per_file_header_and_latin1(spark, scratch):
    _write(f"{scratch}/corpus/a", "one.csv", "id,Domain Name,x\n1,a.com,z\n2,b.com,z\n")
    _write(f"{scratch}/corpus/b", "two.csv", "site_domain\ncafé.fr\n", encoding="latin-1")
    _write(f"{scratch}/corpus/b", "none.csv", "id\n5\n")
    got = files.read_domain_corpus(spark, f"{scratch}/corpus", encoding="ISO-8859-1")
    assert sorted(r.domain for r in got.collect()) == ["a.com", "b.com", "café.fr"]


def test_dictionaries(spark, scratch):
    _write(f"{scratch}/tld", "tlds.csv", '"com","gTLD","x"\n"io","ccTLD"\n"io","gTLD"\n')
    t = sorted(map(tuple, files.read_tld_types(spark, f"{scratch}/tld").collect()))
    assert t == [(1, "com", "gTLD"), (2, "io", "ccTLD"), (3, "io", "gTLD")]
    head = ",".join(files.COUNTRY_COLUMNS)
    full = '"TZ","Tanzania, United Republic of","TZA","834","Dodoma","Tanzanian","1","2","255","TZS","Shilling","TSh","sw","Swahili","tz"'
    _write(f"{scratch}/cty", "countries.csv", head + "\n" + full + '\n"NA","Namibia","na"\n')
    rows = {r.country_code: r for r in files.read_countries(spark, f"{scratch}/cty").collect()}
    assert rows["TZ"].country_name == "Tanzania, United Republic of" and rows["TZ"].cctld == "tz"
    assert rows["NA"].cctld == "na" and rows["NA"].country_alpha3_code is None


def test_probe_shards_and_category_files(spark, scratch):
    _write(f"{scratch}/probes", "00", "1,a.com,1\n2,b.com,-2\n")
    _write(f"{scratch}/probes", "01", "3,c.com,0\n")
    p = files.read_probe_shards(spark, f"{scratch}/probes")
    assert sorted((r.shard, r.domain, r.dnssec_score) for r in p.collect()) == [("00", "a.com", 1), ("00", "b.com", -2), ("01", "c.com", 0)]
    _write(f"{scratch}/cats", "Finance.txt", "1\ta.com\n2 b.com\n\n")
    _write(f"{scratch}/cats", "Finance_Data.txt", "ignored\n")
    c = files.read_category_lists(spark, f"{scratch}/cats")
    assert sorted((r.file_name, r.line_no, r.line) for r in c.collect()) == [
        ("Finance.txt", 1, "1\ta.com"), ("Finance.txt", 2, "2 b.com"), ("Finance.txt", 3, "")
    ]


def test_source_profiles_multiline(spark, scratch):
    # made-up profile export with a quoted multi-line field and doubled quotes
    text = 'domain,index_date,about_raw,own_words\na.com,March 2019,"[\'x\', ""y""]","line one\nline two"\nb.com,,,\n'
    _write(f"{scratch}/prof", "profiles.csv", text)
    rows = sorted(files.read_source_profiles(spark, f"{scratch}/prof").collect(), key=lambda r: r.line_no)
    assert [r.domain for r in rows] == ["a.com", "b.com"]
    assert rows[0].about_raw == "['x', \"y\"]" and rows[0].own_words == "line one\nline two"


def test_zipped_lists(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("top-1m.csv", "1,a.com\n2,b.com\n")
    os.makedirs(f"{scratch}/zips")
    with open(f"{scratch}/zips/tranco-2025-02-16.zip", "wb") as fh:
        fh.write(buf.getvalue())
    with open(f"{scratch}/zips/broken.zip", "wb") as fh:
        fh.write(b"not a zip")
    got = sorted(map(tuple, files.read_zipped_lists(spark, f"{scratch}/zips").collect()))
    name = "tranco-2025-02-16.zip"
    assert got == [("broken.zip", None, None, None, "File is not a zip file"), (name, 1, "1", "a.com", None), (name, 2, "2", "b.com", None)]


def test_lines_keep_their_numbers_across_splits(spark, scratch):
    """Made-up files, one of them cut into many splits; the numbers are those of a plain reader."""
    texts = {
        "a+b long%20 list.csv": "".join(f"{i},site{i * i}.com\r\n" for i in range(4000)),
        "b.csv": "1,a.com\n\n3,c.com",
        "empty.csv": "",
    }
    for name, text in texts.items():
        _write(f"{scratch}/lines", name, text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = files.read_landed_lines(spark, f"{scratch}/lines")
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
        tasks = lines.where("file_name like 'a+b%'").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(name, n, line) for name, text in texts.items() for n, line in enumerate(text.splitlines(), 1)]
    assert got == sorted(want) and tasks > 5


def test_utf16_files_and_bad_bytes(spark, scratch):
    _write(f"{scratch}/wide", "a.csv", "1,caf\u00e9.fr\n2,b.com\n", encoding="utf-16")
    assert [r.line for r in files.read_landed_lines(spark, f"{scratch}/wide", encoding="UTF-16").orderBy("line_no").collect()] == ["1,caf\u00e9.fr", "2,b.com"]
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/a.csv", "wb") as out:
        out.write(b"1,caf\xe9.fr\n")
    assert files.read_landed_lines(spark, f"{scratch}/bad").first().line == "1,caf\ufffd.fr"


def test_profiles_are_in_order_of_files(spark, scratch):
    for name, day in (("b.csv", "2020"), ("a.csv", "2019"), ("c.csv", "2021")):
        _write(f"{scratch}/profiles", name, f'domain,index_date,about,own\nx.com,{day},"two\nlines",w\ny.com,{day},,\n')
    rows = files.read_source_profiles(spark, f"{scratch}/profiles").orderBy("line_no").collect()
    assert [(r.line_no, r.domain, r.index_date) for r in rows] == [(i + 1, d, y) for i, (y, d) in enumerate((y, d) for y in ("2019", "2020", "2021") for d in ("x.com", "y.com"))]
