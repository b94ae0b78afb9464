from pyspark.sql import functions as F

from domainlens.operators import census as C

COUNTRIES = [
    (1, "US", "United States of America", "USA", "us"),
    (2, "GB", "United Kingdom of Great Britain and Northern Ireland", "GBR", "uk"),
    (3, "UK", "United Kingdom", None, "uk"),
    (4, "NA", "Namibia", "NAM", "na"),
    (5, "TZ", "Tanzania, United Republic of", "TZA", "tz"),
    (6, "DE", "Germany", "DEU", "de"),
]
ALIASES = [("usa", "US"), ("redacted for privacy", None), ("deutschland", "DE")]
TLDS = [(1, "com", "gTLD"), (2, "de", "ccTLD"), (3, "io", "ccTLD"), (4, "io", "gTLD"), (5, "arpa", "infrastructure"), (6, "uk", "ccTLD")]


def _countries(spark):
    return spark.createDataFrame(COUNTRIES, "line_no int, country_code string, country_name string, country_alpha3_code string, cctld string")


def _aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, country_code string")


def _tlds(spark):
    return spark.createDataFrame(TLDS, "line_no int, tld string, tld_type string")


def test_dnssec_score_order(spark):
    rows = [
        ("; fully validated\n; unsigned answer",), ("; unsigned answer",), (";; resolution failed: SERVFAIL",),
        ("SERVFAIL",), ("weird",), ("",), (None,), ("FULLY VALIDATED",),
    ]
    df = spark.createDataFrame(rows, "stdout string")
    got = [r[0] for r in df.select(C.dnssec_score(F.col("stdout"))).collect()]
    assert got == [1, 0, -1, -1, -2, -2, -2, -2]


def test_probe_results_later_pass_wins(spark):
    rows = [
        (5, "a.com", 1, "weird"), (5, "a.com", 2, "; unsigned answer"), (5, "a.com", 2, "; fully validated"),
        (7, "b.com", 1, "; fully validated"), (7, "b.com", 1, "; fully validated"),
    ]
    probes = spark.createDataFrame(rows, "rank int, domain string, pass_no int, stdout string")
    got = {r.domain: (r.pass_no, r.dnssec_score, r.dnssec_status) for r in C.probe_results(probes).collect()}
    assert got == {"a.com": (2, 0, "unsigned"), "b.com": (1, 1, "validated")}


def test_registrant_country_last_line_after_last_colon(spark):
    bodies = [
        "Registrant Country: US\r\nRegistrant Country:  DE \r\n",
        "Registrant Country:US",
        "Domain: x\nNot found",
        "Registrant Country: ",
        None,
        "Registrant Country: Tanzania, United Republic of",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(C.registrant_country(F.col("body"))).collect()]
    assert got == ["DE", "US", None, None, None, "Tanzania, United Republic of"]


def test_normalize_country_rules(spark):
    raw = ["US", "us", "namibia", "NA", "GB", "UK", "Tanzania, United Republic of", " USA ", "Redacted for Privacy", "Atlantis", "germany"]
    df = spark.createDataFrame([(r,) for r in raw], "country_raw string")
    out = C.normalize_country(df, "country_raw", _countries(spark), _aliases(spark))
    got = {r.country_raw: r.country_code for r in out.collect()}
    assert got == {
        "US": "US", "us": "US", "namibia": "NA", "NA": "NA", "GB": "GB", "UK": "UK",
        "Tanzania, United Republic of": "TZ", " USA ": "US", "Redacted for Privacy": None, "Atlantis": None, "germany": "DE",
    }


def test_country_precedence_table(spark):
    listed = spark.createDataFrame(
        [(1, "a.de"), (2, "b.de"), (3, "c.com"), (4, "d.com"), (5, "e.com"), (6, "f.io"), (7, "g.xn--p1ai")], "rank int, domain string"
    )
    whois = spark.createDataFrame(
        [
            ("a.de", True, True, "FR", "US", None),
            ("b.de", True, False, None, None, None),
            ("c.com", True, True, "US", None, None),
            ("d.com", True, False, "US", None, None),
        ],
        "domain string, has_primary boolean, has_secondary boolean, p_code string, s_code string, p_raw string",
    )
    out = C.resolve_country(listed, whois, _tlds(spark), _countries(spark))
    got = {r.domain: (r.tld_type, r.tld_class, r.country) for r in out.collect()}
    assert got == {
        "a.de": ("ccTLD", "country", "US"),
        "b.de": ("ccTLD", "country", "DE"),
        "c.com": ("gTLD", "generic", None),
        "d.com": ("gTLD", "generic", "US"),
        "e.com": ("gTLD", "generic", None),
        "f.io": ("gTLD", "generic", None),
        "g.xn--p1ai": (None, "error", None),
    }
    assert out.count() == listed.count()


def test_cctld_country_used_only_for_cctld(spark):
    listed = spark.createDataFrame([(1, "x.uk"), (2, "y.na")], "rank int, domain string")
    empty = spark.createDataFrame([], "domain string, has_primary boolean, has_secondary boolean, p_code string, s_code string, p_raw string")
    tlds = spark.createDataFrame([(1, "uk", "ccTLD"), (2, "na", "gTLD")], "line_no int, tld string, tld_type string")
    got = {r.domain: r.country for r in C.resolve_country(listed, empty, tlds, _countries(spark)).collect()}
    assert got == {"x.uk": "UK", "y.na": None}


def test_rank_bands_and_shares(spark):
    master = spark.createDataFrame(
        [(f"d{i}.com", i, "com", "gTLD", None, s) for i, s in [(1, 1), (100, 0), (101, None), (1000, 1), (1001, -1), (100001, 1)]],
        "domain string, rank int, tld string, tld_type string, country string, dnssec_score int",
    )
    got = {(r.band, r.dnssec_score): (r.n_domains, r.share) for r in C.dnssec_by_rank_band(master).collect()}
    assert got == {
        ("1-100", 1): (1, 0.5), ("1-100", 0): (1, 0.5), ("101-1000", None): (1, 0.5), ("101-1000", 1): (1, 0.5),
        ("1001-10000", -1): (1, 1.0), ("100001+", 1): (1, 1.0),
    }


def test_classify_dnssec_variant_reads_stderr(spark):
    rows = [("", ";; resolution failed: SERVFAIL"), ("; unsigned answer", None), ("", None)]
    df = spark.createDataFrame(rows, "stdout string, stderr string")
    plain = [r.dnssec_status for r in C.classify_dnssec(df).collect()]
    variant = [r.dnssec_status for r in C.classify_dnssec(df, use_stderr=True, labels=C.PROBE_OUTCOME_NAMES).collect()]
    assert plain == ["unknown", "unsigned", "unknown"]
    assert variant == ["not_supported", "partially_validated", "weird"]


def test_valid_flag(spark):
    df = spark.createDataFrame([(1,), (0,), (-2,), (None,)], "s int")
    assert [r[0] for r in df.select(C.valid_flag(F.col("s"))).collect()] == [1, 0, 0, 0]
