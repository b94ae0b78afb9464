"""Industry top-site lists and the domain-category taxonomy.

Category lists are small text files; taxonomy payloads are captured JSON.
Parsing stays in Spark (``split``, ``from_json``, ``inline``). Roots of the
taxonomy are found by pointer doubling: each round joins the node table with
itself once, so a chain of any depth resolves in a logarithmic number of
rounds, and cycles or dangling links are detected instead of looping.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainlens.operators import census as C
from domainlens.operators.common import broadcast_if_small, ensure_checkpoint_dir

# Path of the category payload's route data.
ROUTE = "routes/domains/feedback/$domain"

CATEGORY_ITEM = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("super_category_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "loaderData",
            T.StructType(
                [
                    T.StructField(
                        ROUTE,
                        T.StructType(
                            [
                                T.StructField(
                                    "domainCategories",
                                    T.StructType([T.StructField("content_categories", T.ArrayType(CATEGORY_ITEM))]),
                                ),
                                T.StructField("intelCategories", T.ArrayType(CATEGORY_ITEM)),
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)


# --- industry lists -------------------------------------------------------------------


def parse_category_lists(lines: DataFrame) -> DataFrame:
    """category, category_rank, domain from ``rank<TAB or space>domain`` lines; other tokens are ignored."""
    line = F.regexp_replace(F.regexp_replace("line", "\r$", ""), r"^[ \t]+|[ \t]+$", "")
    tokens = F.split(line, r"[ \t]+")
    first = F.get(tokens, 0)
    parsed = lines.select(
        F.regexp_replace("file_name", r"\.txt$", "").alias("category"),
        "file_name",
        "line_no",
        tokens.alias("t"),
        first.alias("first"),
    )
    ok = (F.size("t") >= 2) & (F.col("first") != "") & F.col("first").rlike(r"^[+-]?[0-9]+$")
    return parsed.filter(ok).select(
        "category",
        F.col("first").try_cast("int").alias("category_rank"),
        F.get(F.col("t"), 1).alias("domain"),
        "line_no",
    ).filter(F.col("category_rank").isNotNull())


def category_site_report(
    sites: DataFrame,
    listed: DataFrame,
    whois_by_domain: DataFrame,
    results: DataFrame,
    tld_types: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Each listed site with the census master's attributes, or its own when the master lacks it.

    ``listed`` (rank, domain) is the list the census master is built from. A
    site on it gets the master's values: its list rank, and the country by the
    master's precedence (WHOIS before the ccTLD's country). Otherwise rank is
    NULL and the country is the ccTLD's, else the first that WHOIS gives. TLD, TLD
    type and the DNSSEC score are the same functions of the domain either
    way, so every site is resolved in one pass over the WHOIS and probe
    tables instead of building the master and a second resolution.
    """
    on_list = listed.select("domain", F.col("rank").alias("_m_rank"), F.lit(True).alias("_in_master"))
    d = sites.join(on_list, "domain", "left")
    hit = F.coalesce(F.col("_in_master"), F.lit(False))
    d = C.resolve_country(d, whois_by_domain, tld_types, countries, cctld_first=~hit)
    d = d.join(results.select("domain", "dnssec_score"), "domain", "left")
    return d.select(
        "category",
        "domain",
        "category_rank",
        F.when(hit, F.col("_m_rank")).cast("int").alias("rank"),
        "tld",
        "tld_type",
        F.when(hit, F.col("country")).otherwise(F.coalesce("country", "s_code", "p_code")).alias("country"),
        "dnssec_score",
    )


def dnssec_by_category(report: DataFrame) -> DataFrame:
    return report.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_sites"), F.count_if(F.col("dnssec_score") == 1).alias("n_valid")
    )


def union_categories(tables: dict[str, DataFrame]) -> DataFrame:
    """Tag each table with its category name and stack them, keeping duplicates."""
    out = None
    for name, df in tables.items():
        tagged = df.withColumn("category", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


# --- category payloads ------------------------------------------------------------------


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that parse as JSON of any kind, with their route data (NULL where there is none)."""
    ok = payloads.filter(F.try_parse_json("payload").isNotNull())
    return ok.select(
        "request_id",
        "domain",
        "requested_at",
        F.from_json("payload", PAYLOAD_SCHEMA)["loaderData"][ROUTE].alias("r"),
    )


def domain_categories(payloads: DataFrame) -> DataFrame:
    """Each domain's content categories from its latest parsable payload; a repeated id keeps its first element."""
    parsed = parsed_payloads(payloads)
    latest = parsed.groupBy("domain").agg(
        F.max(F.struct("requested_at", "request_id", "r")).alias("l")
    )
    items = latest.select(
        "domain", F.posexplode(F.col("l.r.domainCategories.content_categories")).alias("pos", "c")
    ).filter(F.col("c.id").isNotNull())
    first = items.groupBy("domain", F.col("c.id").alias("category_id")).agg(F.min_by("c", "pos").alias("c"))
    return first.select(
        "domain",
        "category_id",
        F.col("c.super_category_id").alias("super_category_id"),
        F.col("c.name").alias("name"),
    )


def taxonomy_nodes(payloads: DataFrame) -> DataFrame:
    """One node per id from every payload's intelCategories; the latest payload wins a conflict."""
    parsed = parsed_payloads(payloads)
    nodes = parsed.select(
        "request_id", "requested_at", F.explode(F.col("r.intelCategories")).alias("n")
    ).filter(F.col("n.id").isNotNull())
    best = nodes.groupBy(F.col("n.id").alias("id")).agg(
        F.max(F.struct("requested_at", "request_id", "n")).alias("b")
    )
    return best.select(
        "id",
        F.col("b.n.super_category_id").alias("super_category_id"),
        F.col("b.n.name").alias("name"),
        F.col("b.n.description").alias("description"),
    )


def category_hierarchy(categories: DataFrame, nodes: DataFrame) -> DataFrame:
    """domain, category_id, category and super_category; a root is its own parent.

    A taxonomy has few nodes and some hold very many domains, so the nodes are
    checkpointed, counted and broadcast within the usual bound.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = broadcast_if_small(nodes.checkpoint())
    n = nodes.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("_node_name"),
        F.col("super_category_id").alias("_node_parent"),
    )
    parents = nodes.select(F.col("id").alias("_pid"), F.col("name").alias("_parent_name"))
    d = categories.join(n, "category_id", "left")
    d = d.withColumn("category", F.coalesce("_node_name", "name")).withColumn(
        "_parent", F.coalesce("_node_parent", "super_category_id")
    )
    d = d.join(parents, F.col("_parent") == F.col("_pid"), "left")
    is_root = F.col("_parent").isNull() | (F.col("_parent") == 0)
    return d.select(
        "domain",
        "category_id",
        "category",
        F.when(is_root, F.col("category")).otherwise(F.col("_parent_name")).alias("super_category"),
    )


def category_roots(nodes: DataFrame) -> DataFrame:
    """Root id, root name and depth of every node by pointer doubling; NULLs for cycles and dangling links.

    State per node: ``jump`` (an ancestor 2^k links up, or the root), ``dist``
    (links to it) and ``status`` (root reached, broken link, or still open).
    One round replaces an open node's jump by its jump's jump. After
    ceil(log2(n)) + 1 rounds every chain that reaches a root has reached it;
    what is still open lies on a cycle. Rounds stop early once no node is open.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    base = nodes.select("id", "name", F.col("super_category_id").alias("parent"))
    ids = base.select(F.col("id").alias("pid"))
    is_root = F.col("parent").isNull() | (F.col("parent") == 0)
    start = base.join(ids, F.col("parent") == F.col("pid"), "left").select(
        "id",
        F.when(is_root, F.col("id")).otherwise(F.col("parent")).alias("jump"),
        F.when(is_root, 0).otherwise(1).alias("dist"),
        F.when(is_root, "root").when(F.col("pid").isNull(), "broken").otherwise("open").alias("status"),
    )
    n = base.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    state = start
    for i in range(rounds):
        nxt = state.select(
            F.col("id").alias("j_id"), F.col("jump").alias("j_jump"), F.col("dist").alias("j_dist"), F.col("status").alias("j_status")
        )
        joined = state.join(nxt, F.col("jump") == F.col("j_id"), "left")
        open_ = F.col("status") == "open"
        state = joined.select(
            "id",
            F.when(open_, F.col("j_jump")).otherwise(F.col("jump")).alias("jump"),
            F.when(open_, F.col("dist") + F.col("j_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(open_, F.col("j_status")).otherwise(F.col("status")).alias("status"),
        )
        # A reliable checkpoint keeps the plan short and makes the test below cheap;
        # shallow taxonomies (the usual two levels) stop after a couple of rounds.
        state = state.checkpoint(eager=True)
        if state.filter(F.col("status") == "open").isEmpty():
            break
    done = state.filter(F.col("status") == "root")
    names = base.select(F.col("id").alias("jump"), F.col("name").alias("root_name"))
    resolved = done.join(names, "jump", "left").select(
        "id", F.col("jump").alias("root_id"), "root_name", F.col("dist").cast("int").alias("depth")
    )
    return base.join(resolved, "id", "left").select(
        F.col("id").alias("category_id"), "name", "root_id", "root_name", "depth"
    )


def industry_report(master: DataFrame, hierarchy: DataFrame, priced: DataFrame) -> DataFrame:
    """Domains, best rank, DNSSEC validation and published prices by industry and country, with subtotals.

    A domain of several industries counts once in each, and once in every row
    above them. So each domain names the rows that it belongs to, and one
    aggregation counts them all.
    """
    group = F.struct(F.col("super_category").alias("industry"))
    industries = hierarchy.groupBy("domain").agg(F.collect_set(group).alias("industries"))
    has_price = priced.select("domain").distinct().withColumn("priced", F.lit(True))
    sites = master.join(industries, "domain", "left").join(has_price, "domain", "left")
    none = F.lit(None).cast("string")

    def row(level: str, industry, country):
        return F.struct(F.lit(level).alias("level"), industry.alias("super_category"), country.alias("country"))

    own = F.coalesce("industries", F.array(F.struct(none.alias("industry"))))
    rows = F.concat(
        F.array(row("total", none, none), row("country", none, F.col("country"))),
        F.transform(own, lambda i: row("industry", i["industry"], none)),
        F.transform(own, lambda i: row("industry_country", i["industry"], F.col("country"))),
    )
    counted = sites.select(F.explode(rows).alias("row"), "rank", "dnssec_score", "priced").select("row.*", "rank", "dnssec_score", "priced")
    return counted.groupBy("level", "super_category", "country").agg(
        F.count("*").alias("n_domains"),
        F.min("rank").cast("int").alias("best_rank"),
        F.count_if(F.col("dnssec_score") == 1).alias("n_valid"),
        F.count_if(F.col("priced")).alias("n_priced"),
    )
