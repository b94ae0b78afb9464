from pyspark.sql import functions as F

from domainlens.operators import categories as K


def _roots_brute(nodes):
    parent = {i: p for i, p, _ in nodes}
    name = {i: n for i, _, n in nodes}
    out = {}
    for i in parent:
        seen, cur, depth = {i}, i, 0
        while True:
            p = parent[cur]
            if p in (None, 0):
                out[i] = (cur, name[cur], depth)
                break
            if p not in parent or p in seen:
                out[i] = (None, None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_category_roots_any_depth_cycles_and_dangling(spark):
    nodes = [(1, 0, "root")] + [(i, i - 1, f"n{i}") for i in range(2, 40)]
    nodes += [(100, None, "r2"), (101, 100, "c"), (200, 201, "x"), (201, 200, "y"), (300, 999, "dangling"), (301, 300, "below"), (400, 400, "self")]
    df = spark.createDataFrame(nodes, "id int, super_category_id int, name string")
    got = {r.category_id: (r.root_id, r.root_name, r.depth) for r in K.category_roots(df).collect()}
    assert got == _roots_brute(nodes)


def test_category_lines(spark):
    rows = [("Finance.txt", 1, "1\ta.com\tsee also\r"), ("Finance.txt", 2, "2 b.com"), ("Finance.txt", 3, ""), ("Finance.txt", 4, "x c.com"), ("Finance.txt", 5, "3")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = [(r.category, r.category_rank, r.domain) for r in K.parse_category_lists(df).orderBy("line_no").collect()]
    assert got == [("Finance", 1, "a.com"), ("Finance", 2, "b.com")]


def test_domain_categories_skip_bad_payloads(spark):
    good = '{"loaderData": {"routes/domains/feedback/$domain": {"domainCategories": {"content_categories": [{"id": 5, "name": "A"}, {"id": 5, "name": "dup"}, {"id": 6, "name": "B", "super_category_id": 1}]}}}}'
    rows = [(1, "a.com", "2025-01-01 00:00:00", "<html>error</html>"), (2, "a.com", "2024-01-01 00:00:00", good), (3, "b.com", "2025-01-01 00:00:00", good[:40])]
    df = spark.createDataFrame(rows, "request_id long, domain string, requested_at string, payload string").withColumn("requested_at", F.to_timestamp("requested_at"))
    got = sorted(map(tuple, K.domain_categories(df).collect()))
    assert got == [("a.com", 5, None, "A"), ("a.com", 6, 1, "B")]


def test_union_categories_keeps_duplicates(spark):
    a = spark.createDataFrame([("x.com", 1), ("x.com", 1)], "domain string, is_valid int")
    b = spark.createDataFrame([("y.com",)], "domain string")
    got = sorted((r.category, r.domain, r.is_valid) for r in K.union_categories({"Finance": a, "Health": b}).collect())
    assert got == [("Finance", "x.com", 1), ("Finance", "x.com", 1), ("Health", "y.com", None)]


def test_category_roots_acyclic_stop_early_and_stay_exact(spark):
    # two shallow trees and one 70-deep chain; no node stays open, so rounds end early
    nodes = [(1, 0, "a"), (2, None, "b"), (3, 1, "a1"), (4, 1, "a2"), (5, 2, "b1"), (6, 5, "b11")]
    nodes += [(1000, 0, "deep")] + [(1000 + i, 1000 + i - 1, f"d{i}") for i in range(1, 70)]
    df = spark.createDataFrame(nodes, "id int, super_category_id int, name string")
    got = {r.category_id: (r.root_id, r.root_name, r.depth) for r in K.category_roots(df).collect()}
    assert got == _roots_brute(nodes)
