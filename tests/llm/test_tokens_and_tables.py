"""Packing, training order, mixing, vectors, URLs and pages on small rows made up for these tests."""

import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from domainlens.llm import mixing, near_vectors, packing, render, training_order, url_filter
from domainlens.llm.queries import URL_RULES, rising_weights, tokenizer_path
from domainlens.llm.token_ids import PieceTokenizer

TEXTS = {1: None, 2: "", 3: "A plain text, it's SHORT.", 4: "Été à l'école   42 café \x00 !", 5: "word and more " * 3000, 6: "<|endoftext|> x"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in TEXTS.items()], "doc_id bigint, text string, length string")


def ids_of(text):
    return [*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, 0]


def test_packed_pieces_hold_all_tokens(docs):
    rows = packing.pack_pieces(packing.token_pieces(docs, tokenizer_path(), 2048), 2048).collect()
    for i, text in TEXTS.items():
        ids = np.array(ids_of(text), dtype="<u4")
        want = [(p, 2048 * p, len(ids[2048 * p : 2048 * (p + 1)]), zlib.crc32(ids[2048 * p : 2048 * (p + 1)].tobytes())) for p in range(-(-len(ids) // 2048))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == want
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_words_before_punctuation_skip_the_whole_tokenizer():
    tokenize, asked = PieceTokenizer(tokenizer_path()), []
    learn = tokenize._learn
    tokenize._learn = lambda pieces: (asked.extend(pieces), learn(pieces))
    texts = ["Plain words*** and more!?\nÉté&&&, dogs' (tail).)", "it's 42. <|endoftext|> Word word, WORD.", None, "no<|endoftext|>w e\u0301t\u0130. ok..."]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenize(texts)] == [ids_of(t)[:-1] for t in texts]
    assert sorted(asked) == sorted(["(tail).)", "it's", "42.", "<|endoftext|>", "no<|endoftext|>w", "e\u0301t\u0130."])


def test_packing_beats_best_fit_by_exchanges():
    # Best fit in falling size leaves 5+4, 3+3+3 and 2; only exchanging 4 and 3 makes room for the 2.
    assert len(packing.pack([5, 4, 3, 3, 3, 2], 10)) == 2
    chance = random.Random(5)
    sizes = [chance.randint(1, 900) for _ in range(400)]
    bins = packing.pack(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(400))
    assert all(sum(sizes[i] for i in b) <= 2048 for b in bins) and len(bins) <= -(-sum(sizes) // 2048) + 1


def test_packing_looks_for_partners_in_all_bins():
    chance = random.Random(1)
    sizes = [chance.randint(600, 800) for _ in range(500)]
    bins = packing.pack(sizes, 2048)
    assert len(bins) <= 190 < len(packing.best_fit(sizes, 2048))
    assert sorted(i for b in bins for i in b) == list(range(500)) and max(sum(sizes[i] for i in b) for b in bins) <= 2048
    assert packing.pack([], 9) == [] and packing.pack([9, 9, 1], 9) == [[0], [1], [2]]


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_permutation_is_whole(size):
    assert sorted(training_order.permuted(np.arange(size), size, 3)) == list(range(size))


def test_training_order_round_trip(docs, scratch):
    manifest = training_order.write_training_order(docs, tokenizer_path(), scratch, length=64, per_shard=50).orderBy("slot").collect()
    read = list(training_order.read_slots(scratch, 0, len(manifest), 64, 50))
    assert [zlib.crc32(x.tobytes()) for x in read] == [r.ids_crc32 for r in manifest]
    assert [r.slot for r in manifest] == list(range(len(manifest)))
    assert np.array_equal(next(training_order.read_slots(scratch, 77, 78, 64, 50)), read[77])
    counts = np.bincount(np.concatenate(read), minlength=65536)
    want = np.bincount([x for t in TEXTS.values() for x in ids_of(t)], minlength=65536)
    assert np.array_equal(counts[1:], want[1:])
    assert {i for r in manifest for i in r.doc_ids} == set(TEXTS)


def test_training_order_places_every_sequence(docs, scratch):
    """The tokens of all documents in row order, cut into sequences; the permutation says where each one lies."""
    total = training_order.write_training_order(docs.coalesce(1), tokenizer_path(), scratch, length=64, per_shard=50, key=9).count()
    read = list(training_order.read_slots(scratch, 0, total, 64, 50))
    slots = training_order.permuted(np.arange(total), total, 9)
    stream = np.concatenate([ids_of(r.text) for r in docs.collect()])
    assert np.array_equal(np.concatenate([read[slot] for slot in slots])[: len(stream)], stream) and len(stream) > 64 * (total - 1)


def test_flow_has_the_least_cost():
    """Against all ways to serve two sources from their own and their common documents."""
    chance, costs = random.Random(4), (0, 1, 3)
    price = lambda taken, words: sum(max(0, min(taken - i * words, words)) * c for i, c in enumerate(costs))
    for _ in range(60):
        own_a, both, own_b = words = [chance.randint(1, 3) for _ in range(3)]
        quota = {"a": chance.randint(0, 12), "b": chance.randint(0, 12)}
        ways = []
        for to_a in range(min(3 * both, quota["a"]) + 1):
            for to_b in range(min(3 * both - to_a, quota["b"]) + 1):
                taken = [min(3 * own_a, quota["a"] - to_a), to_a + to_b, min(3 * own_b, quota["b"] - to_b)]
                ways.append((-sum(taken), sum(map(price, taken, words))))
        flow = mixing.route({("a",): own_a, ("a", "b"): both, ("b",): own_b, ("c",): 5, (): 4}, quota | {"c": 2})
        taken = [flow["a",], flow["a", "b"], flow["b",]]
        assert (-sum(taken), sum(map(price, taken, words))) == pytest.approx(min(ways)) and (flow["c",], flow[()]) == (2, 0)


def test_flow_through_many_separate_sources_is_quick():
    patterns = {(f"s{i}",): 10 for i in range(20_000)}
    begun = time.monotonic()
    assert set(mixing.route(patterns, {f"s{i}": 15 for i in range(20_000)}).values()) == {15}
    assert time.monotonic() - begun < 10


def test_flow_uses_fresh_documents_before_repeats():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 5}, {"a": 15, "b": 10})
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 5}


def test_mix_comes_near_its_targets(spark):
    chance = random.Random(2)
    rows = [(i, chance.randint(0, 30), ("big", "mid", None, "low")[min(i % 9, 3)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, words bigint, source string").withColumn("sources", F.array("source"))
    mixed, sizes, targets = mixing.mix_sources(table, F.col("words"), rising_weights)
    rows_out = mixed.collect()
    again = mixing.mix_sources(table.repartition(5), F.col("words"), rising_weights)[0].collect()
    assert sorted(rows_out) == sorted(again) and len(rows_out) == 3000
    assert all(r.taken <= 3 * r.size for r in rows_out)
    source = {i: s for i, _, s in rows}
    for name in sizes:
        assert targets[name] <= 3 * sizes[name] + 1e-6
        assert abs(sum(r.taken for r in rows_out if source[r.doc_id] == name) - targets[name]) <= 31


def test_near_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((12, 24))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.24 * random_.standard_normal(24)], i % 2) for i in range(240)]
    rows += [(500, None, 1), (501, [0.0] * 24, 1), (502, [float("nan")] * 24, 1), (503, rows[0][1], None), (504, rows[1][1], 1), (505, [1e200 * x for x in rows[1][1]], 1), (506, [1.0, 2.0], 1), (507, [], 1), (508, [None, 1.0], 1)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v) / np.max(np.abs(v)), l) for i, v, l in rows if l is not None and v and len(v) == 24 and i not in (501, 502)]
    links = {i: {j for j, w, m in usable if j != i and l == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, l in usable}
    assert sum(map(len, links.values())) > 500
    assert {i: r.n_links for i, r in found.items()} == {i: len(links.get(i, ())) for i, *_ in rows}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert found[i].component_id == min(seen)


def test_longest_rule_wins(spark):
    chance = random.Random(6)
    hosts, paths = ["a.org", "org", "example.org", "x.example.org", "badexample.org", "b.com", "com"], ["/", "/es/", "/es/a", "/en/1", "/en/2", "/fr/", "/de/x", ""]
    urls = [f"http://{chance.choice(hosts)}{chance.choice(paths)}" for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    for r in url_filter.filter_urls(pages, URL_RULES).collect():
        fits = [rule for rule in URL_RULES if f".{r.host}".endswith(f".{rule.host}") and r.path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.prefix), default=None)
        assert r.rule == (best and best.prefix) and (best is None or r.verdict == best.verdict)


def test_trees_judge_unseen_urls(spark):
    """Made-up URLs: bad ones have long numbers and many parameters, some good ones have one of these."""
    chance = random.Random(8)

    def url(bad):
        host = f"{chance.choice('abcdefgh')}{chance.choice('klmnop')}site.{chance.choice(['com', 'net', 'org'])}"
        tail = "&".join(f"{k}={chance.randint(10**6, 10**9)}" for k in "pqrst") if bad else chance.choice(["", "id=7", "lang=en&page=2"])
        return f"http://{host}/{'/'.join(chance.choice(['news', 'shop', 'about']) for _ in range(chance.randint(1, 4)))}?{tail}"

    rows = [(i, url(i % 3 == 0), i % 3 == 0) for i in range(900)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, bad boolean")
    model = url_filter.UrlClassifier.fit(table.where("page_id < 450"))
    unseen = url_filter.with_host_and_path(table.where("page_id >= 450").withColumnRenamed("bad", "truth"))
    assert model.judge(unseen).where("bad = truth").count() >= 0.97 * 450


def test_url_rules(spark):
    urls = ["https://Blog.Example.ORG/es/1?q=/x", "http://example.org/en/12", "http://notexample.org/es/", "http://a.com/fr/", "ftp://x.com/de", "http://org/", "no scheme", None, "", "http://x.org"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id bigint, url string, host int")
    rows = url_filter.filter_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", None, "org/", None, None, None, None]
    assert (rows[0].host, rows[0].path) == ("blog.example.org", "/es/1") and (rows[6].host, rows[7].path) == ("", "")
    assert {r.verdict for r in rows} <= {"allow", "block"} and [r.verdict for r in rows[:4]] == ["block", "block", "allow", "allow"]


def test_page_layout():
    page = """<head><title>no</title><body><h1>Hi &amp; ho</h1><p>One<p>two <b>bold</b><br>line<ul><li>a<li>b<ol start=3><li>x</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>pear<td>12</table><div hidden>no</div><i style="display: none">no</i><pre> a  b\n  c</pre>end"""
    assert render.page_text(page) == "Hi & ho\n\nOne\n\ntwo bold\nline\n\n- a\n- b\n\n  3. x\n\nName | Qty\npear | 12\n\n a  b\n  c\n\nend"
    assert render.page_text(None) == render.page_text("") == ""
    assert render.page_text("<div>" * 5000 + "deep") == "deep"


def test_untidy_pages_keep_their_text():
    assert render.page_text('<li class="a"">One</li><li class="a"">Two</li>') == "One\nTwo"
    assert render.page_text("""<p title='a > b' id = "x>y" lang=a"b>One</p><p class="open>Two</p>""") == "One\n\nTwo"
    for start in ("Hello ", "<strong>Hello</strong> ", "<em>Hello</em> ", "<font size=2>Hello "):
        assert render.page_text(f"<html><head><title>no</title>\n<meta name=x>{start}<b>you</b><p>there") == "Hello you\n\nthere"
    assert render.page_text("<head><title>no</title><style>no</style></head>Hello") == "Hello"


def test_cells_over_several_columns_and_rows_keep_their_neighbours_in_line():
    page = "<table><tr><th colspan=2>Name<th>Qty<tr><td rowspan=2>pear<td>red<td>12<tr><td>green<td>7<tr><td>fig<td colspan=99999>none</table>"
    assert render.page_text(page) == "Name |       | Qty\npear | red   | 12\n     | green | 7\nfig  | none"


@pytest.mark.parametrize("part", ["text <a ", "<div>x ", "<td>c ", "x <!-- y ", "<a x=' ", "</ ", "<li>x", "x <!x "])
def test_untidy_pages_take_time_in_line_with_their_length(part):
    def seconds(size):
        began = time.process_time()
        render.page_text("<body>" + part * (size // len(part)))
        return time.process_time() - began

    assert seconds(400_000) < 8 * seconds(100_000) + 0.5


def test_pipeline_drops_texts_in_no_known_language(spark, sf001):
    clean = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("text").rlike(r"\p{L}"))
    # Texts made up for this test, in scripts that no labelled document uses, and one without a letter.
    other = ["Это простой русский текст о погоде и городах. " * 5, "这是一个关于天气和城市的简单中文文本。" * 5, "12 + 3"]
    docs = clean.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(other)], "doc_id bigint, text string"), allowMissingColumns=True)
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    assert kept.where("doc_id < 0").isEmpty() and kept.count() == clean.count()
    unlabelled = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), sf001)
    assert {r.doc_id for r in unlabelled.where("doc_id < 0").collect()} == {-1, -2} and unlabelled.count() == clean.count() + 2


def test_pipeline_keeps_one_row_of_each_text(spark, sf001):
    t, u, v = (" ".join(f"{name}{i}" for i in range(30)) for name in "tuv")
    rows = [(5, t), (3, t), (3, t), (5, u), (None, t), (None, v), (None, v), (8, None), (8, None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), sf001).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, t), (5, u), (None, v), (8, None), (8, None)]))


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and after.count() >= 0.8 * docs.count()
    assert corpus_pipeline.STAGES[4][1](spark, docs, sf001).where("length > 2048").isEmpty()


def test_pipeline_removes_secrets_but_keeps_links(spark, sf001):
    # Texts and credentials made up for this test.
    text = "See commit 0123456789abcdef0123 at https://example.com/docs/page or write to ann@example.com."
    secret = "login: ann password=hunter22 at https://example.com/in"
    docs = spark.createDataFrame([(1, text, 0), (2, secret, 0)], "doc_id bigint, text string, n_chars bigint")
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_secrets(spark, docs, sf001).collect()}
    assert kept == {1: text.replace("0123456789abcdef0123", "[removed]"), 2: "login: ann [removed] at https://example.com/in"}


def test_pipeline_mixes_by_row_and_takes_any_further_column(spark, sf001):
    extra = ["_text", "_id", "_row", "row", "Row_", "key", "times", "turn", "whole", "lettered", "digest", "size", "taken", "component_id"]
    rows = [(None if i < 300 else i, f"The word and a number {i} of the text with more of it for you", "en", "abc"[min(i // 300, 2)], 50) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").withColumns({c: F.lit("x") for c in extra})
    counts = {r.source: r.n for r in corpus_pipeline.mixed(spark, docs, sf001).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 150, "b": 300, "c": 450}
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and after.where("_text = 'x' and row = 'x'").count() > 0


def test_texts_reach_the_tokenizer_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    packing.token_pieces(docs, tokenizer_path(), 2048)
    sizes = docs.mapInPandas(lambda batches: (b[["doc_id"]].assign(size=b["text"].str.len().sum())[:1] for b in batches), "doc_id bigint, size bigint")
    assert sizes.agg(F.max("size")).first()[0] < 5_000_000
