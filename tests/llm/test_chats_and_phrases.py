"""Conversation repair, chat rendering and collocations on small rows made up for these tests."""

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from domainlens.llm import chat_log, collocations
from domainlens.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

TURNS = "conv_id bigint, turn bigint, role string, text string, step string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def shortest_repair(symbols):
    """Cheapest edits by searching all repairs in order of cost, then of their letters."""
    turns = [symbols[i : i + 2] for i in range(0, len(symbols), 2)]
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, audit, at, last = heapq.heappop(todo)
        if at == len(turns) and last in ("", "a"):
            return audit, cost
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in "ua":
            if (last, role) in NEXT:
                heapq.heappush(todo, (cost + 5, audit + "I", at, role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(todo, (cost + 2, audit + "D", at + 1, last))
            if fault not in "bd":
                extra = 5 * (fault == "t")
                if (last, role) in NEXT:
                    heapq.heappush(todo, (cost + extra, audit + "K", at + 1, role))
                for other in "ua":
                    if (last, other) in NEXT:
                        heapq.heappush(todo, (cost + extra + 1, audit + "R", at + 1, other))


def test_cheapest_edits_match_a_search():
    chance = random.Random(4)
    for _ in range(3000):
        symbols = "".join((chance.choice("suuaa-") + chance.choice("----tbd")) * chance.choice((1, 1, 1, 2, 5)) for _ in range(chance.randint(0, 7)))
        assert cheapest_edits(symbols) == shortest_repair(symbols), symbols


def test_long_runs_are_crossed_in_few_steps():
    edits, cost = cheapest_edits("u-" * 1_000_003)
    assert (edits.count("D"), edits.count("K"), edits.count("R"), cost) == (1, 500_001, 500_001, 500_003)
    assert cheapest_edits("u-" * 1000) == shortest_repair("u-" * 1000)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, None, "system", "Be brief.", "x"), (1, 4, "assistant", "Fine.", "x"), (1, 1, "user", "Hello!", "x"), (1, 4, "assistant", "Fine.", "x"),
        (2, 0, None, None, "x"), (2, 1, "user", " \n\t", "x"),
        (None, 0, "user", "Why?", "x"), (None, 1, "assistant", "Because ", "x"),
        (3, None, "tool", "Done.", "x"), (3, None, "tool", "Also done. ", "x"),
    ]
    report = {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert tuple(report[1])[1:] == (2, 0, 1, 0, 1, 2, "KKKD", "system:Be brief.\nuser:Hello!\nassistant:Fine.")
    assert tuple(report[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", "")
    assert tuple(report[None])[1:] == (0, 0, 0, 1, 0, 4, "DD", "")
    assert tuple(report[3])[1:] == (0, 0, 0, 0, 1, 2, "RR", "user:Also done. \nassistant:Done.")
    empty = spark.createDataFrame([], TURNS)
    assert repair_report(repair_conversations(empty)).count() == 0


def test_a_lone_turn_is_deleted_rather_than_given_a_partner(spark):
    rows = [(1, 1, "user", "So?", ""), (2, 1, "assistant", "Yes.", "")]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.edit, r.cost, r.text) for r in edits] == [("D", 2, None)] * 2


def test_log_is_folded_into_final_messages(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 2, 1, None, "user", "lo"), (1, 3, 2, "delta", "assistant", "Wrong"), (1, 9, 3, "delta", "user", "Bye"),
        (1, 4, 2, "regenerate", "assistant", None), (1, 5, 2, "delta", "assistant", "Ri"), (1, 6, 2, "delta", "assistant", "ght"), (1, 6, 2, "delta", "assistant", "ght"),
        (1, 10, 1, "edit", "user", "Good day"), (1, 11, 1, "delta", "user", "!"), (2, 1, None, "delta", None, None), (None, 1, 1, "delta", "user", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, seq bigint, message bigint, event string, role string, text string")
    folded = sorted(map(str, (tuple(r) for r in chat_log.fold_events(events).collect())))
    want = [(1, 1, "user", "Good day!"), (1, 3, "assistant", "Right"), (1, 9, "user", "Bye"), (2, 1, "", ""), (None, 1, "user", "x")]
    assert folded == sorted(map(str, want))
    assert chat_log.render_conversations(chat_log.fold_events(events.limit(0))).count() == 0


@pytest.mark.parametrize("end", ["", "\\", "<", "["])
def test_any_text_survives_the_template(spark, end):
    chance = random.Random(7)
    marks = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|", "$1", "\n", "é", "\U0001f600"]
    rows = [(i % 9, i, chance.choice(["user", "assistant", chance.choice(marks)]), "".join(chance.choices(marks, k=chance.randint(0, 8))) + end) for i in range(300)]
    rendered = chat_log.render_conversations(spark.createDataFrame(rows, "conv_id bigint, place bigint, role string, text string"))
    read = rendered.select("conv_id", "formatted", chat_log.read_turns("formatted").alias("turns"), chat_log.trained_text("segments").alias("loss")).collect()
    for r in read:
        want = [(role, text) for conv, _, role, text in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.loss == "".join(text for role, text in want if role == "assistant")
        assert r.formatted.count("<|") == 3 * len(want) and "</s>" not in r.formatted and "[INST]" not in r.formatted


def all_collocations(rows, least, percent, top):
    """The same report from counters over all phrases."""
    f, n, found, inside = Counter(), Counter(), defaultdict(list), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    for p, b in frequent.items():
        parts = [(p[0], *p[i:j]) for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1]
        inside.update(q for q in parts if 100 * b >= percent * frequent[q])
    for p, a in frequent.items():
        if p not in inside:
            cuts = [(f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((g, i, p.decode(), -a, x, y, n[g], -s) for g, all_ in found.items() for i, (s, a, p, x, y) in enumerate(sorted(all_)[:top], 1))


def test_collocations_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 3000)
    chance = random.Random(1)
    words = ["The", "the", "a", "big", "RED", "fox", "été", "É", "ran off", "x-1", "\U0001f600"]
    rows = [(chance.choice(["en", "fr", None]), chance.choice(" .,\n\t").join("  ".join(chance.choices(words, k=chance.randint(0, 6))) for _ in range(9))) for _ in range(400)]
    rows += [("en", "New York City. Hall of fame")] * 40 + [("en", None), ("en", ""), (None, " .\t"), ("de", "of the the the the " * 5000)]
    table = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(3)
    for least, percent, top in ((30, 80, 2000), (5, 60, 40)):
        got = sorted(map(tuple, collocations.collocations(table, least, percent, top).collect()))
        assert got == all_collocations(rows, least, percent, top) and len(got) > 40
    assert collocations.collocations(table.limit(0)).count() == 0


def test_repair_works_where_the_package_is_missing():
    """Executors have no copy of the package."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    from domainlens.llm.conversation_repair import cheapest_edits

    code = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('uuauaa'))"
    done = subprocess.run([sys.executable, "-P", "-c", code], input=cloudpickle.dumps(cheapest_edits), capture_output=True, cwd="/", env={}, timeout=60)
    assert done.stdout.decode().strip() == str(cheapest_edits("uuauaa")), done.stderr
