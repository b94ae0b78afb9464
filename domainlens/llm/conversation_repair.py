"""Cheapest repair of the turn structure of conversations.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. Every turn is kept (free), given the role
user or assistant (1) or deleted (2), and turns without text may be inserted
anywhere (5). Blank and repeated turns have to go; a turn that breaks off
without a sentence end costs 5 more when it stays.

What a turn may do to the structure depends only on its role and its fault, so
equal neighbours form a run. A run's effect on the cheapest cost is a min-plus
matrix over four states; its powers of two are computed once and kept, and a
run of any length is crossed in a few steps. The edits are then unrolled from
the costs, block by block.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
WHITE_SPACE = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
# Which state a turn of each role leads to; a missing state means that it may not stand there.
FOLLOWING = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEXT_ROLE = {0: "user", 1: "user", 2: "assistant", 3: "user"}
# Cheapest way to end in each state, by inserted turns.
ENDING = (0, 2 * INSERT, INSERT, 0)
LEGAL_PAIRS = frozenset(["su", "ua", "au"])

Costs = tuple[int, int, int, int]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order, without insertions: letter, cost and new state.

    A symbol is a role initial (``-`` for any other role) and a fault initial
    (``-`` for none).
    """
    role, fault = symbol
    yield "D", DELETE, state
    if fault in "bd":
        return
    extra = BROKEN_OFF if fault == "t" else 0
    if state in FOLLOWING.get(role, ()):
        yield "K", extra, FOLLOWING[role][state]
    yield "R", RETYPE + extra, FOLLOWING[NEXT_ROLE[state][0]][state]


def remembered(most: int):
    """Keep up to ``most`` results of a function, then start anew. Unlike the standard caches it travels to workers."""

    def wrap(work: Callable) -> Callable:
        known: dict[tuple, object] = {}

        def ask(*args):
            if args not in known:
                result = work(*args)
                if len(known) >= most:
                    known.clear()
                known[args] = result
            return known[args]

        return ask

    return wrap


@remembered(4096)
def _power(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Cheapest cost from state to state over ``2 ** power`` equal turns, insertions before them included."""
    if power:
        half = _power(symbol, power - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in range(4)) for j in range(4)) for i in range(4))
    rows = []
    for start in range(4):
        best, state, spent = [float("inf")] * 4, start, 0
        for _ in range(3):
            for _, cost, after in _choices(symbol, state):
                best[after] = min(best[after], spent + cost)
            state, spent = FOLLOWING[NEXT_ROLE[state][0]][state], spent + INSERT
        rows.append(tuple(best))
    return tuple(rows)


@remembered(65536)
def _before(symbol: str, power: int, after: Costs) -> tuple[Costs, int]:
    """Costs to the end from before ``2 ** power`` turns: relative to the least one, and that one."""
    costs = [min(step + rest for step, rest in zip(row, after)) for row in _power(symbol, power)]
    least = min(costs)
    return tuple(int(c - least) for c in costs), int(least)


@remembered(65536)
def _unroll(symbol: str, power: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of ``2 ** power`` equal turns, of equal ones the first by alphabet, and the state they lead to."""
    if power:
        first, state = _unroll(symbol, power - 1, state, _before(symbol, power - 1, after)[0])
        last, state = _unroll(symbol, power - 1, state, after)
        return first + last, state
    before, least = _before(symbol, 0, after)
    letters = ""
    while True:
        options = [(letter, cost + after[new], new) for letter, cost, new in _choices(symbol, state)]
        inserted = FOLLOWING[NEXT_ROLE[state][0]][state]
        options.append(("I", INSERT + before[inserted] + least, inserted))
        letter, _, state = min(o for o in options if o[1] == before[state] + least)
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: str) -> tuple[str, int]:
    """Edits and cost for a conversation given as two letters per turn (see ``_choices``)."""
    pairs = (symbols[i : i + 2] for i in range(0, len(symbols), 2))
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in itertools.groupby(pairs)]
    blocks = [(symbol, power) for symbol, count in runs for power in range(count.bit_length()) if count >> power & 1]
    after, total, behind = ENDING, 0, []
    for symbol, power in reversed(blocks):
        behind.append(after)
        after, least = _before(symbol, power, after)
        total += least
    state, edits = 0, []
    total += after[0]
    for symbol, power in blocks:
        letters, state = _unroll(symbol, power, state, behind.pop())
        edits.append(letters)
    return "".join(edits) + "I" * (ENDING[state] // INSERT), total


def _with_faults(rows: DataFrame) -> DataFrame:
    """Number each conversation's turns and name the first fault of each; one shuffle serves both windows."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    fault = (
        F.when(bare == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.repartition("conv_id").withColumn("fault", fault).withColumn("place", F.row_number().over(order).cast("bigint"))


STEPS = "conv_id {id}, step bigint, edit string, cost bigint, turn bigint, new_turn boolean, fault string, illegal boolean, role string, text string"


class _Conversation:
    """Walks through one conversation twice: first the structure alone, then the edits with the texts."""

    def __init__(self) -> None:
        self.symbols: list[str] = []
        self.edits: str | None = None
        self.at = self.state = self.steps = 0
        self.last: tuple | None = None

    def look(self, role: str, fault: str | None) -> None:
        initial = role[:1] if role[:1] in FOLLOWING else "-"
        self.symbols.append(initial + (fault or "-")[0])

    def inserted(self) -> Iterator[tuple]:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            role = NEXT_ROLE[self.state]
            self.state = FOLLOWING[role[0]][self.state]
            self.at, self.steps = self.at + 1, self.steps + 1
            yield self.steps, "I", INSERT, None, False, None, False, role, ""

    def edit(self, turn: int | None, role: str, fault: str | None, text: str) -> Iterator[tuple]:
        if self.edits is None:
            self.edits, _ = cheapest_edits("".join(self.symbols))
            self.symbols.clear()
        yield from self.inserted()
        letter = self.edits[self.at]
        self.at, self.steps = self.at + 1, self.steps + 1
        illegal = self.last is not None and self.last[1][:1] + role[:1] not in LEGAL_PAIRS
        new_turn = turn is not None and (self.last is None or self.last[0] != turn)
        self.last = (turn, role)
        cost = {"D": DELETE, "K": 0, "R": RETYPE}[letter] + (BROKEN_OFF if fault == "truncated" and letter != "D" else 0)
        if letter == "D":
            role = text = None
        else:
            role = NEXT_ROLE[self.state] if letter == "R" else role
            self.state = FOLLOWING[role[0]][self.state]
        yield self.steps, letter, cost, turn, new_turn, fault, illegal, role, text


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound at least cost, with the repaired turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored. Turns are taken by ``turn`` (nulls first), then by role and
    text. A turn's fault is ``blank`` (only white space), else ``duplicate``
    (role and text as in an earlier turn), else ``truncated`` (no sentence end).
    Of equally cheap repairs the one whose edits come first by alphabet is taken.

    Returns one row per edit, numbered by ``step`` within its conversation:
    ``edit`` (``K``eep, ``R``etype, ``D``elete, ``I``nsert), its ``cost``, the
    old turn's ``turn`` (and whether that number is new), ``fault`` and whether
    its role may not follow the one before (``illegal``), and the new ``role``
    and ``text``, null for a deleted turn. A null role or text counts as one
    space; turns with a null ``conv_id`` form a conversation of their own; an
    empty table gives no rows.

    A conversation's turns pass through one task in order, twice: the first
    time without texts. That task keeps two letters for each turn, no texts.
    """
    space = F.lit(" ")
    plain = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    looks = F.explode(F.array(F.struct(F.lit(False).alias("edits"), F.lit("").alias("text")), F.struct(F.lit(True).alias("edits"), F.col("text").alias("text"))))
    twice = _with_faults(plain).select("conv_id", "place", "turn", "role", "fault", looks.alias("look")).select("conv_id", "look.edits", "place", "turn", "role", "fault", "look.text")
    schema = STEPS.format(id=turns.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, talk, types = None, None, None
        for batch in batches:
            types = types or [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.bool_(), pa.string(), pa.string()]
            steps = []
            for conv, edits, _, turn, role, fault, text in zip(*(column.to_pylist() for column in batch.columns)):
                if talk is None or conv != current:
                    if talk is not None:
                        steps += [(current, *step) for step in talk.inserted()]
                    current, talk = conv, _Conversation()
                if edits:
                    steps += [(conv, *step) for step in talk.edit(turn, role, fault, text)]
                else:
                    talk.look(role, fault)
            if steps:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps), types)], names)
        if talk is not None and (rest := [(current, *step) for step in talk.inserted()]):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rest), types)], names)

    return twice.sortWithinPartitions("conv_id", "edits", "place").mapInArrow(run, schema)


def in_order(value: Column, step: Column | str = "step") -> Column:
    """Aggregate: all values of a group in the order of their steps."""
    return F.transform(F.array_sort(F.collect_list(F.struct(step, value.alias("value")))), lambda x: x["value"])


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``.

    ``gaps`` counts the numbers missing between the first and the last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by fault and
    ``illegal`` the turns whose role may not follow the one before; ``cost`` and
    ``audit`` state the repair; ``repaired`` holds its turns as ``role:text``
    lines.
    """
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - F.count_if("new_turn")
    return edits.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
        *faults,
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(in_order(F.col("edit")), "").alias("audit"),
        F.array_join(in_order(F.concat("role", F.lit(":"), "text")), "\n").alias("repaired"),
    )
