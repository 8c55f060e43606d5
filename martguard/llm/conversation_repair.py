"""The cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation begins with at most one system turn, and then user and
assistant take turns. Turns can be kept, given another role, deleted, or
inserted without text, each at a cost.

What a turn allows depends only on its role and its fault, so a conversation
is a short string of symbols, and many conversations share parts of it. A
grammar names the most frequent pairs of neighbouring symbols, then pairs of those names, and so
on. For each name one matrix says what its turns cost from every state of the
role order to every other, and with which edits; it is the min-plus product of the
matrices of its two parts. Conversations are priced by the names they consist of.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martguard.llm.ordered_digests import ordered_digests
from martguard.llm.scratch import Scratch

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

#: Costs of an edit; a turn that is cut off and stays costs ``CUT_OFF`` on top.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# States of the role order: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
COMPLETE = (0, 3)

#: Names the grammar may define. It bounds what every task holds; more names would only save repeated work.
MOST_NAMES = 256
FIRST_NAME = 0x100


class Edits:
    """A sequence of edits (K, R, D, I) as a rope: joining two takes no copy."""

    __slots__ = ("left", "right", "text", "size", "mark")
    BASE, PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self, text: str = "", left: Edits | None = None, right: Edits | None = None):
        self.text, self.left, self.right = text, left, right
        if left is None:
            self.size, self.mark = len(text), reduce(lambda m, c: (m * self.BASE + ord(c)) % self.PRIME, text, 0)
        else:
            self.size = left.size + right.size
            self.mark = (left.mark * pow(self.BASE, right.size, self.PRIME) + right.mark) % self.PRIME

    def __add__(self, other: Edits) -> Edits:
        if not self.size or not other.size:
            return self if self.size else other
        return Edits(left=self, right=other)

    def __lt__(self, other: Edits) -> bool:
        """ASCII order; equal stretches are passed over by their marks."""
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a.size == b.size and a.mark == b.mark:
                continue
            if a.left is not None and (a.size >= b.size or b.left is None):
                mine += [a.right, a.left]
                others.append(b)
            elif b.left is not None:
                others += [b.right, b.left]
                mine.append(a)
            else:
                common = min(a.size, b.size)
                if a.text[:common] != b.text[:common]:
                    return a.text < b.text
                if a.size > common:
                    mine.append(Edits(a.text[common:]))
                if b.size > common:
                    others.append(Edits(b.text[common:]))
        return bool(others)

    def __str__(self) -> str:
        parts, open_ = [], [self]
        while open_:
            part = open_.pop()
            if part.left is None:
                parts.append(part.text)
            else:
                open_ += [part.right, part.left]
        return "".join(parts)


Way = tuple[int, Edits]
#: The cheapest way from a state to another; of equally cheap ones the first in ASCII order. Missing: impossible.
Matrix = dict[tuple[int, int], Way]


def cheapest(ways: Iterator[tuple[tuple[int, int], Way]]) -> Matrix:
    best: Matrix = {}
    for place, way in ways:
        if place not in best or way < best[place]:
            best[place] = way
    return best


def product(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: first ``a``, then ``b``."""
    # Equally cheap edits of the same turns never begin with one another, so the order survives joining.
    return cheapest(
        ((i, k), (cost + more, edits + further)) for (i, j), (cost, edits) in a.items() for (s, k), (more, further) in b.items() if s == j
    )


def insertions() -> Matrix:
    """Any number of inserted turns, none included."""
    one = {(i, NEXT[r][i]): (INSERT, Edits("I")) for r in "ua" for i in NEXT[r]}
    none = {(i, i): (0, Edits()) for i in STATES}
    return cheapest((place, way) for m in (none, one, product(one, one)) for place, way in m.items())


def turn_matrix(symbol: str) -> Matrix:
    """What one turn allows, with insertions before it.

    ``symbol`` is the initial of the turn's role (``o`` for other roles), upper-case if the turn is cut
    off, or ``x`` for a turn that has to go.
    """
    ways = [((i, i), (DELETE, Edits("D"))) for i in STATES]
    if symbol != "x":
        more = CUT_OFF if symbol.isupper() else 0
        ways += [((i, j), (more, Edits("K"))) for i, j in NEXT.get(symbol.lower(), {}).items()]
        ways += [((i, NEXT[r][i]), (RELABEL + more, Edits("R"))) for r in "ua" for i in NEXT[r]]
    return product(insertions(), cheapest(iter(ways)))


@lru_cache(maxsize=1)
def matrices(grammar: tuple[str, ...]) -> dict[str, Matrix]:
    """The matrix of every symbol and of every name, from short to long."""
    known = {s: turn_matrix(s) for s in "suaoSUAOx"}
    for k, pair in enumerate(grammar):
        known[chr(FIRST_NAME + k)] = product(known[pair[0]], known[pair[1]])
    return known


@lru_cache(maxsize=1 << 14)
def cheapest_edits(names: str, grammar: tuple[str, ...]) -> tuple[int, str]:
    """Cost and edits of the best repair of a conversation written in names of the grammar."""
    ways: Matrix = {(0, 0): (0, Edits())}
    for name in names:
        ways = product(ways, matrices(grammar)[name])
    ways = product(ways, insertions())
    cost, edits = min(ways[0, state] for state in COMPLETE if (0, state) in ways)
    return cost, str(edits)


def renamed(symbols: Column | str, grammar: list[str]) -> Column:
    """A string of symbols with all pairs of the grammar replaced by their names, in the order of the grammar."""
    column = F.col(symbols) if isinstance(symbols, str) else symbols
    for k, pair in enumerate(grammar):
        column = F.replace(column, F.lit(pair), F.lit(chr(FIRST_NAME + k)))
    return column


def frequent_pairs(forms: DataFrame) -> list[str]:
    """A grammar for ``symbols, times``: again and again the most frequent pairs of neighbours get names.

    Each round names several pairs without a common symbol, and stops when a new name would stand for less than a
    thousandth of all symbols.
    """
    grammar: list[str] = []
    while len(grammar) < MOST_NAMES:
        now = forms.select(renamed("symbols", grammar).alias("symbols"), "times")
        places = F.sequence(F.lit(1), F.length("symbols") - 1)
        pairs = now.where(F.length("symbols") > 1).select(
            F.explode(F.transform(places, lambda i: F.col("symbols").substr(i, F.lit(2)))).alias("pair"), "times"
        )
        # Pairs are made of known symbols and names, so their number is bounded.
        counts = pairs.groupBy("pair").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "pair").collect()
        least = max(2, sum(r["times"] for r in counts) // 1000)
        used: set[str] = set()
        for row in counts:
            if row["times"] >= least and not used & set(row["pair"]) and len(grammar) < MOST_NAMES:
                used |= set(row["pair"])
                grammar.append(row["pair"])
        if not used:
            return grammar
    return grammar


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place, fault, symbol, misplaced`` for every turn, by place from 1.

    ``fault`` is the first of blank, duplicate and truncated that holds, else NULL. ``misplaced`` says that
    the turn before must not be followed by this role.
    """
    read = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    numbered = [F.col("turn").asc_nulls_first(), "role", "text"]
    order = Window.partitionBy("conv_id").orderBy(*numbered)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    fault = F.when(ended == "", "blank").when(F.col("again"), "duplicate").when(~F.right(ended, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    pair = F.concat(F.lag(initial).over(order), initial)
    placed = read.withColumn("again", again).select(
        "conv_id", "turn", "role", "text", F.row_number().over(order).alias("place"), fault.alias("fault"),
        kind.alias("kind"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
    )
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("kind")).otherwise(F.col("kind"))
    return placed.select("conv_id", "turn", "role", "text", "place", "fault", symbol.alias("symbol"), "misplaced")


def planned(batches: Iterator[pa.RecordBatch], grammar: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """``conv_id, cost, audit`` of conversations with their ``names``."""
    for batch in batches:
        found = [cheapest_edits(names, grammar) for names in batch.column("names").to_pylist()]
        costs, audits = (pa.array([f[k] for f in found], kind) for k, kind in ((0, pa.int64()), (1, pa.string())))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id").cast(pa.int64()), costs, audits], ["conv_id", "cost", "audit"])


def repair_plans(scratch: Scratch, marked: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps``, the number of each fault, ``illegal`` neighbours, ``cost`` and ``audit``.

    ``gaps`` counts the turn numbers missing between the first and the last.
    """
    faults = (F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated"))
    # One letter a turn comes together here, never the texts.
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda t: t["symbol"])
    conversations = scratch.keep(marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *faults, F.count_if("misplaced").alias("illegal"), F.array_join(letters, "").alias("symbols"),
    ))
    forms = scratch.keep(conversations.groupBy("symbols").agg(F.count("*").alias("times")))
    grammar = frequent_pairs(forms)
    plans = conversations.select("conv_id", renamed("symbols", grammar).alias("names")).mapInArrow(
        lambda batches: planned(batches, tuple(grammar)), "conv_id long, cost long, audit string"
    )
    return scratch.keep(conversations.drop("symbols").join(plans, "conv_id"))


def edit_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv_id, place, position, edit, new_role`` for every turn that a repair leaves; inserted ones have no place."""
    for batch in batches:
        audits = batch.column("audit").to_pylist()
        edits = np.frombuffer("".join(audits).encode(), "S1")
        owner = np.repeat(np.arange(len(audits)), [len(a) for a in audits])
        turns = np.cumsum(edits != b"I")
        stays = np.flatnonzero(edits != b"D")
        left, owner = edits[stays], owner[stays]
        first = np.searchsorted(owner, np.arange(len(audits) + 1))
        before = np.cumsum([0] + [len(a) - a.count("I") for a in audits])
        # The last turn is the assistant's, and the roles alternate before it.
        role = np.where((first[owner + 1] - np.arange(len(left))) % 2 == 1, "assistant", "user")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(owner)),
                pa.array((turns[stays] - before[owner]).astype(np.int32), mask=left == b"I"),
                pa.array((np.arange(len(left)) - first[owner]).astype(np.int32)),
                pa.array(left.astype(str).tolist(), pa.string()),
                pa.array(role.tolist(), pa.string()),
            ],
            ["conv_id", "place", "position", "edit", "new_role"],
        )


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, edit``: the turns of all conversations after their repair."""
    edits = plans.select("conv_id", "audit").mapInArrow(
        edit_places, "conv_id long, place int, position int, edit string, new_role string"
    )
    there = edits.where("place IS NOT NULL").join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    kept = there.select(
        "conv_id", "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text", "edit"
    )
    inserted = edits.where("place IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    return kept.unionByName(inserted)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair plan of each conversation and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``. Turns without a number come first,
    turns with the same number stand by role and text, and NULL roles and texts are
    empty. Repeated rows are duplicates; rows without a conversation are left
    out. A conversation that loses all its turns has a plan but no turns.
    """
    scratch = Scratch(turns.sparkSession, "conversation_repair")
    marked = scratch.keep(marked_turns(turns))
    plans = repair_plans(scratch, marked)
    return plans, repaired_turns(marked, plans)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every ``conv_id`` of ``conversations`` with its repair plan and a digest of the repaired ``role:text`` lines.

    A conversation without rows in ``turns`` has nothing to repair.
    """
    plans, repaired = repair_conversations(turns)
    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    digests = ordered_digests(lines, ["conv_id"], "position", "line", "\n", "repaired_sha256")
    every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return every.join(plans, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
