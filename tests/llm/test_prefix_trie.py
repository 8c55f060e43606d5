"""The tree of conversation beginnings against a plain tree of tuples, on made-up chat turns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest

from martguard.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(rows: list[tuple]) -> set[tuple]:
    own: dict[int, list] = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    ends: dict[tuple, list] = {}
    members: dict[tuple, list] = {}
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        ends.setdefault(whole, []).append(c)
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append(c)
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * words
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children.get(n, 0), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
        for n, m in members.items()
    }


def found(spark, rows: list[tuple], folder) -> set[tuple]:
    spark.createDataFrame(rows, TURNS).write.parquet(f"{folder}/conversations.parquet")
    result = [tuple(r) for r in conversation_trie(spark, str(folder)).collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_nodes_equal_a_plain_tree(spark, tmp_path):
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["a b", "b", " c\td e"]), "x") for c in range(90) for t in range(c % 7)]
    rows += [(100, t, "user", f"turn {t}", None) for t in range(150)] + [(117, t, "user", f"turn {t}", None) for t in range(140)]
    rows += [(c, None, None, None, None) for c in (3, 3, 200)] + [(5, 1, "user", "tie"), (5, 1, "assistant", "tie")] * 2 + [(None, 1, "user", "lost")]
    rows = [(*r, None)[:5] for r in rows]
    assert found(spark, rows, tmp_path) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(7, 0, "user", "only turn", None)], [(None, 0, "user", "x", None)]])
def test_small_tables(spark, tmp_path, rows):
    assert found(spark, rows, tmp_path) == plain(rows)


def test_given_conversations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert {tuple(r) for r in conversation_trie(spark, folder).collect()} == plain(rows)
