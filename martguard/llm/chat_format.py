r"""Conversations as training text with a loss mask over what the assistant says.

A turn of the user is ``[INST]text[/INST]``, one of the assistant ``<s>text</s>`` and any other
``[ROLE]role[TEXT]text[/ROLE]``. A control string inside a text gets a backslash after its
bracket (``<\s>``), and one that has backslashes there gets one more, so that reading it back is exact.

A conversation is rendered whole and encoded once, with the offset of every token. The
control strings are tokens of their own, so no token reaches across the edge of a
text, and a binary search in the sorted spans of the turns tells which tokens carry loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from martguard.session import read_table

VOCABULARY = "byte_bpe_50k.json"
CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
INSIDE = r"(/?s>|/?INST\]|/?ROLE\]|TEXT\])"
PLAIN = re.compile(rf"([<\[])(\\*){INSIDE}")
ESCAPED = re.compile(rf"([<\[])\\(\\*){INSIDE}")
TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/ROLE\]", re.S
)


def escape(text: str) -> str:
    """The text with its control strings defused."""
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text as it was before ``escape``."""
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted conversation, and where each text of the assistant begins and ends in it."""
    out, edges, at = [], [], 0
    for role, text in turns:
        text = escape(text)
        if role == "assistant":
            edges += [at + 3, at + 3 + len(text)]
            out.append(f"<s>{text}</s>")
        elif role == "user":
            out.append(f"[INST]{text}[/INST]")
        else:
            out.append(f"[ROLE]{escape(role)}[TEXT]{text}[/ROLE]")
        at += len(out[-1])
    return "".join(out), edges


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for found in TURN.finditer(formatted):
        name = "role" if found.lastgroup == "text" else found.lastgroup
        role = unescape(found["role"]) if name == "role" else name
        turns.append((role, unescape(found["text"] if name == "role" else found[name])))
    return turns


@lru_cache(maxsize=1)
def load_tokenizer(path_or_json: str) -> Tokenizer:
    """The tokenizer with the control strings as tokens of their own."""
    tokenizer = Tokenizer.from_str(path_or_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(c, normalized=False) for c in CONTROLS])
    return tokenizer


def token_mask(starts: np.ndarray, ends: np.ndarray, edges: list[int]) -> np.ndarray:
    """Which tokens lie in a text of the assistant, given the sorted edges of these texts."""
    inside = np.searchsorted(np.array(edges, np.int64), starts, "right")
    return (inside % 2 == 1) & (ends > starts)


def loss_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, each character once, as it was before escaping."""
    spans: list[list[int]] = []
    for a, b in zip(starts[mask].tolist(), ends[mask].tolist(), strict=True):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return "".join(unescape(formatted[a:b]) for a, b in spans)


FORMATTED = "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>, starts array<int>, ends array<int>"


def format_conversations(conversations: DataFrame, definition: str) -> DataFrame:
    """``conv_id, formatted, ids, loss_mask, starts, ends``: one row for each conversation.

    ``conversations`` has ``conv_id, turn, role, text``, one row a turn; ``definition`` is a tokenizer
    in JSON. NULL roles and texts are empty, turns without a number come first, and turns with the same
    number are ordered by role and text; repeated rows are repeated turns.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
                text, edges = render([(t["role"], t["text"]) for t in turns.as_py()])
                found = tokenizer.encode(text, add_special_tokens=False)
                at = np.array(found.offsets, np.int32).reshape(-1, 2)
                mask = token_mask(at[:, 0], at[:, 1], edges)
                row = [conv_id.as_py()], [text], [found.ids], [mask], [at[:, 0]], [at[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds, strict=True)], names)

    kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = [part.split(" ")[0] for part in FORMATTED.split(", ")]
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(formatted, FORMATTED)


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, and the text under the loss mask, as digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, mask, starts, ends in zip(
                *(batch.column(c) for c in ("conv_id", "formatted", "loss_mask", "starts", "ends")), strict=True
            ):
                text = text.as_py()
                turns = read_back(text)
                spans = (x.values.to_numpy(zero_copy_only=False) for x in (starts, ends, mask))
                loss = loss_text(text, *spans)
                rows.append(
                    {
                        "conv_id": conv_id.as_py(),
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                        "loss_chars": len(loss),
                        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                        "formatted_chars": len(text),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def conversation_digests(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """Format all conversations with the vocabulary in ``folder`` (default: TOKENIZER_DIR) and read them back."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return digests(format_conversations(conversations, file.read()))


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every formatted conversation."""
    return conversation_digests(read_table(spark, sf_dir, "conversations"))
