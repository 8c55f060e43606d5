"""Texts that differ by a few edits, found without comparing all pairs.

If two texts are at most ``edits`` insertions, deletions or replacements
apart and one of them is cut into ``edits + 1`` pieces, at least one piece
stands unchanged in the other, moved by no more than ``edits`` places. Pairs
are therefore found by an equality join on pieces, and only those are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Piece k of a text of length l begins at k * l div n and ends before (k + 1) * l div n.
_OWN_PIECES = """
transform(sequence(0, {e}), k -> named_struct(
  'size', length({t}), 'place', k,
  'piece', substring({t}, k * length({t}) div {n} + 1, (k + 1) * length({t}) div {n} - k * length({t}) div {n})))
"""
_PIECES_OF_OTHERS = """
array_distinct(filter(flatten(flatten(
  transform(sequence(greatest(length({t}) - {e}, 0), length({t}) + {e}), l ->
    transform(sequence(0, {e}), k ->
      transform(sequence(-{e}, {e}), moved -> named_struct(
        'size', l, 'place', k,
        'piece', CASE WHEN k * l div {n} + moved >= 0 AND (k + 1) * l div {n} + moved <= length({t})
                 THEN substring({t}, k * l div {n} + moved + 1, (k + 1) * l div {n} - k * l div {n}) END)))))),
  p -> p.piece IS NOT NULL))
"""


def close_texts(texts: DataFrame, known: DataFrame, group: str, text: str, edits: int = 2) -> DataFrame:
    """``group, text, known_text, distance`` for every pair at most ``edits`` edits apart within a group.

    Both inputs have the columns ``group`` and ``text``; repeated rows count
    once and rows with a NULL in either column have no pairs. An edit inserts,
    deletes or replaces one character (a code point).
    """
    words = {"t": f"`{text}`", "e": edits, "n": edits + 1}
    own = texts.select(group, text).distinct().select(group, text, F.expr(f"inline({_PIECES_OF_OTHERS.format(**words)})"))
    other = known.select(group, text).distinct().select(
        group, F.col(text).alias("known_text"), F.expr(f"inline({_OWN_PIECES.format(**words)})")
    )
    distance = F.levenshtein(text, "known_text", edits)
    pairs = own.join(other, [group, "size", "place", "piece"]).where(distance >= 0)
    return pairs.select(group, text, "known_text").distinct().withColumn("distance", distance)
