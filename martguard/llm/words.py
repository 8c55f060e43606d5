"""Words of a text column as Spark expressions; a word is a run without space, tab or line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column | str) -> Column:
    """The words of a whole text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE), "")
