"""Boolean flags written as text (``True``, ``FALSE``, `` true``, ``yes``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinegrain.functions.text import strip_space


def loose_flag(raw: Column) -> Column:
    """True only when the text, upper-cased, is exactly ``TRUE``; else false."""
    return F.coalesce(F.upper(raw) == "TRUE", F.lit(False))


def strict_flag(raw: Column) -> Column:
    """``TRUE``/``FALSE`` in any case after trimming; anything else null."""
    text = F.upper(strip_space(raw))
    return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False))
