"""Split one raw CSV line into fields with native Spark expressions.

The feeds are read line by line (one row per physical line) so the scan stays
splittable at any size. Each line is split the way a tolerant CSV reader with
these settings does it:

* comma separator, ``"`` as the quote character, a doubled ``""`` inside a
  quoted field is one quote;
* spaces right after a comma (or at the start of the line) are skipped;
* text that follows a closing quote up to the next comma is appended to the
  field, and a quote inside an unquoted field is an ordinary character;
* a quoted field that never closes runs to the end of the line.

``split_fields`` returns the raw tokens (one per field, quotes still in place)
and ``field`` unquotes the one token a job needs, so long lines are only
scanned once and only the used fields are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinegrain.functions.text import strip_space

# One field: optional leading spaces, then a quoted token (body with doubled
# quotes, optionally closed and followed by literal text) or an unquoted run.
# The body's loops are possessive: they never step back, so a cell with very
# many quotes needs no stack in the regex engine.
_FIELD = r',(?: *)("[^"]*+(?:""[^"]*+)*+(?:"[^,]*)?|[^,]*)'
_QUOTED_BODY = r'^"([^"]*+(?:""[^"]*+)*+)'
_QUOTED_TAIL = r'^"[^"]*+(?:""[^"]*+)*+"(.*)$'

# Python-style integer text: optional sign, digits, single underscores between digits.
_INTEGER = r'^[+-]?[0-9](?:_?[0-9])*$'


def split_fields(line: Column) -> Column:
    """Array of raw field tokens of a CSV line (quotes not yet removed)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(token: Column) -> Column:
    """The value of one raw token: quoted tokens lose their quotes, doubled
    quotes become one and text after the closing quote is appended."""
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, "(?s)" + _QUOTED_TAIL, 1)
    return F.when(token.startswith('"'), F.concat(body, tail)).otherwise(token)


def field(tokens: Column, position: int) -> Column:
    """Value of the field at 1-based ``position``; null when the line is shorter."""
    return unquote(F.try_element_at(tokens, F.lit(position)))


def is_integer_text(text: Column) -> Column:
    """True when the trimmed text is an integer literal (sign and digit
    grouping underscores allowed) that a bigint can hold."""
    return integer_value(text).isNotNull()


def integer_value(text: Column) -> Column:
    """The trimmed integer text as bigint; null when it is none or too large."""
    cleaned = F.replace(strip_space(text), F.lit("_"), F.lit(""))
    return F.when(strip_space(text).rlike(_INTEGER), cleaned.try_cast("bigint"))
