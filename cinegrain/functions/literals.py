"""Decode Python-literal text (``[{'id': 1, 'name': "it's"}]``) with Spark's
JSON reader.

Spark's JSON reader already accepts single-quoted strings, so the cell is
only rewritten outside string tokens: ``None``/``True``/``False`` become
JSON words, JSON's own words make the text unreadable as they do in Python,
and trailing commas before ``]`` or ``}`` go away. Inside string
tokens ``\\xNN`` escapes become ``\\u00NN``, and a backslash that starts no
escape stays one; other escapes are read by the parser itself. Words inside strings (``'None left'``) are never
touched, because the cell is first cut into string and non-string tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# A quoted string in either quote style (backslash escapes inside), a run of
# text without quotes, or a stray quote character.
# Possessive loops keep long strings off the regex engine's stack.
_STRING = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
_TOKEN = "(" + _STRING + r"""|[^'"]+|['"])"""

# Innermost brace pair: the unit of salvage for tolerant member recovery.
_INNERMOST_DICT = r"(\{[^{}]*\})"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}


def _rewrite_token(token: Column) -> Column:
    # Most tokens need no change; cheap guards keep the regex rewrites for
    # the few that do.
    is_string = token.startswith("'") | token.startswith('"')
    # An escape starts at a backslash after an even number of others.
    escapes = F.regexp_replace(token, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    escapes = F.regexp_replace(escapes, r"""(?<!\\)((?:\\\\)*+)\\(?![\\'"bfnrtu])""", r"$1\\\\")
    string_token = F.when(token.contains("\\"), escapes)
    bare = F.regexp_replace(token, r"\b(null|true|false)\b", "?")
    bare = F.regexp_replace(bare, r"\bNone\b", "null")
    bare = F.regexp_replace(bare, r"\bTrue\b", "true")
    bare = F.regexp_replace(bare, r"\bFalse\b", "false")
    bare = F.regexp_replace(bare, r",(\s*[\]}])", "$1")
    needs_rewrite = token.rlike(r"None|True|False|null|true|false|,\s*[\]}]")
    return (F.when(is_string, F.coalesce(string_token, token))
            .when(needs_rewrite, bare)
            .otherwise(token))


# Text that may need more than ``None`` replaced, and ``None`` outside of strings:
# each match goes on where the last one ended and passes over whole tokens.
_UNUSUAL = r"\\|True|False|null|true|false|,\s*[\]}]"
_BARE_NONE = r"\G((?:" + _STRING + r"""|[^'"N]++|N(?!one\b)|(?<=\w)N|['"])*+)None\b"""


def literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text into text Spark's JSON reader accepts.

    Most texts need no change or only another word for ``None``, so only the
    others are cut into tokens."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 1)
    return (F.when(text.rlike(_UNUSUAL), F.array_join(F.transform(tokens, _rewrite_token), ""))
            .when(text.contains("None"), F.regexp_replace(text, _BARE_NONE, "$1null"))
            .otherwise(text))


_CORRUPT = "_unreadable"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside higher-order functions Spark evaluates expressions without common
    subexpression elimination, so an expression used several times would be
    recomputed each time; binding it to a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _flagged(schema: StructType) -> tuple[StructType, dict]:
    flagged = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType())])
    return flagged, dict(JSON_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)


def _readable(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def decode_literal(text: Column, schema: DataType) -> Column:
    """Typed value of a whole Python-literal cell; null when it is unreadable.

    The text is read as the only element of a list, so anything that follows
    the literal makes the cell unreadable.
    """
    wrapped = F.concat(F.lit("["), let(text, literal_to_json), F.lit("]"))
    return let(F.from_json(wrapped, ArrayType(schema), JSON_OPTIONS),
               lambda found: F.when(F.size(found) == 1, F.get(found, 0)))


def has_bare_value(text: Column, key: str) -> Column:
    """Whether ``key`` is followed by anything but a string somewhere in the text."""
    quoted = [f"'{key}'", f'"{key}"']
    return let(F.regexp_extract_all(text, F.lit(_TOKEN), 1), lambda tokens: F.exists(
        F.transform(tokens, lambda token, i: token.isin(quoted)
                    & F.coalesce(F.get(tokens, i + 1).rlike(r"^\s*:\s*\S"), F.lit(False))), lambda bare: bare))


def innermost_dicts(text: Column) -> Column:
    """Every innermost ``{...}`` piece of the text, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_INNERMOST_DICT), 1)


def recover_members(text: Column, member_schema: StructType) -> Column:
    """Members of a possibly broken list cell, each salvaged on its own.

    Pieces that do not read as a dict are skipped, so one broken member does
    not lose the rest; an empty or missing cell gives an empty array. Each
    piece is parsed exactly once. A field of another type than the schema's
    is converted if its text allows it and null otherwise.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in member_schema.fields])
    flagged, options = _flagged(as_text)
    parsed = F.transform(innermost_dicts(text),
                         lambda piece: F.from_json(literal_to_json(piece), flagged, options))
    return F.transform(F.filter(parsed, _readable), lambda member: F.struct(
        *[_typed(member[f.name], f.dataType).alias(f.name) for f in member_schema.fields]))


def _typed(text: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return text
    return F.regexp_replace(text, r"\.0+$", "").try_cast(kind)
