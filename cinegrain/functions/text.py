"""Text clean-up: Unicode trimming, blank-to-null and repair of UTF-8 text that
was mis-decoded as Windows-1252 or Latin-1 ("cafÃ©" -> "café").

The repair is exact and conservative. A text is rewritten only when it holds
a non-ASCII character, every character maps to a single Windows-1252 byte
(Latin-1 for characters Windows-1252 cannot encode), and the bytes form
valid UTF-8; then the bytes decoded as UTF-8 replace the text. Correct text
(``café``, ``日本``) and text that mixes good and broken accents stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinegrain.functions.literals import let


def _windows_1252_specials() -> tuple[str, str]:
    """Characters that Windows-1252 places in bytes 0x80-0x9F, paired with the
    Latin-1 character of the same byte, derived from Python's codec tables."""
    specials, latin1 = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        specials.append(char)
        latin1.append(chr(byte))
    return "".join(specials), "".join(latin1)


_CP1252_CHARS, _LATIN1_CHARS = _windows_1252_specials()


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break space included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def blank_to_null(text: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    return let(strip_space(text), lambda stripped: F.when(F.length(stripped) > 0, stripped))


def repair_mojibake(text: Column) -> Column:
    """Undo UTF-8 text decoded as Windows-1252/Latin-1 when that is provable."""
    def decoded(chars: Column) -> Column:
        return F.when(~chars.rlike("[^\\x00-\\xFF]"), F.encode(chars, "ISO-8859-1").cast("string"))

    as_bytes_chars = F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, _CP1252_CHARS, _LATIN1_CHARS))
    return let(let(as_bytes_chars, decoded), lambda found: F.when(F.is_valid_utf8(found), found).otherwise(text))


def repair_text(text: Column) -> Column:
    """Trim, turn blanks into null and repair mis-decoded characters.

    Most texts are ASCII without outer spaces and pass as they are."""
    plain = ((F.octet_length(text) == F.length(text))
             & (F.substring(text, 1, 1) > " ") & (F.substring(text, -1, 1) > " "))
    return F.when(plain, text).otherwise(let(blank_to_null(text), repair_mojibake))
