"""Text helpers: Unicode white space stripping and address lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space: ASCII tab to
# carriage return, the four information separators, space, next line, no-break
# space, ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic
# space.
SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_space(text) -> Column:
    """Remove leading and trailing white space (Unicode aware, like ``str.strip``)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def clean_text(text) -> Column:
    """One space for each run of white space, and none at the ends."""
    t = F.col(text) if isinstance(text, str) else text
    return F.btrim(F.regexp_replace(t, f"{SPACE_CLASS}+", " "))


def split_addresses(text) -> Column:
    """Split a comma-separated address text into clean addresses.

    Each piece is stripped of surrounding white space and empty pieces are
    dropped; order and case are kept and ``;`` does not split.
    """
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(t, ",", -1), lambda p: strip_space(p))
    return F.filter(pieces, lambda p: p != F.lit(""))
