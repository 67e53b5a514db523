"""Date text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless the text is exactly a valid date.

    Leading or trailing white space, a time part, other layouts
    (``05.01.2026``) and impossible days (``2026-02-30``) give null.
    """
    t = F.col(text) if isinstance(text, str) else text
    shaped = (F.length(t) == 10) & t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(t, "yyyy-MM-dd"))
