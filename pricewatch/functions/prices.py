"""Price parsing, rounding and exact means.

All functions return :class:`pyspark.sql.Column` expressions built from
built-in Spark functions, so they stay inside whole-stage code generation and
never raise on bad text under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A German-format amount: 1 to 3 digits, any number of "." + 3 digit groups,
# then "," and exactly 2 digits (e.g. "1.299,00"). ASCII digits only.
GERMAN_AMOUNT = r"([0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2})"

# What the generic cleaner accepts after deleting currency signs and commas:
# optional ASCII white space, optional sign, digits with optional point and
# fraction or a point with digits, optional exponent, optional white space.
PLAIN_NUMBER = r"^[ \t\n\r\f\x0B]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*$"

# An amount with two decimals after a point or comma, as a whole run of digits and signs.
TWO_DECIMALS = r"(?<![0-9.,])([0-9.,]*[0-9][.,][0-9]{2})(?![0-9.,])"

# Characters the generic cleaner deletes before parsing.
CLEANED_CHARS = "€$,"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def parse_price_de(text) -> Column:
    """First German-format amount anywhere in ``text`` as a double, else null.

    The match is unanchored and signs are ignored: ``"1299,00 €"`` reads 299.0
    and ``"-5,00€"`` reads 5.0.
    """
    t = _col(text)
    amount = F.regexp_extract(t, GERMAN_AMOUNT, 1)
    plain = F.translate(amount, ".,", "X.")
    plain = F.regexp_replace(plain, "X", "")
    return F.when(t.isNotNull() & (amount != ""), plain.cast("double"))


def parse_amount(text) -> Column:
    """First amount with two decimals in ``text``, in English or German format, as ``DECIMAL(18,2)``.

    Amounts are runs of ASCII digits, points and commas. The last sign is the decimal point
    and earlier ones are dropped: ``"€1,299.00"`` and ``"1.299,00 €"`` both read 1299.00.
    Null without such an amount, in dollars, or if it does not fit.
    """
    t = _col(text)
    digits = F.regexp_replace(F.regexp_extract(t, TWO_DECIMALS, 1), "[.,]", "")
    return F.when(~t.contains("$") & (digits != ""), (digits.try_cast("decimal(38,0)") / 100).try_cast("decimal(18,2)"))


def clean_price(text) -> Column:
    """The generic cleaner: delete ``€``, ``$`` and ``,``, then read a plain number.

    Anything that is not a plain decimal or exponent number after the deletion
    (``"EUR 12,99"``, ``"nan"``, ``"inf"``, ``"12d"``, ``"1_000"``) is null, and
    so are non-finite values such as ``"1e999"``.
    """
    t = F.translate(_col(text), CLEANED_CHARS, "")
    stripped = F.regexp_replace(t, r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")
    value = F.when(t.rlike(PLAIN_NUMBER), stripped.try_cast("double"))
    return _finite(value)


def round_price(x) -> Column:
    """Round a double to cents with exact halves to even after scaling by 100.

    ``rint`` rounds half to even, so 0.125 gives 0.12 and 0.545 gives 0.55,
    while 1.015 gives 1.01 because its double lies below the half.
    """
    return F.rint(_col(x) * 100) / 100


def price_cents(price) -> Column:
    """Whole cents of a price with at most two decimals, as a long, exactly.

    Decimal arithmetic throughout: a ``DECIMAL(18,2)`` price times 100 is an
    exact integer, where a detour through doubles would lose cents beyond
    about 15 significant digits. Callers pass decimal prices (the feed's
    column, or doubles already rounded to cents and cast to decimal).
    """
    return (_col(price).cast("decimal(18,2)") * 100).cast("long")


def exact_mean(sum_cents, n) -> Column:
    """The nearest double of ``sum_cents / (100 n)``.

    Both operands are exact integers in double form, so the single IEEE
    division rounds once, correctly; the result never depends on the order in
    which partial sums were combined.
    """
    return _col(sum_cents).cast("double") / (_col(n).cast("double") * F.lit(100.0))


def mean_order(sum_cents, n) -> Column:
    """A value that orders exact means: whole cents, then the rest divided by the count.

    Different means can share the nearest double of :func:`exact_mean` when groups are very
    large; these pairs differ as long as no group has more than 2**26 prices.
    """
    s, cnt = _col(sum_cents).cast("long"), _col(n).cast("long")
    rest = F.pmod(s, cnt)
    whole = F.call_function("div", s - rest, cnt)
    return F.struct(whole.alias("cents"), (rest.cast("double") / cnt.cast("double")).alias("rest"))


def half_even_cents(sum_cents, n) -> Column:
    """Exact mean ``sum_cents / n`` rounded to whole cents, halves to even, in euros.

    Integer arithmetic only: ``r = sum mod n`` (non-negative), ``q = (sum - r) / n``
    and compare ``2r`` with ``n``. The result is the double nearest to the
    rounded cents divided by 100.
    """
    s = _col(sum_cents).cast("long")
    cnt = _col(n).cast("long")
    r = F.pmod(s, cnt)
    # s - r is a multiple of cnt, so the decimal quotient is an exact integer.
    q = ((s - r).cast("decimal(20,0)") / cnt.cast("decimal(20,0)")).cast("long")
    bump = F.when(r * 2 > cnt, F.lit(1)).when(r * 2 == cnt, F.pmod(q, F.lit(2))).otherwise(F.lit(0))
    return (q + bump).cast("double") / F.lit(100.0)


def repr_double(x) -> Column:
    """Shortest decimal text that reads back as the same double, with a fraction.

    ``12.99``, ``1299.0``, ``0.0`` and ``10000000.0``: Java's ``Double.toString``
    already gives the shortest digits; values it writes in exponent form inside
    the plain-decimal range are expanded through an exact decimal cast.
    """
    v = _col(x)
    s = v.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(v.cast("string").try_cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$",
        ".0",
    )
    in_plain_range = (F.abs(v) >= F.lit(1e-4)) & (F.abs(v) < F.lit(1e16))
    return F.when(s.contains("E") & in_plain_range, plain).otherwise(s)
