"""Column expressions used across the package.

All are plain Spark expressions, so they run inside whole-stage codegen and
never ship rows to Python.  They do not depend on the session time zone or
ANSI setting: timestamps are zone-less (``timestamp_ntz``) and anything that
could fail on bad input uses a ``try_`` form.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only timestamp text the exports use: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86_400

# Order statuses dropped from the order fact (exact, case-sensitive text).
EXCLUDED_STATUSES = ("canceled", "unavailable")

# Delivery speed buckets: upper day limits of Fast, Normal and Slow; longer is Very Slow.
SPEED_BUCKETS = ("Fast", "Normal", "Slow", "Very Slow")
SPEED_LIMITS = (7, 14, 21)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Timestamps and day spans
# --------------------------------------------------------------------------


def parse_timestamp(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' to ``timestamp_ntz``; anything else is null.

    Empty strings, other layouts ('2017-01-01', ' 2017-...'), impossible
    dates ('2017-02-30', '0000-00-00 00:00:00') and junk all become null.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_bad_timestamp(c: Column | str) -> Column:
    """True for a non-null text value that does not parse as a timestamp."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def elapsed_days(end: Column, start: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored; negatives kept.

    Two hours before is -1, 7 days 23 hours is 7.  Null if either is null.
    """
    seconds = F.timestamp_diff("SECOND", start, end)
    return floor_div(seconds, F.lit(SECONDS_PER_DAY))


def purchase_calendar(ts: Column, prefix: str = "Purchase_") -> list[Column]:
    """Calendar year, month number, English month name, quarter, ISO week."""
    return [
        F.year(ts).cast("int").alias(f"{prefix}Year"),
        F.month(ts).cast("int").alias(f"{prefix}Month_Num"),
        F.date_format(ts, "MMMM").alias(f"{prefix}Month_Name"),
        F.quarter(ts).cast("int").alias(f"{prefix}Quarter"),
        F.weekofyear(ts).cast("int").alias(f"{prefix}Week"),
    ]


def is_late(delivered: Column, estimated: Column) -> Column:
    """1 when delivered after the estimate, 0 when not, null if either is null."""
    return (delivered > estimated).cast("int")


def speed_bucket(days: Column) -> Column:
    """Fast (<=7, negatives too), Normal (<=14), Slow (<=21), else Very Slow."""
    fast, normal, slow = SPEED_LIMITS
    return (
        F.when(days <= fast, SPEED_BUCKETS[0])
        .when(days <= normal, SPEED_BUCKETS[1])
        .when(days <= slow, SPEED_BUCKETS[2])
        .when(days > slow, SPEED_BUCKETS[3])
    )


def satisfaction_label(score: Column) -> Column:
    """<=2 Negative, 3 Neutral, >=4 Positive, null when the score is null."""
    return (
        F.when(score <= 2, "Negative")
        .when(score == 3, "Neutral")
        .when(score >= 4, "Positive")
    )


def late_label(flag: Column) -> Column:
    return F.when(flag == 0, "On-Time").when(flag == 1, "Late")


def keep_status(status: Column, excluded=EXCLUDED_STATUSES) -> Column:
    """Predicate keeping rows whose status is not an excluded one; null stays."""
    return status.isNull() | ~status.isin(*excluded)


# --------------------------------------------------------------------------
# Exact integer arithmetic and half-to-even rounding
# --------------------------------------------------------------------------


def floor_div(num: Column, den: Column) -> Column:
    """Integer division rounding toward minus infinity (``den`` > 0)."""
    rem = F.pmod(num, den)
    return F.call_function("div", num - rem, den)


def half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, exactly, for integer columns.

    Null when ``den`` is 0 or either side is null.  Works for negative
    numerators and denominators.
    """
    num = F.when(den < 0, -num).otherwise(num)
    den = F.abs(den)
    q = floor_div(num, den)
    twice_rem = F.pmod(num, den) * 2
    return (
        F.when(den == 0, F.lit(None).cast("long"))
        .when(twice_rem > den, q + 1)
        .when((twice_rem == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


def to_units(x: Column, scale: int = 100) -> Column:
    """A decimal amount as an exact integer count of 1/scale units.

    Money with two decimals becomes integer cents; sums of units are exact
    and do not depend on row order or partitioning.
    """
    return F.round(x * scale).cast("long")


def from_units(units: Column, scale: int = 100) -> Column:
    """Integer units back to a double amount (the nearest double)."""
    return units.cast("double") / F.lit(float(scale))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, on its decimal text.

    ``bround`` on a double rounds its binary value; 2.675 is stored just
    below 2.675 and would go down.  Going through the shortest decimal
    representation rounds the number as written.
    """
    return F.bround(x.cast("string").try_cast("decimal(38,12)"), digits).cast("double")


def mean_half_even(total_units: Column, count: Column, units_scale: int, digits: int) -> Column:
    """Mean of integer units rounded half to even to ``digits`` decimals.

    ``total_units`` counts 1/units_scale units; the result is a double.
    """
    out_scale = 10**digits
    if out_scale >= units_scale:
        num = total_units * (out_scale // units_scale)
    else:
        raise ValueError("digits finer than the input units are not exact")
    return from_units(half_even_div(num, count), out_scale)


def ratio_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


# --------------------------------------------------------------------------
# Labels and calendar attributes
# --------------------------------------------------------------------------


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a two-digit month."""
    return F.format_string("%04d-%02d", year, month)


def iso_date(date: Column) -> Column:
    """'2016-09-01'."""
    return F.date_format(date, "yyyy-MM-dd")


def quarter_label(date: Column) -> Column:
    """'Q3 2016'."""
    return F.format_string("Q%d %d", F.quarter(date), F.year(date))


def category_name(english: Column, original: Column, fallback: str = "uncategorized") -> Column:
    """English name, else the original name, else a fixed fallback."""
    return F.coalesce(english, original, F.lit(fallback))


def product_volume(length: Column, height: Column, width: Column) -> Column:
    return length * height * width


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere; null when any coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# --------------------------------------------------------------------------
# Text normal form for place names
# --------------------------------------------------------------------------

# The planes of Unicode that hold letters made of a base letter and marks.
_ACCENTED = range(0x00C0, 0x30000)


@lru_cache(maxsize=1)
def _unaccent_table() -> tuple[str, str]:
    """Characters whose NFD form is one base letter plus combining marks.

    Built from Unicode's own decompositions, so ``translate`` maps each to
    its base letter exactly as NFD followed by dropping marks would.
    """
    src, dst = [], []
    for ch in map(chr, _ACCENTED):
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def normalize_place(c: Column | str) -> Column:
    """Trim, lower-case, decompose and drop combining marks; inner spaces kept.

    'SÃO  X', 'são  x ' and 'sao  x' all become 'sao  x'.
    """
    src, dst = _unaccent_table()
    text = F.lower(F.regexp_replace(_col(c), r"(?U)\A\s+|\s+\z", ""))
    text = F.translate(text, src, dst)
    return F.regexp_replace(text, r"\p{M}+", "")


# --------------------------------------------------------------------------
# Words in any script
# --------------------------------------------------------------------------


def _hangul_letters(syllable: Column) -> Column:
    """The two or three letters that a Korean syllable decomposes into, by Unicode's arithmetic."""
    leads, vowels, tails = ("".join(map(chr, range(a, a + n))) for a, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))
    at = F.ascii(syllable) - 0xAC00
    letter = lambda letters, place: F.substring(F.lit(letters), place, 1)
    tail = at % 28
    return F.concat(
        letter(leads, F.floor(at / 588).cast("int") + 1),
        letter(vowels, F.floor(at % 588 / 28).cast("int") + 1),
        F.when(tail > 0, letter(tails, tail)).otherwise(""),
    )


def letter_runs(c: Column | str) -> Column:
    """The words of a text: lower case, fully decomposed, marks dropped, split at all but letters.

    'NÃO, nao' gives 'nao' twice.
    """
    src, dst = _unaccent_table()
    text = F.regexp_replace(F.translate(F.lower(_col(c)), src, dst), r"\p{M}+", "")
    syllable = lambda ch: F.when(ch.between("가", "힣"), _hangul_letters(ch)).otherwise(ch)
    text = F.when(text.rlike("[가-힣]"), F.array_join(F.transform(F.split(text, ""), syllable), "")).otherwise(text)
    return F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1))
