"""Normalization of the raw, hand-typed fields of the source exports.

Labels arrive in any case, padded with spaces, tabs or no-break spaces, sometimes in full-width
letters or as unknown words. A label is accepted when, trimmed of those three white-space
characters and compared without case, it equals one of the canonical spellings; it is then
written in that spelling. Anything else becomes null. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the exports pad fields with: space, tab and no-break space.
PAD_CHARS = " \t\u00a0"

# Canonical spellings of the customer labels.
GENDERS = ("M", "F")
LOCATIONS = ("North", "South", "East", "West", "Central")
MEMBERSHIP_LEVELS = ("Bronze", "Silver", "Gold", "Platinum")

# Canonical spellings of the purchase labels.
PRODUCT_CATEGORIES = ("Electronics", "Clothing", "Food", "Books", "Sports", "Home", "Beauty", "Toys")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Cash")

# Membership tiers from lowest to highest, for upgrade/downgrade direction.
MEMBERSHIP_ORDER = ("Bronze", "Silver", "Gold", "Platinum")

# Accepted age range, inclusive.
MIN_AGE = 18
MAX_AGE = 120

# Earliest accepted registration or purchase date.
MIN_VALID_DATE = "2000-01-01"


def strip_pad(c: Column | str) -> Column:
    """Remove leading and trailing space, tab and no-break space."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(PAD_CHARS))


def repaired_spelling(c: Column | str) -> Column:
    """A label with full-width characters as ordinary ones and any run of white space as one space."""
    full_width = "".join(map(chr, range(0xFF01, 0xFF5F))) + "\u3000"
    ordinary = "".join(map(chr, range(0x21, 0x7F))) + " "
    return F.regexp_replace(F.translate(c, full_width, ordinary), f"[{PAD_CHARS}]+", " ")


def canonical_label(c: Column | str, allowed: Sequence[str]) -> Column:
    """Map a raw label to its canonical spelling, or null when it matches none.

    The comparison is on the trimmed, lower-cased text; inner spacing must match exactly. The
    lookup is one map access, so the trimmed key is computed once per row.
    """
    lookup = F.create_map(*[F.lit(x) for v in allowed for x in (v.lower(), v)])
    return lookup[F.lower(strip_pad(c))]


def normalize_customer_id(c: Column | str) -> Column:
    """Trim the pad characters and upper-case; empty results become null."""
    v = F.upper(strip_pad(c))
    return F.when(F.length(v) > 0, v)


def valid_age(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.between(MIN_AGE, MAX_AGE), col)


def valid_registration_date(c: Column | str, as_of: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.between(F.lit(MIN_VALID_DATE).cast("date"), F.lit(as_of).cast("date")), col)
