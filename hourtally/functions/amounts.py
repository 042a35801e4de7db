"""Money parsing and printing in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourtally.functions.timecols import trim_ws

# Plain decimal text: optional sign, digits, optional fraction.
AMOUNT_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional sign and digits: a 64-bit integer when it fits.
INTEGER_RE = r"^[+-]?[0-9]+\z"


def parse_amount(text: Column) -> Column:
    """Trimmed plain decimal text as DECIMAL(18,2), rounded half-up; null otherwise."""
    t = trim_ws(text)
    return F.when(t.rlike(AMOUNT_RE), t.try_cast("decimal(18,2)"))


def parse_integer(text: Column, trim: bool = True) -> Column:
    """Optional sign and digits as BIGINT; null if not of that form or out of range."""
    t = trim_ws(text) if trim else text
    return F.when(t.rlike(INTEGER_RE), t.try_cast("long"))


def amount_text(amount: Column) -> Column:
    """Plain text with exactly two decimals and a leading '-' for negatives."""
    return amount.cast("decimal(38,2)").cast("string")
