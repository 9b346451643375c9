"""Encodings of text attributes into model inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price levels of the place-search service and their ordinal codes, cheapest first.
PRICE_LEVEL_CODES = {
    "PRICE_LEVEL_FREE": 0.0,
    "PRICE_LEVEL_INEXPENSIVE": 1.0,
    "PRICE_LEVEL_MODERATE": 2.0,
    "PRICE_LEVEL_EXPENSIVE": 3.0,
    "PRICE_LEVEL_VERY_EXPENSIVE": 4.0,
}
PRICE_LEVEL_DEFAULT = 1.0


def price_level_encoded(price_level: Column) -> Column:
    """0..4 for the five known levels; anything else, or null, gives 1."""
    pairs = []
    for k, v in PRICE_LEVEL_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), price_level), F.lit(PRICE_LEVEL_DEFAULT)).cast("double")


def lenient_double(c: Column) -> Column:
    """Text or number to double; junk, NaN and null become null."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d), d)


def log1p0(c: Column) -> Column:
    """ln(1 + x)."""
    return F.log1p(c.cast("double"))
