"""Text helpers: whitespace, HTML escaping, number formatting and JSON values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space, as a regex character class (Java syntax).
WHITE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing Unicode white space (not only spaces)."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def html_escape(c: Column) -> Column:
    """Escape & < > " ' as HTML entities (ampersand first)."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def round_half_away(c: Column, digits: int) -> Column:
    """Decimal rounding, ties away from zero (Spark's ``round``)."""
    return F.round(c, digits)


def fixed_decimals(c: Column, digits: int) -> Column:
    """Text of ``c`` rounded half away from zero to exactly ``digits`` decimals."""
    return F.round(c, digits).cast(f"decimal(38,{digits})").cast("string")


def json_string_field(variant: Column, key: str) -> Column:
    """The value of ``key`` in a parsed JSON object when it is a string, else null."""
    v = F.try_variant_get(variant, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(variant, f"$.{key}", "string"))


def json_number(variant: Column) -> Column:
    """The value as a double if it is a JSON number, else null; digits in quotes are no number."""
    number = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(number, F.try_variant_get(variant, "$", "double"))


def single_json_object(text: Column) -> Column:
    """The parsed value if the whole text is one JSON object, else null.

    The parser stops at the end of the first value.  Inside an array and
    inside an object, anything after that value makes the whole invalid.
    """
    inner = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(text.rlike(r"^[ \t\n\r]*\{") & alone, inner)


def is_single_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object."""
    return single_json_object(text).isNotNull()


def computed_once(table: DataFrame, **columns: Column) -> DataFrame:
    """``table`` with new or replaced columns, each worked out once a row however often later steps use it.

    Spark puts a column's expression into every step that uses the column, so
    a text would be parsed again for each of them.  It keeps generated rows.
    """
    kept = [F.col(f"`{name}`") for name in table.columns if name not in columns]
    return table.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def is_json_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
