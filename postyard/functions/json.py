"""JSON objects carried as text, so unknown keys and key order survive.

Validation and typed field access go through the VARIANT type (parsed in the JVM);
re-serialisation is done on the text itself, because VARIANT re-orders keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal (possessive, so long strings cannot overflow the regex stack),
# or a run of insignificant whitespace between tokens.
_STRING_OR_SPACE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]+'

# A \uXXXX escape for a code point above U+007F (surrogate halves included) that is not
# itself escaped, or a literal non-ASCII code point.
_NON_ASCII_OR_ESCAPE = (r"(?<!\\)((?:\\\\)*)\\u(?:00[89A-Fa-f][0-9A-Fa-f]"
                        r"|0[1-9A-Fa-f][0-9A-Fa-f]{2}|[1-9A-Fa-f][0-9A-Fa-f]{3})|[^\x00-\x7F]")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def compact_json(col: Column) -> Column:
    """Drop whitespace outside string literals; keys keep their order."""
    return F.regexp_replace(col, _STRING_OR_SPACE, "$1")


def json_strip_non_ascii(col: Column) -> Column:
    """Delete code points above U+007F from a JSON text, whether written literally or
    as \\u escapes."""
    return F.regexp_replace(col, _NON_ASCII_OR_ESCAPE, "$1")


def json_or_empty(col: Column) -> Column:
    """Compact JSON text, ``'{}'`` when NULL."""
    return F.coalesce(compact_json(col), F.lit("{}"))


def parse(col: Column) -> Column:
    """VARIANT of the text, NULL when it is not valid JSON. The parser stops after the
    first value, so text behind it only shows once the text stands in an array and in an
    object: nothing but a single value is valid in both."""
    in_array = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(col))


def is_json_object(col: Column) -> Column:
    """True when the text parses as a JSON object (false for NULL)."""
    return F.coalesce(F.schema_of_variant(parse(col)).startswith("OBJECT<"), F.lit(False))


def _field(variant: Column, key: str) -> Column:
    return F.variant_get(variant, f"$.{key}", "variant")


def json_int(variant: Column, key: str, sql_type: str = "bigint") -> Column:
    """Value at ``key`` when it is a JSON integer (no fraction or exponent) that fits
    ``sql_type``; NULL for text such as "8", fractions, null or a missing key."""
    value = _field(variant, key)
    return F.when(F.schema_of_variant(value).isin(*_INTEGER_TYPES),
                  F.try_variant_get(variant, f"$.{key}", sql_type))


def json_whole(variant: Column, key: str) -> Column:
    """Value at ``key`` when it is a JSON integer of up to 38 digits, as DECIMAL(38,0)."""
    kind = F.schema_of_variant(_field(variant, key))
    beyond_bigint = kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    return F.when(kind.isin(*_INTEGER_TYPES) | beyond_bigint, F.try_variant_get(variant, f"$.{key}", "decimal(38,0)"))


def json_text(variant: Column, key: str) -> Column:
    """Value at ``key`` when it is a JSON string, else NULL."""
    value = _field(variant, key)
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(variant, f"$.{key}", "string"))


def json_digits_or_int(variant: Column, key: str) -> Column:
    """A cursor-like id: JSON text of 1 to 19 digits, or a JSON integer, as BIGINT
    within the signed 64-bit range; NULL otherwise."""
    text = json_text(variant, key)
    from_text = F.when(text.rlike(r"^[0-9]{1,19}\z"), text.try_cast("bigint"))
    return F.coalesce(json_int(variant, key, "bigint"), from_text)
