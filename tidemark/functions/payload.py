"""Decoding JSON message payloads under strict JSON.

A payload is parsed once into a VARIANT.  The parser stops after the first
value, so the payload is wrapped in an array that ends with the payload's own
hash: text after the object, or a second object, keeps the hash from being read
back.  Single quotes, truncation, arrays and the literal `null` are corrupt too.  Fields are looked up by exact (case-sensitive) name: strings come
back unescaped, numbers and booleans as their JSON text, and absent or JSON
null members as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, carriage return, line feed.
JSON_WHITESPACE = " \t\r\n"

# The next number outside of any string, after what stands between it and the one before.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(value: Column | str) -> Column:
    """The payload without surrounding JSON white space."""
    return F.btrim(_col(value), F.lit(JSON_WHITESPACE))


def is_blank(stripped_text: Column) -> Column:
    """True for a null payload or one of white space only (given its stripped text)."""
    return stripped_text.isNull() | (stripped_text == "")


def parse(value: Column | str) -> Column:
    """VARIANT of a payload, null when it is not exactly one valid JSON value."""
    mark = F.xxhash64(_col(value)).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(value), F.lit(',"'), mark, F.lit('"]')))

    def payload(w: Column) -> Column:
        return F.when(F.try_variant_get(w, "$[1]", "string") == mark, F.try_variant_get(w, "$[0]", "variant"))

    # A lambda's argument is computed once, so the payload is parsed once.
    return F.get(F.transform(F.array(wrapped), payload), F.lit(0))


def is_object(stripped_text: Column, parsed: Column) -> Column:
    """True when the payload is exactly one JSON object."""
    return parsed.isNotNull() & stripped_text.startswith("{") & stripped_text.endswith("}")


def field(parsed: Column, name: str, value: Column | str) -> Column:
    """Top-level member `name` as a string (null if absent or JSON null).

    A VARIANT keeps a number's value but not its spelling (`1.50`, `1e3`), so a
    payload whose member is a number is parsed again with its numbers in quotes.
    """
    member = F.try_variant_get(parsed, f"$.{name}", "variant")
    quoted = F.try_parse_json(F.regexp_replace(_col(value), F.lit(BARE_NUMBER), F.lit('$1"$2"')))
    is_number = json_type(F.schema_of_variant(member)) == "number"
    return F.when(is_number, F.try_variant_get(quoted, f"$.{name}", "string")).otherwise(F.try_variant_get(parsed, f"$.{name}", "string"))


def json_type(schema: Column) -> Column:
    """Map a `schema_of_variant` text to a JSON type name."""
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )
