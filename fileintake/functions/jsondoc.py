"""Strict JSON decoding of whole documents with Spark's variant type.

``try_parse_json`` follows RFC 8259 closely (no comments, single quotes, NaN,
trailing commas, duplicate keys or byte-order mark) but accepts trailing text
after the first value.  Wrapping the body as ``[<body>,"<md5 of body>"]``
closes that gap: the wrapper parses to a two-element array whose second item is
the digest only when the body is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(body: Column) -> Column:
    """The decoded variant when ``body`` is one strict JSON text, else NULL."""
    digest = F.md5(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    second = F.try_variant_get(wrapped, "$[1]", "string")
    return F.when(second == digest, F.try_variant_get(wrapped, "$[0]", "variant"))


def type_of(v: Column) -> Column:
    """Variant type name: OBJECT, ARRAY, STRING, BIGINT, BOOLEAN, VOID (JSON null)..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def field(v: Column, key: str) -> Column:
    """The variant at ``key`` of an object; SQL NULL when absent, VOID when JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def elements(v: Column) -> Column:
    """array<variant> of a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_truthy_flag(v: Column) -> Column:
    """True when the flag is present and is neither JSON null nor false."""
    text = F.to_json(v)
    return v.isNotNull() & ~text.isin("null", "false")
