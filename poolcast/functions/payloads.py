"""Typed extraction from per-match result documents (JSON text).

The body is parsed once into a VARIANT, so malformed, truncated and error
documents never fail a batch: `try_parse_json` gives null for text that is
not JSON, and the type checks below tell a usable document (an object with a
string `status` and an object `score`) from an error body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY = "empty"
UNPARSABLE = "unparsable"
INCOMPLETE = "incomplete"


def parsed(body: Column) -> Column:
    """The one JSON value that `body` holds; null if it is not JSON or something follows the value.

    The parser ignores what follows a complete value. So the body is parsed
    inside brackets and inside braces: text that closes one of them early is
    no value inside the other.
    """
    values = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    alone = F.try_variant_get(values, "$[1]", "variant").isNull() & named.isNotNull()
    return F.when(alone, F.try_variant_get(values, "$[0]", "variant"))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_usable(v: Column) -> Column:
    """True for an object with a string status and an object score."""
    ok = (_type_of(v, "$.status") == "STRING") & _type_of(v, "$.score").startswith("OBJECT")
    return F.coalesce(ok, F.lit(False))


def field(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def unusable_reason(body: Column, v: Column) -> Column:
    """Why a document is unusable: empty, unparsable or incomplete; null if usable."""
    return (F.when(body.isNull() | (body == ""), F.lit(EMPTY))
            .when(v.isNull(), F.lit(UNPARSABLE))
            .when(~is_usable(v), F.lit(INCOMPLETE)))
