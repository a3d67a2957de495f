"""Decoding of stream payloads: base64 text holding a UTF-8 JSON message.

All checks are native expressions: a strict base64 check (after removing
line breaks, which encoders insert into long output), UTF-8 validation of
the decoded bytes, and JSON parsing into a VARIANT, from which typed fields
are read with ``try_variant_get`` so a missing or unconvertible field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base64 characters and at most two of padding; the length tells whether groups of four are whole.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*+={0,2}\z"

MISSING = "missing"
BAD_BASE64 = "bad_base64"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_breaks(data) -> Column:
    return F.replace(F.replace(_col(data), F.lit("\n"), F.lit("")), F.lit("\r"), F.lit(""))


def is_base64(clean) -> Column:
    """True for whole groups of four base64 characters, of which the last may be padded."""
    clean = _col(clean)
    return (F.octet_length(clean) % 4 == 0) & clean.rlike(BASE64_PATTERN)


def decoded_bytes(clean) -> Column:
    """The bytes of a base64 text without line breaks, NULL when it isn't one."""
    clean = _col(clean)
    return F.when(is_base64(clean), F.try_to_binary(clean, F.lit("base64")))


def utf8_text(raw) -> Column:
    """Bytes as text, NULL when they are not UTF-8."""
    text = _col(raw).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decoded_text(data) -> Column:
    """The UTF-8 text inside a base64 payload, NULL when either step fails."""
    return utf8_text(decoded_bytes(strip_line_breaks(data)))


def parsed(data) -> Column:
    """The payload as a VARIANT, NULL when it is not base64 of UTF-8 JSON."""
    text = decoded_text(data)
    return only_value(text, parsed_pair(text))


def parsed_pair(text) -> Column:
    """A text parsed as the first of two array elements, the other being its checksum."""
    text = _col(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def only_value(text, pair) -> Column:
    """The value that a text consists of, given its parsed pair.

    The parser ignores what follows a complete value, but only a text that is one
    value leaves the checksum in second place.
    """
    return F.when(F.try_variant_get(_col(pair), "$[1]", "string") == F.md5(_col(text)),
                  F.variant_get(_col(pair), "$[0]", "variant"))


def _is_object(v: Column, path: str = "$") -> Column:
    # Only an object can be read as a struct, and one without fields copies nothing.
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def message_ok(v: Column, parts=("data", "metadata")) -> Column:
    """True when the message is an object whose ``parts`` are objects."""
    ok = _is_object(v)
    for p in parts:
        ok = ok & _is_object(v, f"$.{p}")
    return ok


def failure_reason(data, v: Column) -> Column:
    """Why a payload cannot be decoded (NULL when it can)."""
    d = _col(data)
    clean = strip_line_breaks(d)
    raw = F.try_to_binary(clean, F.lit("base64"))
    return (F.when(v.isNotNull(), F.when(~message_ok(v), F.lit(NOT_OBJECT)))
            .when(d.isNull() | (d == ""), F.lit(MISSING))
            .when(~is_base64(clean) | raw.isNull(), F.lit(BAD_BASE64))
            .otherwise(F.lit(BAD_JSON)))


def field(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def iso_timestamp(v: Column, path: str) -> Column:
    """An ISO text field read as a zone-less timestamp to the microsecond."""
    return field(v, path).try_cast("timestamp_ntz")
