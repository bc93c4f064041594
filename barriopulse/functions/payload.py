"""Decoding and encoding of the JSON ping payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.schemas import PAYLOAD_COLUMNS, PAYLOAD_SCHEMA


# A coordinate written as text. The JSON reader would take "NaN" and "Infinity" in quotes for numbers.
_QUOTED_COORDINATE = r'("(?:latitude|longitude)"\s*:\s*)"(?:[^"\\]|\\.)*"'


def decoded_payload(value: Column | str = "value") -> Column:
    """Struct of the seven payload fields parsed from a UTF-8 JSON message.

    Bytes that are not valid UTF-8 give a null struct (the JSON reader would
    otherwise substitute replacement characters); malformed JSON, arrays and
    scalars give null fields. A field of the wrong JSON type is null on its own.

    The JSON reader stops after the first object. Reading the message as the one
    element of an array also rejects whatever follows that object.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    listed = F.concat(F.lit("["), F.regexp_replace(text, _QUOTED_COORDINATE, "$1null"), F.lit("]"))
    parsed = F.from_json(listed, T.ArrayType(PAYLOAD_SCHEMA), {"allowSingleQuotes": "false"})
    whole = F.is_valid_utf8(text) & text.rlike(r"(?s)^\s*\{.*\}\s*\z")
    return F.when(whole, F.get(F.get(F.filter(F.array(parsed), lambda found: F.size(found) == 1), 0), 0))


def payload_fields(struct_col: str = "payload") -> list[Column]:
    return [F.col(f"{struct_col}.{name}").alias(name) for name in PAYLOAD_COLUMNS]


def encoded_payload(*fields: str) -> Column:
    """UTF-8 JSON bytes of a ping; null fields are left out of the object."""
    names = fields or PAYLOAD_COLUMNS
    return F.encode(F.to_json(F.struct(*[F.col(n) for n in names])), "UTF-8")
