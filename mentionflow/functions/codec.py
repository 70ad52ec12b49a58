"""JSON message codec: encode records to UTF-8 JSON bytes, decode them back.

Decoding never fails on a bad record. A value counts as decodable only when
it is valid UTF-8 holding one complete JSON object; anything else (null,
empty, truncated, an array, a bare literal, invalid bytes) decodes to a
record of nulls and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from mentionflow import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value) -> Column:
    """Message bytes read as text (no validation)."""
    return _col(value).cast("string")


# Field of the element that is read after a value, to see where the value ends.
_END = "_mf_end"
# Single quotes, NaN and infinities aren't JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strict_object(value, fields: list[StructField]) -> Column:
    """``fields`` of binary ``value``, null unless it is valid UTF-8 holding one
    JSON object.

    Spark's readers stop at the end of the first value. So the text is read as
    the first of two elements of a list, in one pass: whatever follows an object
    makes the list malformed, longer, or end before the second element.
    """
    text = value_text(value)
    element = StructType([*fields, StructField(_END, IntegerType())])
    pair = F.from_json(
        F.concat(F.lit('{"v":['), text, F.lit(f',{{"{_END}":1}}]}}')),
        StructType([StructField("v", ArrayType(element))]),
        _STRICT,
    )["v"]
    whole = lambda v: (F.size(v) == 2) & (v[1][_END] == 1)
    # The list of one binds the parsed value, so that it is parsed once.
    found = F.get(F.transform(F.array(pair), lambda v: F.when(whole(v), v[0])), F.lit(0))
    return F.when(F.is_valid_utf8(text), found)


def is_json_object(value) -> Column:
    """True when binary ``value`` is valid UTF-8 holding one JSON object; never null."""
    return _strict_object(value, []).isNotNull()


def decode_struct(value, schema: StructType) -> Column:
    """Decode binary JSON ``value`` into a struct of ``schema``.

    Undecodable values give null; a field of the wrong type or out of range is
    null on its own. The struct has one more field, of no meaning.
    """
    return _strict_object(value, schema.fields)


RECORD = "_mf_record"


def _wire(fields=None) -> StructType:
    if fields is None:
        return schemas.MENTION_WIRE
    return StructType([f for f in schemas.MENTION_WIRE.fields if f.name in set(fields)])


def with_mention_record(df: DataFrame, value: str = "value", fields=None) -> DataFrame:
    """Add struct column ``_mf_record``: the mention record decoded once per row.

    With ``fields``, only those record fields are decoded; skipping long
    text such as the body makes decoding cheaper.
    """
    return df.withColumn(RECORD, decode_struct(value, _wire(fields)))


def mention_fields(record: str = RECORD, fields=None) -> list[Column]:
    """Columns of a decoded mention record (``fields`` of it when given).

    ``created_utc`` is the JSON number without its fraction, so both
    ``1730000000`` and ``1730000000.0`` give 1730000000.
    """
    cols = []
    for field in _wire(fields).fields:
        c = F.col(f"{record}.{field.name}")
        if field.name == "created_utc":
            c = c.try_cast("bigint")
        cols.append(c.alias(field.name))
    return cols


def encode_json(*cols) -> Column:
    """UTF-8 JSON bytes of an object holding ``cols``, nulls written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


JSON = "_mf_json"
JSON_TEXTS = "_mf_json_texts"

# The next number outside of strings, after all that stands before it.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def with_json(df: DataFrame, value: str = "value") -> DataFrame:
    """Add column ``_mf_json``: the value parsed once into a VARIANT, null when
    it is not one well-formed JSON object.

    A VARIANT keeps what a number is worth, not how it was written. So values
    with a number in a field are parsed once more into ``_mf_json_texts``, where
    every number is a string.
    """
    parsed = df.withColumn(JSON, F.try_parse_json(F.when(is_json_object(value), value_text(value))))
    quoted = F.regexp_replace(value_text(value), _NUMBER, '$1"$2"')
    some = F.col(JSON).isNotNull() & value_text(value).rlike(r":\s*-?[0-9]")
    return parsed.withColumn(JSON_TEXTS, F.try_parse_json(F.when(some, quoted)))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def _is_number(name: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(F.col(JSON), _path(name), "variant"))
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def json_field(name: str) -> Column:
    """A top-level field of a parsed value as text: strings unescaped, numbers
    as written (``0.50``, ``1e-3``), objects and arrays as JSON; absent or JSON
    null gives null."""
    text = lambda parsed: F.try_variant_get(F.col(parsed), _path(name), "string")
    return F.when(_is_number(name), text(JSON_TEXTS)).otherwise(text(JSON)).alias(name)


def json_number(name: str) -> Column:
    """A top-level field as a double when it holds a JSON number; null when it
    is absent, JSON null or of another type (a quoted number included)."""
    return F.when(_is_number(name), F.try_variant_get(F.col(JSON), _path(name), "double")).alias(name)


def is_string_field(name: str) -> Column:
    """True when the top-level field is present and holds a JSON string."""
    sub = F.try_variant_get(F.col(JSON), _path(name), "variant")
    return F.coalesce(F.schema_of_variant(sub) == F.lit("STRING"), F.lit(False))
