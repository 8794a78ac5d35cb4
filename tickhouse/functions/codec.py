"""Message codecs: bytes to text, JSON tick values to typed fields and back.

Decoding is strict JSON (no single quotes); bare NaN and Infinity count as
numbers. A field of the wrong kind decodes to null while the other fields
keep their values, and the message is flagged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.functions.clock import iso_utc_text

_CORRUPT = "_corrupt"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_TEXT_FIELDS = [name for name, dtype in schemas.TICK_FIELDS if isinstance(dtype, T.StringType)]
_NUMBER_FIELDS = [name for name in schemas.TICK_NAMES if name not in _TEXT_FIELDS]
_DOUBLE_FIELDS = [name for name, dtype in schemas.TICK_FIELDS if isinstance(dtype, T.DoubleType)]
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Number forms that the parser takes but JSON does not have: a plus sign, -INF.
_LOOSE_NUMBER = r"[:,\[]\s*(?:\+|-INF)"
# A text that closes its wrapper's array and opens another must hold this.
_CLOSED_ARRAY = r'\]\s*,\s*"'
# The field after the text. Its name is drawn anew for each process, so no text can hold it.
_END = "end" + uuid.uuid4().hex
# A non-finite double as Spark's JSON writer quotes it, to be written bare.
_QUOTED_NON_FINITE = '"(' + "|".join(_DOUBLE_FIELDS) + ')":"(NaN|Infinity|-Infinity)"'


def _plain_object(text_fields: list[str], number_fields: list[str]) -> str:
    """Pattern of an object with known fields only: texts without escapes, numbers as JSON has them, or nulls."""
    text = rf'(?:{"|".join(text_fields)})"\s*+:\s*+(?:"[^"\\]*+"|null)'
    number = rf'(?:{"|".join(number_fields)})"\s*+:\s*+(?:{_JSON_NUMBER}|null)'
    pair = rf'\s*+"(?:{text}|{number})\s*+'
    return rf"\A\{{{pair}(?:,{pair}){{0,99}}+\}}\z"


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def key_label(raw_key: Column) -> Column:
    """Readable message key: its text, or 'No Key' when null or empty."""
    text = utf8_text(raw_key)
    return F.when(raw_key.isNull() | (F.length(raw_key) == 0), F.lit("No Key")).otherwise(text)


def one_json_value(text: Column, dtype: T.DataType, text_fields: list[str], number_fields: list[str]) -> Column:
    """Parse a text that must be one strict JSON value and nothing else; read it with ``value_of``.

    The text is parsed as the only element of an array that an end marker
    follows, so text after the value, or a value cut short, loses the marker
    or the element. A text that may have closed the array itself is
    parsed only if the wrapper has no other fields. Numbers in text fields keep their literal text, and quoted
    numbers are no numbers. Project the result once, so the parser runs once.
    A plain object needs none of this care, and one look tells that it is plain.
    """
    literal = F.regexp_replace(
        text, rf'(?<!\\)"({"|".join(text_fields)})"(\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])', '"$1"$2"$3"'
    )
    # A string that starts with a question mark never converts to a number.
    marked = F.regexp_replace(literal, rf'(?<!\\)"({"|".join(number_fields)})"(\s*:\s*)"', '"$1"$2"?')
    loose = text.rlike(_LOOSE_NUMBER) & F.regexp_replace(text, _JSON_STRING, '""').rlike(_LOOSE_NUMBER)

    def wrap(inner: Column) -> Column:
        return F.concat(F.lit('{"only":['), inner, F.lit(f'],"{_END}":1}}'))

    fields = F.json_object_keys(wrap(text))
    alone = F.when(text.rlike(_CLOSED_ARRAY), fields.eqNullSafe(F.array(F.lit("only"), F.lit(_END)))).otherwise(True)
    plain = text.rlike(_plain_object(text_fields, number_fields))
    wrapped = wrap(F.when(plain, text).when(~loose & alone, marked))
    schema = T.StructType().add("only", T.ArrayType(dtype)).add(_END, "integer").add(_CORRUPT, "string")
    return F.from_json(wrapped, schema, JSON_OPTIONS)


def value_of(parsed: Column) -> Column:
    """The value that ``one_json_value`` read, or null when the text was not one value of the type."""
    return F.when(parsed[_END].isNotNull() & (F.size(parsed["only"]) == 1), F.get(parsed["only"], F.lit(0)))


def _is_non_finite(value: Column) -> Column:
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def decode_value(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the ten typed tick fields of a text column, ``is_object`` and ``flagged``.

    ``flagged`` is true when the text is null, empty or not one object, or a
    field had the wrong kind. Fields of a non-object are all null.
    """
    parsed = df.select(
        *keep, one_json_value(F.col(text_col), schemas.TICK_WIRE, _TEXT_FIELDS, _NUMBER_FIELDS).alias("_parsed")
    )
    tick = parsed.select(*keep, value_of(F.col("_parsed")).alias("_tick"), F.col("_parsed")[_CORRUPT].alias("_bad"))
    is_object = F.col("_tick").isNotNull()
    return tick.select(
        *keep,
        *[F.col("_tick")[name].alias(name) for name in schemas.TICK_NAMES],
        is_object.alias("is_object"),
        (~is_object | F.col("_bad").isNotNull()).alias("flagged"),
    )


def encode_tick_value(ticks_cols: dict[str, Column]) -> Column:
    """UTF-8 JSON bytes of a tick with all ten fields, nulls written out.

    ``recorded_at`` is an instant and is written in the wire format.
    """
    cols = []
    for name, dtype in schemas.TICK_FIELDS:
        col = ticks_cols[name]
        if name == "recorded_at":
            col = iso_utc_text(col)
        cols.append(col.cast(dtype).alias(name))
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    non_finite = F.lit(False)
    for name in _DOUBLE_FIELDS:
        non_finite = non_finite | F.coalesce(_is_non_finite(ticks_cols[name].cast("double")), F.lit(False))
    # NaN and infinities go out as bare literals, which the decoder reads as numbers.
    text = F.when(non_finite, F.regexp_replace(text, _QUOTED_NON_FINITE, '"$1":$2')).otherwise(text)
    return text.cast("binary")


def encode_key(coin_id: Column) -> Column:
    """Message key: the coin id as UTF-8 bytes."""
    return coin_id.cast("binary")
