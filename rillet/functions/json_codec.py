"""JSON decoding and encoding of flat rows.

Decoding parses each text once into a VARIANT (``try_parse_json``) and converts the
declared fields from it, so the type of every JSON value is known: a quoted ``"12"`` and a
number ``12`` are told apart, and a value that cannot be converted marks the whole text as
undecodable instead of silently becoming null.  Encoding turns each column into a JSON
value by per-type rules and writes one flat object per row with ``to_json``.  Both are
built-in expressions evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.time import utc_text

_INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of 1 to 9 digits, nothing else.
_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?\z"
# A whole number, optionally signed, with surrounding blanks.
_INTEGER_TEXT = r"^[ \t]*([+-]?[0-9]+)[ \t]*\z"


def _bigint_from(field: Column, kind: Column, text: Column) -> Column:
    absent = field.isNull() | F.is_variant_null(field)
    numeric = kind.isin(*_INTEGER_VARIANT_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    # Variant casts of numbers to bigint truncate toward zero and give null on overflow.
    as_number = F.try_variant_get(field, "$", "bigint")
    as_text = F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast("bigint")
    return (
        F.when(absent, F.lit(None).cast("bigint"))
        .when(numeric, as_number)
        .when(kind == "STRING", as_text)
    )


def _timestamp_from(field: Column, kind: Column, text: Column) -> Column:
    absent = field.isNull() | F.is_variant_null(field)
    # 'yyyy-MM-dd HH:mm:ss.' plus the fraction padded and cut to milliseconds, read as UTC.
    millis = F.substring(F.concat(F.regexp_replace(text, _TIME_PATTERN, "$1 $2.$3"), F.lit("000")), 1, 23)
    stamp = F.try_to_timestamp(F.concat(millis, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))
    return (
        F.when(absent, F.lit(None).cast("timestamp"))
        .when((kind == "STRING") & F.regexp_like(text, F.lit(_TIME_PATTERN)), stamp)
    )


_CONVERTERS = {
    T.LongType: _bigint_from,
    T.TimestampType: _timestamp_from,
}

PARSED, OK, REASON = "_json", "_decoded", "_reason"


def decode(df: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """Add the fields of a flat ``schema`` (bigint and timestamp fields) decoded from the
    JSON in column ``text``, plus ``_decoded`` (the text decodes) and ``_reason`` (why it
    does not: ``no_body``, ``bad_json``, ``not_object`` or ``bad_value``; else null).

    Field names match case-sensitively; other fields are ignored; a missing field or JSON
    null gives null.  A number with a fraction is truncated toward zero; a JSON string
    holding an integer, blanks trimmed, is that integer.  A timestamp is a string
    ``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` read as UTC and cut to milliseconds.  Any other value
    makes the whole text undecodable.

    The text is parsed once into a VARIANT column and each field is taken from it once;
    the later steps refer to those columns, so the optimizer does not repeat the parse.
    """
    for f in schema.fields:
        if type(f.dataType) not in _CONVERTERS:
            raise TypeError(f"decoding {f.dataType.simpleString()} fields is not supported")
    t = F.col(text)
    # The parser stops after one value, so the text is read as the first element of an array
    # with a closing 0: anything after the object then breaks the array or moves the 0.
    parsed = df.select("*", F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]"))).alias(PARSED),
                       F.regexp_like(t, F.lit(r"^[ \t\n\r]*\{")).alias("_is_object"))
    fields = parsed.select(
        "*",
        *[F.try_variant_get(F.col(PARSED), f"$[0].{f.name}", "variant").alias(f"_v_{f.name}") for f in schema.fields],
    )
    kinds = fields.select(
        "*",
        *[F.schema_of_variant(F.col(f"_v_{f.name}")).alias(f"_k_{f.name}") for f in schema.fields],
        *[F.try_variant_get(F.col(f"_v_{f.name}"), "$", "string").alias(f"_s_{f.name}") for f in schema.fields],
    )
    values = kinds.select(
        "*",
        *[_CONVERTERS[type(f.dataType)](F.col(f"_v_{f.name}"), F.col(f"_k_{f.name}"), F.col(f"_s_{f.name}"))
          .alias(f"_x_{f.name}") for f in schema.fields],
    )
    fine = F.lit(True)
    for f in schema.fields:
        v = F.col(f"_v_{f.name}")
        fine = fine & (v.isNull() | F.is_variant_null(v) | F.col(f"_x_{f.name}").isNotNull())
    alone = F.coalesce(F.try_variant_get(F.col(PARSED), "$[1]", "string") == "0", F.lit(False)) & F.try_variant_get(
        F.col(PARSED), "$[2]", "variant").isNull()
    # A text with a bracket could close the array itself; whatever it would need for that is not
    # valid inside an object.
    inside_object = F.try_parse_json(F.concat(F.lit('{"a":'), t, F.lit("}"))).isNotNull()
    alone = alone & F.when(F.contains(t, F.lit("]")), inside_object).otherwise(F.lit(True))
    reason = (
        F.when(t.isNull() | (t == ""), F.lit("no_body"))
        .when(F.col(PARSED).isNull() | ~alone, F.lit("bad_json"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(~fine, F.lit("bad_value"))
    )
    helpers = [PARSED, "_is_object", *[f"_{p}_{f.name}" for f in schema.fields for p in "vks"]]
    out = values.select("*", reason.alias(REASON)).withColumn(OK, F.col(REASON).isNull())
    for f in schema.fields:
        out = out.withColumnRenamed(f"_x_{f.name}", f"_field_{f.name}")
    return out.drop(*helpers)


def rows_where(condition: Column, *fields: Column) -> Column:
    """A generator giving one row of ``fields`` when ``condition`` holds, else none.

    Use it in ``select`` in place of a filter after ``decode``: the optimizer would push a
    filter down through the decoding steps and repeat the JSON parse inside it.
    """
    return F.inline(F.filter(F.array(F.struct(*fields)), lambda _: condition))


# ---------------------------------------------------------------------------- encoding

_UNSUPPORTED = (T.ArrayType, T.MapType, T.StructType, T.BinaryType, T.VariantType)


def json_value(col: Column, data_type: T.DataType) -> Column:
    """One column as the JSON value the HTTP sink writes.

    Booleans become 1 or 0; dates ``yyyy-MM-dd``; timestamps ``yyyy-MM-dd HH:mm:ss`` in UTC
    with the fraction dropped; numbers, decimals (with their scale) and strings stay.
    """
    if isinstance(data_type, T.BooleanType):
        return col.cast("int")
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(data_type, T.TimestampNTZType):
            return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        return utc_text(col)
    if isinstance(data_type, _UNSUPPORTED):
        raise TypeError(f"the JSON encoder cannot write {data_type.simpleString()} values")
    if isinstance(data_type, T.NullType):
        return col
    return col


def check_encodable(schema: T.StructType) -> None:
    """Raise ``TypeError`` naming every column the JSON encoder cannot write."""
    bad = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if isinstance(f.dataType, _UNSUPPORTED)]
    if bad:
        raise TypeError("the JSON encoder cannot write columns: " + ", ".join(bad))


def encode(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A Column holding one flat JSON object per row, keys in column order, nulls omitted."""
    names = columns if columns is not None else df.columns
    fields = {f.name: f for f in df.schema.fields}
    check_encodable(T.StructType([fields[n] for n in names]))
    parts = [json_value(F.col(n), fields[n].dataType).alias(n) for n in names]
    return F.to_json(F.struct(*parts))
