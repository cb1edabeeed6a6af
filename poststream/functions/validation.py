"""Lenient validation of posted bodies against the eleven-field post schema.

Bodies are parsed once into one VARIANT for each field; its JSON kind and value are
then read with variant functions, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from poststream.functions.payload import CORRUPT_FIELD, one_value
from poststream.schema import INT_FIELDS, RAW_FIELDS

_SCALAR_KINDS = r"^(STRING|BOOLEAN|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))\z"
_NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


_BODY = ", ".join([*(f"`{name}` variant" for name in RAW_FIELDS), f"{CORRUPT_FIELD} string"])


def parse_body(body: Column) -> Column:
    """The post fields of a body as VARIANTs, with a mark if it is not one JSON object; a repeated field's last value counts."""
    return F.from_json(one_value(body), _BODY, {"columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"})


def is_object(v: Column) -> Column:
    """True when a parsed body was one JSON object."""
    return v.isNotNull() & v.getField(CORRUPT_FIELD).isNull()


def field_variant(v: Column, name: str) -> Column:
    """The named field of a parsed body (NULL when absent)."""
    return v.getField(name)


def _kind(fv: Column) -> Column:
    return F.schema_of_variant(fv)


def _in_int_range(d: Column) -> Column:
    return F.when((d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX)), d.cast("int"))


def int_value(fv: Column, kind: Column) -> Column:
    """Accepted integer value of a field, or NULL when it is not acceptable.

    Integers, numbers with a fraction (truncated toward zero), strings holding
    such a number (white space around allowed) and booleans (1 or 0), when the
    result fits a signed 32-bit integer.
    """
    text = F.try_variant_get(fv, "$", "string")
    from_text = F.when(text.rlike(_NUMBER_TEXT),
                       F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1))
    truncated = (F.when(kind == "STRING", from_text.try_cast("bigint"))
                 .when(kind == "BOOLEAN",
                       F.when(F.try_variant_get(fv, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
                 .when(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"),
                       F.try_variant_get(fv, "$", "bigint")))
    return _in_int_range(truncated)


def text_value(fv: Column, kind: Column) -> Column:
    """Accepted text of a field: strings as they are, numbers and booleans as JSON text."""
    return F.when(kind.rlike(_SCALAR_KINDS), F.try_variant_get(fv, "$", "string"))


def validate_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``bad_fields`` (ascending; ['body'] when not one JSON object) and the cast ``post``.

    Runs as staged projections (parse once, extract each field once, then
    judge), so the VARIANT of a body is never rebuilt per field reference.
    """
    keep = df.columns
    parsed = df.select(*keep, parse_body(F.col(body)).alias("_v"))
    fields = parsed.select(*keep, is_object(F.col("_v")).alias("_obj"),
                           *[field_variant(F.col("_v"), n).alias(f"_f_{n}") for n in RAW_FIELDS])
    kinds = fields.select(*keep, "_obj", *[F.col(f"_f_{n}") for n in RAW_FIELDS],
                          *[_kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in RAW_FIELDS])
    values = {n: (int_value(F.col(f"_f_{n}"), F.col(f"_k_{n}")) if n in INT_FIELDS
                  else text_value(F.col(f"_f_{n}"), F.col(f"_k_{n}"))) for n in RAW_FIELDS}
    judged = kinds.select(*keep, "_obj", *[values[n].alias(f"_x_{n}") for n in RAW_FIELDS])
    bad = F.filter(F.array(*[F.when(F.col(f"_x_{n}").isNull(), F.lit(n)) for n in sorted(RAW_FIELDS)]),
                   lambda x: x.isNotNull())
    return judged.select(*keep,
                         F.when(F.col("_obj"), bad).otherwise(F.array(F.lit("body"))).alias("bad_fields"),
                         F.struct(*[F.col(f"_x_{n}").alias(n) for n in RAW_FIELDS]).alias("post"))


CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def unique_id_problem(v: Column) -> Column:
    """Struct (raw, problem) for the ``unique_id`` of a parsed object; problem NULL when canonical."""
    fv = field_variant(v, "unique_id")
    raw = F.when(_kind(fv) == "STRING", F.try_variant_get(fv, "$", "string"))
    problem = (F.when(raw.isNull(), F.lit("missing"))
               .when(raw.rlike(CANONICAL_UUID), F.lit(None).cast("string"))
               .when(raw.rlike(r"(?U)^\s|\s$"), F.lit("white_space"))
               .when(F.lower(raw).rlike(CANONICAL_UUID), F.lit("upper_case"))
               .otherwise(F.lit("not_uuid")))
    return F.struct(raw.alias("raw"), problem.alias("problem"))
