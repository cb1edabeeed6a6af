"""Message payloads: decoding, permissive parsing against the post schema, ASCII encoding."""

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from poststream.schema import RAW_FIELDS, RAW_POST

CORRUPT_FIELD = "_corrupt_record"

_PARSE_SCHEMA = T.StructType(list(RAW_POST.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
}


def decode_utf8(value: Column) -> Column:
    """Binary payload as text: NULL stays NULL, nothing is trimmed."""
    return value.cast("string")


def one_value(text: Column) -> Column:
    """``text`` where it is NULL, empty or exactly one JSON value; else a text that no JSON parser takes.

    Spark's JSON functions stop after the first value.  Followed by another item inside an array,
    a text of one value makes two items; one with anything behind it, or blank text, does not.  A text
    that closes the array itself is found out behind an item of its own: there it makes three.
    """
    behind = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    before = F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]")))
    return F.when(text.isNull() | (text == "") | ((behind == 2) & (before == 2)), text).otherwise(F.lit("!"))


_STRING = r'"(?:[^"\\]|\\.)*+"'


def _nested(depth: int) -> str:
    """A pattern for arrays and objects that hold others ``depth`` levels deep."""
    inner = f"|{_nested(depth - 1)}" if depth else ""
    return rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}{inner})*+[\]}}]'


# From the last match on: anything but numbers, strings, whole arrays and objects, whole numbers; then a
# number with a fraction or an exponent.
_FRACTION = (rf'\G(\s*+\{{?+(?:[^\[\]{{}}"0-9-]++|{_STRING}|{_nested(4)}|-?[0-9]++(?![.eE]))*+)'
             r"(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)")


def quote_fractions(text: Column) -> Column:
    """An object's own fractions and exponents as strings, since Spark's parser rewrites such numbers (1.50 as 1.5)."""
    found = text.rlike(r":\s*-?[0-9]+[.eE]")
    return F.when(found, F.regexp_replace(text, _FRACTION, r'$1"$2"')).otherwise(text)


def parse_fields(text: Column) -> Column:
    """The fields of one JSON object as a map of VARIANTs, in order and with repeated names; NULL for any other text.

    A name repeated inside a field's value makes the whole map NULL.
    """
    return F.from_json(one_value(text), "map<string,variant>")


def last_values(fields: Column) -> Column:
    """(name, value) of each different name in :func:`parse_fields`, in ascending order; a repeated name's last value counts."""
    entries = F.map_entries(fields)
    value = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    return F.transform(F.array_sort(F.array_distinct(F.map_keys(fields))), lambda name: F.struct(name.alias("name"), value(name).alias("value")))


def canonical_json(fields: Column) -> Column:
    """A text that is the same for equal JSON objects: names in order, strings without escapes, numbers by value.

    ``fields`` is what :func:`parse_fields` returns.  Numbers with an exponent inside arrays or nested
    objects keep a form of their own.
    """
    def text(value: Column) -> Column:
        exact = F.regexp_replace(F.try_variant_get(value, "$", "decimal(38,18)").cast("string"), r"\.?0+$", "")
        return F.when(F.schema_of_variant(value) == "DOUBLE", F.coalesce(exact, F.to_json(value))).otherwise(F.to_json(value))

    return F.to_json(F.transform(last_values(fields), lambda f: F.struct(f["name"].alias("n"), text(f["value"]).alias("v"))))


def parse_post(text: Column) -> Column:
    """Parse one JSON object into the raw post struct plus a corruption marker.

    Missing fields and JSON nulls give NULL; text fields keep the JSON text of
    numbers, booleans, arrays and objects; an integer field holding anything but
    an in-range integer is NULL and marks the record corrupt; text that is not
    one JSON object gives all fields NULL and is marked.  NULL or empty text
    gives a NULL struct.
    """
    return F.from_json(quote_fractions(one_value(text)), _PARSE_SCHEMA, _PARSE_OPTIONS)


def post_columns(parsed: Column) -> list[Column]:
    """The eleven raw fields of a parsed struct, as top-level columns."""
    return [parsed.getField(f).alias(f) for f in RAW_FIELDS]


def is_corrupt(parsed: Column) -> Column:
    """True when the text did not fit the schema; False for NULL or empty text."""
    return F.coalesce(parsed.getField(CORRUPT_FIELD).isNotNull(), F.lit(False))


def encode_post(*fields: Column) -> Column:
    """One JSON object per row, nulls written as null and non-ASCII as \\u escapes."""
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )
