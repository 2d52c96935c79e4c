"""Parse JSON replies from language models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from foliomill.functions.names import NAME, NAME_PARTS
from foliomill.functions.text import WHITE_SPACE, trim_whitespace

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches a single- or double-quoted string, capturing the opening quote and the remainder separately.
_QUOTED_STRING_PATTERN = (
    r"""(?s)(")([^"\\]*+(?:\\.[^"\\]*+)*+"?)|(')([^'\\]*+(?:\\.[^'\\]*+)*+'?)"""
)
_STRING_MARKER = "~"


def parse_reply(reply: Column, schema: StructType = NAME) -> Column:
    """Parse the JSON object at the start of a reply. Pass the result to ``outcome`` and ``cast_reply_fields``.

    Scalars are parsed as strings so that one invalid value does not invalidate the other fields.
    """
    string_schema = StructType()
    for field in schema:
        string_schema.add(field.name, _to_string_schema(field.dataType))
    return F.from_json(
        F.ltrim(reply, F.lit(WHITE_SPACE)),
        string_schema.add(_CORRUPT_RECORD_COLUMN, StringType()),
        _JSON_OPTIONS,
    )


def outcome(parsed: Column) -> Column:
    """Return the parse status: ``blank``, ``corrupt`` or ``parsed``."""
    return (
        F.when(parsed.isNull(), "blank")
        .when(parsed[_CORRUPT_RECORD_COLUMN].isNotNull(), "corrupt")
        .otherwise("parsed")
    )


def cast_reply_fields(parsed: Column, schema: StructType = NAME) -> Column:
    """Cast a parsed reply to ``schema``. A blank reply yields null; a corrupt one yields a struct of nulls."""
    is_well_formed = parsed[_CORRUPT_RECORD_COLUMN].isNull()
    fields = [
        F.when(is_well_formed, _strict_cast(parsed[field.name], field.dataType)).alias(
            field.name
        )
        for field in schema
    ]
    return F.when(parsed.isNotNull(), F.struct(*fields))


def has_invalid_field(parsed: Column, typed: Column, schema: StructType) -> Column:
    """Return true if any value in the reply could not be cast to its field's type."""
    cast_failures = [
        parsed[name].isNotNull() & typed[name].isNull() for name in schema.names
    ]
    return F.array_contains(F.array(*cast_failures), True)


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    return StringType() if isinstance(data_type, AtomicType) else data_type


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Validate the format, then cast. A plain cast would accept ``2024`` as a date and lose extra decimal places."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _strict_cast(element, data_type.elementType)
        )
    if isinstance(data_type, DateType):
        value = F.when(value.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), value)
    elif isinstance(data_type, NumericType):
        value = F.replace(value, F.lit(","))
        if isinstance(data_type, DecimalType):
            integer_digits = max(data_type.precision - data_type.scale, 1)
            fraction_pattern = (
                rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
            )
            value = F.when(
                value.rlike(rf"\A-?\d{{1,{integer_digits}}}{fraction_pattern}\z"), value
            )
    return value.try_cast(data_type)


def parse_embedded_json(reply: Column) -> Column:
    """Return the entries of the JSON object at a reply's first brace, preserving order and duplicate keys.

    Values are parsed as strings so that one invalid value does not affect the others. JSON strings are
    prefixed with a marker to distinguish them from other types.
    """
    start = F.instr(reply, "{")
    marked_json = F.regexp_replace(
        F.when(start > 0, F.substr(reply, start)),
        _QUOTED_STRING_PATTERN,
        f"$1$3{_STRING_MARKER}$2$4",
    )
    return F.map_entries(
        F.from_json(marked_json, MapType(StringType(), StringType()), _JSON_OPTIONS)
    )


def parse_name_lenient(entries: Column) -> Column:
    """Build a name from ``parse_embedded_json`` entries, ignoring key case and taking the first element of arrays."""
    return F.struct(
        *[_get_text_lenient(entries, part).alias(part) for part in NAME_PARTS]
    )


def _get_text_lenient(entries: Column, key: str) -> Column:
    def unwrap_array(value: Column) -> Column:
        first = F.get(F.from_json(value, ArrayType(StringType()), _JSON_OPTIONS), 0)
        return F.when(value.startswith("["), first).otherwise(value)

    def extract_string(value: Column) -> Column:
        return F.when(
            value.startswith(_STRING_MARKER),
            F.nullif(trim_whitespace(F.substr(value, F.lit(2))), F.lit("")),
        )

    values = F.filter(
        entries, lambda entry: F.lower(entry["key"]) == _STRING_MARKER + key
    )["value"]
    return F.try_element_at(
        F.transform(F.transform(values, unwrap_array), extract_string), F.lit(-1)
    )
