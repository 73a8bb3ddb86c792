"""Strict JSON parsing.

`from_json` stops reading after the first value, so it accepts trailing garbage, and it returns
partial results for some truncated input. This module wraps the input in an array that ends with a
sentinel. The sentinel is only parsed at its expected index if everything before it is well-formed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from retailflow.functions.money import finite_or_null
from retailflow.schemas import BOOLEAN, TEXT, build_schema

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WHITE_SPACE = " \t\r\n"

_VALUES = "__values__"
_END = "__end_of_values__"
_CORRUPT_RECORD = "__fault__"


def parse_wrapped(text: Column, schema: StructType) -> Column:
    """Parse JSON in a sentinel wrapper. Pass the result to `is_valid_parse` and `unwrap_value`."""
    wrapper_schema = build_schema(
        **{
            _VALUES: ArrayType(build_schema(schema, **{_END: BOOLEAN})),
            _CORRUPT_RECORD: TEXT,
        }
    )
    wrapped = F.concat(F.lit(f'{{"{_VALUES}":['), text, F.lit(f',{{"{_END}":true}}]}}'))
    return F.from_json(
        wrapped,
        wrapper_schema,
        STANDARD_JSON | {"columnNameOfCorruptRecord": _CORRUPT_RECORD},
    )


def is_valid_parse(parsed: Column) -> Column:
    """Check whether the input was exactly one object whose values match the schema. Never null."""
    values = parsed[_VALUES]
    return (
        parsed[_CORRUPT_RECORD].isNull()
        & F.array_size(values).eqNullSafe(2)
        & F.get(values, 0).isNotNull()
        & F.get(values, 1)[_END].isNotNull()
    )


def unwrap_value(parsed: Column) -> Column:
    return F.get(parsed[_VALUES], 0).dropFields(_END)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never null."""
    empty_schema = build_schema()
    return parse_wrapped(text, empty_schema).eqNullSafe(
        parse_wrapped(F.lit("{}"), empty_schema)
    )


def parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse a well-formed object, setting only the values with a type mismatch to null.

    Spark does this for struct fields, but discards a whole array if one element is mismatched.
    Array elements are therefore read as strings and parsed individually.
    """
    element_types = {
        f.name: f.dataType.elementType
        for f in schema
        if isinstance(f.dataType, ArrayType)
    }
    outer_schema = build_schema(
        **{
            f.name: ArrayType(TEXT) if f.name in element_types else f.dataType
            for f in schema
        }
    )
    parsed = F.from_json(text, outer_schema, STANDARD_JSON)
    for name, element_type in element_types.items():
        marked_schema = build_schema(**{f" {name}": ArrayType(TEXT)})
        marked = F.from_json(_mark_strings(text), marked_schema, STANDARD_JSON)[
            f" {name}"
        ]
        parsed = parsed.withField(
            name, _parse_objects(parsed[name], marked, element_type)
        )
    return parsed


def _parse_objects(
    elements: Column, marked_elements: Column, schema: StructType
) -> Column:
    def parse_element(text: Column, marked_text: Column) -> Column:
        return F.when(marked_text.startswith("{"), parse_leniently(text, schema))

    return F.zip_with(elements, marked_elements, parse_element)


def _mark_strings(text: Column) -> Column:
    """Insert a space after every unescaped quote, so "1" and 1 differ when read as strings.

    Whitespace between tokens is ignored, but every string and key now starts with a space, so the
    first character of any value identifies its JSON type.
    """
    spaced = F.replace(text, F.lit('"'), F.lit('" '))
    return F.replace(spaced, F.lit('\\" '), F.lit('\\"'))


def split_objects(text: Column) -> Column:
    """Split a JSON document into an array of JSON strings, one per object.

    Return null unless the document is a single object or an array containing only objects.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    inner = F.btrim(trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit(WHITE_SPACE))
    only_objects = F.exists(
        F.array(parse_wrapped(inner, build_schema())),
        lambda parsed: parsed[_CORRUPT_RECORD].isNull()
        & F.try_element_at(parsed[_VALUES], F.lit(-1))[_END]
        & F.forall(parsed[_VALUES], lambda value: value.isNotNull()),
    )
    is_array = (
        trimmed.startswith("[") & trimmed.endswith("]") & ((inner == "") | only_objects)
    )
    elements = F.from_json(text, ArrayType(TEXT), STANDARD_JSON)
    return F.when(is_array, elements).when(is_object(text), F.array(text))


def field_types(text: Column) -> Column:
    """Return the top-level fields of a well-formed object as an array of (field, json_type).

    For duplicate keys, the last value is used.
    """
    entries = F.map_entries(
        F.from_json(_mark_strings(text), MapType(TEXT, TEXT), STANDARD_JSON)
    )
    return F.flatten(F.transform(F.array(entries), _describe_last_entries))


def _describe_last_entries(entries: Column) -> Column:
    def is_last(entry: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(entries["key"]), entry["key"])
            == F.size(entries) - index
        )

    has_duplicate_keys = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    deduplicated = F.when(has_duplicate_keys, F.filter(entries, is_last)).otherwise(
        entries
    )
    return F.transform(deduplicated, _describe_entry)


def _describe_entry(entry: Column) -> Column:
    first_char = F.left(entry["value"], F.lit(1))
    json_type = (
        F.when(first_char == " ", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("field"), json_type.alias("json_type")
    )


def serialize(*fields: Column | str) -> Column:
    """Serialize the fields to a JSON object, keeping nulls at every nesting level."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def serialize_event(schema: StructType) -> Column:
    """Serialize a schema's columns to JSON. NaN and infinity are invalid JSON and become null."""
    return serialize(
        *(_nullify_non_finite(F.col(f.name), f.dataType).alias(f.name) for f in schema)
    )


def _nullify_non_finite(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: _nullify_non_finite(element, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        fields = (
            _nullify_non_finite(value[f.name], f.dataType).alias(f.name) for f in dtype
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return finite_or_null(value) if isinstance(dtype, DoubleType) else value
