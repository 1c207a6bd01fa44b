"""Strict JSON parsing and validation.

Spark's JSON parser is permissive: it accepts single quotes and trailing content, and coerces any value to a
string. These expressions detect malformed documents and null out only the fields whose values do not match
their declared type.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Falsy JSON values that are treated as empty.
_EMPTY_VALUES = ("{}", "[]", '""', "0", "0.0", "false")

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'

# Group 1 captures everything through the opening quote of the next string value; group 2, the rest of that string.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{STRING_PATTERN}\s*+:)*+")({_STRING_CONTENT_PATTERN}")'
)

# Matches the start of a string that looks like an object or array once unquoted.
_QUOTED_CONTAINER_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'

STRING_MARKER = "s"


def is_valid_json(text: Column) -> Column:
    """Check whether the text is a single valid JSON value, without materializing it. Returns false for null.

    Spark ignores trailing content, so the text is parsed once wrapped in an object and once in an array. Trailing
    content can be valid in one wrapper, but never in both.
    """
    wrapper = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}')),
        "closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    num_elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return wrapper["closed"].isNotNull() & num_elements.eqNullSafe(1)


def mark_string_values(text: Column) -> Column:
    """Prefix every string value in valid JSON with ``STRING_MARKER``.

    A value's first character then identifies its JSON type even after it is extracted as a string.
    """
    return F.regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, f"$1{STRING_MARKER}$2")


def is_array(text: Column) -> Column:
    """Check whether the text is a valid JSON array; false for null. An array of objects needs only one scan."""
    parsed = parse_strict(text, "array<struct<>>")
    is_object_array = F.exists(
        F.array(parsed), lambda x: unwrap_strict(x, text).isNotNull()
    )
    return is_object_array | (text.rlike(r"\A\s*\[") & is_valid_json(text))


def array_length(text: Column) -> Column:
    """Return the length of a valid JSON array, or null for any other input."""
    return F.when(is_array(text), F.json_array_length(text))


def parse_strict(text: Column, schema: str) -> Column:
    """Parse the text with ``schema`` into a wrapper struct for ``unwrap_strict``.

    The text is embedded as the first of two object members. The second is a sentinel keyed by a hash of the text,
    which is parsed in second position only if the text is not truncated and has no trailing content.
    """
    wrapped = F.concat(
        F.lit('{"members":{"value":'),
        text,
        F.lit(',"'),
        _sentinel_key(text),
        F.lit('":null}}'),
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return F.from_json(
        wrapped, f"members map<string, {schema}>, misfit string", options
    )


def unwrap_strict(parsed: Column, text: Column) -> Column:
    """Extract the value from a ``parse_strict`` result. Returns null for malformed JSON or any type mismatch."""
    has_sentinel = F.get(F.map_keys(parsed["members"]), 1) == _sentinel_key(text)
    return F.when(
        has_sentinel & parsed["misfit"].isNull(),
        F.get(F.map_values(parsed["members"]), 0),
    )


def parse_lenient(text: Column, schema: str) -> Column:
    """Parse the text with ``schema``, setting mistyped fields to null. Returns null for malformed JSON."""
    return F.when(is_valid_json(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def lenient_int(column: str) -> Column:
    """Cast the text of a quoted or unquoted JSON leaf to a 32-bit integer, or return null if it is not one."""
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A-?[0-9]+\z' THEN try_cast({column} AS int) END"
    )


def null_if_empty(value: Column) -> Column:
    return F.when(~value.isin(*_EMPTY_VALUES), value)


def parse_records(
    text: Column, schema: StructType, json_fields: Collection[str] = ()
) -> Column:
    """Parse a valid JSON array into raw records for ``cast_record``.

    Fields listed in ``json_fields`` are returned as compact JSON strings, regardless of their type.
    """
    text_fields = [
        field.name
        for field in schema
        if field.name in json_fields or _is_struct_array(field.dataType)
    ]
    raw_fields = [
        StructField(
            f.name, StringType() if f.name in text_fields else _raw_type(f.dataType)
        )
        for f in schema
    ]
    records = _elements(text, StructType(raw_fields))
    for name in text_fields:
        records = _restore_quotes(records, text, name)
    return records


def cast_record(
    raw: Column, schema: StructType, json_fields: Collection[str] = ()
) -> Column:
    """Cast one ``parse_records`` element to ``schema``, setting missing and mistyped fields to null."""
    fields = {
        f.name: (
            raw[f.name]
            if f.name in json_fields
            else _cast_raw_value(raw[f.name], f.dataType)
        )
        for f in schema
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _sentinel_key(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _is_struct_array(data_type: DataType) -> bool:
    """Check for an array of structs. These are read as text first so one bad element cannot invalidate the rest."""
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


def _elements(text: Column, element_schema: StructType) -> Column:
    def parse_object(element: Column, marked_element: Column) -> Column:
        return F.when(
            marked_element.startswith("{"),
            F.from_json(element, element_schema, _STRICT_JSON_OPTIONS),
        )

    parsed_array = F.from_json(text, ArrayType(element_schema), _STRICT_JSON_OPTIONS)
    # A single non-object element fails the whole array, so fall back to parsing each element separately.
    string_arrays = (
        F.from_json(source, "array<string>", _STRICT_JSON_OPTIONS)
        for source in (text, mark_string_values(text))
    )
    return F.coalesce(parsed_array, F.zip_with(*string_arrays, parse_object))


def _restore_quotes(records: Column, text: Column, name: str) -> Column:
    """Re-quote string values of field ``name``. The parser strips quotes, so ``"7"`` would look like a number.

    The array is reparsed to recover the original types only if the field might contain a string.
    """
    marked_records = _elements(
        mark_string_values(text), StructType([StructField(name, StringType())])
    )

    def requote_field(record: Column, marked_record: Column) -> Column:
        quoted = F.to_json(record[name].cast("variant"))
        return F.when(
            marked_record[name].startswith(STRING_MARKER),
            record.withField(name, quoted),
        ).otherwise(record)

    def requote_if_needed(parsed: Column) -> Column:
        has_scalar = F.exists(
            parsed, lambda record: ~F.left(record[name], F.lit(1)).isin("{", "[")
        )
        is_ambiguous = has_scalar | text.rlike(_QUOTED_CONTAINER_PATTERN)
        return F.when(
            is_ambiguous, F.zip_with(parsed, marked_records, requote_field)
        ).otherwise(parsed)

    # Wrap the records in a single-element array so they are evaluated once for all three references.
    return F.transform(F.array(records), requote_if_needed)[0]


def _raw_type(data_type: DataType) -> DataType:
    """Return the intermediate parse type. Strings and array elements become variants to preserve their JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _raw_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(VariantType())
    return VariantType() if isinstance(data_type, StringType) else data_type


def _cast_raw_value(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_raw_value(raw[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(raw.isNotNull(), F.struct(*fields))
    if _is_struct_array(data_type):
        elements = F.when(
            raw.startswith("["), _elements(raw, _raw_type(data_type.elementType))
        )
        return F.transform(
            elements, lambda element: _cast_raw_value(element, data_type.elementType)
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return F.transform(
            raw,
            lambda value: _cast_raw_value(
                value.try_cast(_raw_type(element_type)), element_type
            ),
        )
    if isinstance(data_type, StringType):
        # Any variant can be cast to string, but only a JSON string can be cast to binary.
        return raw.try_cast("binary").cast("string")
    return raw
