"""Strict JSON parsing, schema validation and canonical serialisation for tool call arguments."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

# An argument references another call's result as {"$result": "<id of that call>"}.
REFERENCE_KEY = "$result"

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps JSON Schema keywords that constrain a single value to (applicable type, predicate(value, constraint)).
_KEYWORD_VALIDATORS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda value, min_length: len(value) >= min_length),
    "maxLength": ("string", lambda value, max_length: len(value) <= max_length),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, min_items: len(value) >= min_items),
    "maxItems": ("array", lambda value, max_items: len(value) <= max_items),
    "required": (
        "object",
        lambda value, required_keys: value.keys() >= set(required_keys),
    ),
}
_SUPPORTED_KEYWORDS = {
    *_KEYWORD_VALIDATORS,
    "type",
    "enum",
    "items",
    "properties",
    "additionalProperties",
    "title",
    "description",
    "default",
}


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers. Raises ValueError if the input has no canonical form."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, object_pairs_hook=_build_object
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply.") from error
    return value


def canonical(value: Any) -> str:
    """Serialise a value to canonical JSON: keys sorted by code point, no whitespace, and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def find_references(value: Any) -> set[str]:
    """Return the IDs of the calls whose results are referenced in ``value``."""
    call_ids, stack = set(), [value]
    while stack:
        node = stack.pop()
        if _is_reference(node):
            call_ids.add(node[REFERENCE_KEY])
        elif isinstance(node, dict | list):
            stack += node.values() if isinstance(node, dict) else node
    return call_ids


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses a keyword that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}."
        )
    property_schemas = schema.get("properties", {}).values()
    for subschema in (
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *property_schemas,
    ):
        check_schema(subschema)


def find_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation. Result references satisfy any schema but ``False``."""
    if schema is True or (schema is not False and _is_reference(value)):
        return
    if schema is False:
        yield f"{path}: not allowed"
        return
    types = schema.get("type", list(_JSON_TYPES))
    if not any(
        type(value) in _JSON_TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(
        canonical, parse(canonical(schema["enum"]))
    ):
        yield f"{path}: enum"
    for keyword, (json_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for name, member in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(member, subschema, f"{path}.{name}")


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 1e21 else number


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object has a member twice.")
    return members
