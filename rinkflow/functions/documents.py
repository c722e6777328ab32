"""Strict JSON parsing.

Spark's JSON functions stop after the first value, so `{"a": 1} <html>` would be accepted as valid.
To detect trailing content, the text is parsed as the first item of a two-item array. It is exactly
one JSON value only if the parser reaches the second item, a sentinel, without an error. The sentinel
value is randomly generated per process, so a response body cannot spoof it.
"""

from uuid import uuid4

# The key is declared as a string so that a body field of the same name parses whatever its type.
_SENTINEL_KEY = "end_of_document"
_SENTINEL_VALUE = uuid4().hex
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}'

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable')"""


def _parse_with_sentinel(text: str, item_type: str, sentinel: str) -> str:
    """Parse into a single-element array, so a lambda can inspect the result without reparsing."""
    return f"""array(from_json(
        concat('{{"items":[', {text}, ',{sentinel}]}}'),
        'items array<{item_type}>, unreadable string',
        {_STRICT_OPTIONS}))"""


def _extract_first_item(parsed: str, sentinel: str) -> str:
    sentinel_found = f"try_cast({sentinel} AS string) = '{_SENTINEL_VALUE}'"
    return f"""transform({parsed}, parsed -> IF(
        parsed.unreadable IS NULL AND array_size(parsed.items) = 2 AND {sentinel_found},
        get(parsed.items, 0),
        NULL))[0]"""


def json_object(text: str, fields: str = "") -> str:
    """Parse `text` as a struct of `fields`; null unless it is one JSON object with that schema."""
    schema_ddl = ", ".join(
        filter(None, [" ".join(fields.split()), f"{_SENTINEL_KEY} string"])
    )
    parsed = _parse_with_sentinel(text, f"struct<{schema_ddl}>", _SENTINEL_OBJECT)
    return _extract_first_item(parsed, f"get(parsed.items, 1).{_SENTINEL_KEY}")


def json_members(text: str) -> str:
    """Parse `text` as a map of keys to variants; null unless it is exactly one JSON object."""
    parsed = _parse_with_sentinel(text, "map<string, variant>", _SENTINEL_OBJECT)
    return _extract_first_item(
        parsed, f"try_element_at(get(parsed.items, 1), '{_SENTINEL_KEY}')"
    )


def json_value(text: str) -> str:
    """Parse `text` as any variant, including JSON null; SQL null unless it is one JSON value."""
    parsed = _parse_with_sentinel(text, "variant", f'"{_SENTINEL_VALUE}"')
    return _extract_first_item(parsed, "get(parsed.items, 1)")


def json_type(value: str) -> str:
    """Return a variant's JSON type: object, array, string, boolean, null, integer or float.

    Non-empty arrays are detected by their first element to avoid inferring every element's type.
    """
    return f"""IF(
        try_variant_get({value}, '$[0]') IS NOT NULL,
        'array',
        CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'BIGINT' THEN 'integer'
            ELSE 'float'
        END)"""


def element_count(array: str) -> str:
    """Return the length of an array, treating null as empty."""
    return f"bigint(coalesce(array_size({array}), 0))"
