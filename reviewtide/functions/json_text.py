"""Strict JSON object parsing with a single ``from_json`` call.

On its own, ``from_json`` ignores trailing content and does not distinguish ``7`` from ``"7"``.
Inserting a space after every string delimiter solves both problems. After a closing quote it is
ordinary whitespace. After an opening quote it becomes a marker prefix that distinguishes strings
from other types. It also prevents the input from spoofing the unmarked sentinel key, which is
appended to verify that the parser consumed the entire input.

In this module, a *value* is either a marked string or the JSON text of a non-string value.

These functions take and return SQL expression strings. Nearly every job parses payloads, and building
the same expressions from ``Column`` objects would add half a second of JVM calls per job.
"""

# The parser rejects keys longer than 50,000 characters and cannot copy values nested over 1,000 levels deep.
_LONG_KEY_PATTERN = r'\G((?:[^"]++|"[^"]{0,9999}+"|"[^"]*+"(?!\s*:))*+)("[^"]*+")'
_DEPTH_CHECK_MIN_LENGTH = 2000
_HIGH = r"[dD][89abAB]\p{XDigit}{2}"
_LOW = r"[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = rf"\\u(?:({_HIGH})(?!\\u{_LOW})|(?<!\\u{_HIGH}\\u)({_LOW}))"
_PARSER_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647', 'maxStringLen', '2147483647')"""


def decode_utf8(payload: str) -> str:
    """Decode bytes as UTF-8, returning null if they are malformed."""
    return f"try_validate_utf8(CAST({payload} AS STRING))"


def mark_strings(text: str) -> str:
    """Add string markers for :func:`parse_object`, or return null if the text cannot be a JSON object.

    UTF-8 cannot encode a lone surrogate, so its escape becomes U+FFFD plus its four hex digits to keep it distinct.
    """
    # Convert escaped backslashes and quotes to Unicode escapes first, so every remaining quote is a delimiter.
    marked_json = rf"""replace(replace(replace({text}, r'\\', r'\u005c'), r'\"', r'\u0022'), '"', '" ')"""
    marked_json = (
        rf"regexp_replace({marked_json}, r'{_LONE_SURROGATE_PATTERN}', r'\\ufffd$1$2')"
    )
    # Checking for the enclosing braces avoids most parser errors, which are slow.
    return rf"IF({text} RLIKE r'(?s)\A\s*\{{.*\}}\s*\z', {marked_json}, NULL)"


def parse_object(marked_json: str) -> str:
    """Parse ``marked_json`` into a map, or return null unless it is exactly one valid JSON object.

    Pass the result to :func:`get_member` or :func:`key_types`.

    Long inputs that fail to parse are retried with each oversized key moved into the value of an unmarked ``key``
    member. If the rewritten JSON is valid, it is parsed with its nested objects and arrays emptied.
    """
    depth = "seen.depth + CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END"
    shallow_json = rf"""aggregate(
        regexp_extract_all(rekeyed, r'"[^"]*+"|[^"\[\]{{}}]++|.', 0), (0 AS depth, '' AS text),
        (seen, token) -> ({depth} AS depth, IF(least(seen.depth, {depth}) > 1, seen.text, seen.text || token) AS text)
    ).text"""
    return f"""coalesce(
        {_parse_single_object(marked_json, "MAP<STRING, STRING>")},
        CASE WHEN length({marked_json}) >= {_DEPTH_CHECK_MIN_LENGTH} THEN transform(
            array(regexp_replace({marked_json}, r'{_LONG_KEY_PATTERN}', '$1"key":$2,"value"')),
            rekeyed -> CASE WHEN {_parse_single_object("rekeyed", "STRUCT<end: INT>")} IS NOT NULL
                THEN {_parse_single_object(shallow_json, "MAP<STRING, STRING>")} END)[0] END)"""


def get_member(json_map: str, key: str) -> str:
    """Return the last value for ``key``, which must need no escaping. Returns SQL null only if the key is absent."""
    return _last_value(json_map, f"map_keys({json_map})", f"' {key}'")


def key_types(json_map: str) -> str:
    """Return an array with each distinct ``key_name`` and the ``json_type`` of its last value."""
    keys = f"transform(map_keys({json_map}), (name, at) -> IF(name = 'value', get(map_values({json_map}), at - 1), name))"
    last_value = _last_value(json_map, keys, "key")
    entries = f"transform(array_remove(array_distinct({keys}), 'key'), key -> (key, {last_value} AS value))"
    key_type_struct = f"({string_value('entry.key')} AS key_name, {json_type('entry.value')} AS json_type)"
    return f"transform({entries}, entry -> {key_type_struct})"


def string_value(value: str) -> str:
    """Return a JSON string without its marker, or null for any other type."""
    return f"CASE WHEN startswith({value}, ' ') THEN substr({value}, 2) END"


def json_type(value: str) -> str:
    """Return the JSON type: ``string``, ``object``, ``array``, ``null``, ``boolean`` or ``number``."""
    return f"""CASE
        WHEN startswith({value}, ' ') THEN 'string'
        WHEN startswith({value}, '{{') THEN 'object'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN {value} = 'null' THEN 'null'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        WHEN {value} IS NOT NULL THEN 'number' END"""


def _parse_single_object(marked_json: str, data_type: str) -> str:
    """Parse the input as ``data_type``, or return null unless it is followed by only the appended sentinel."""
    objects = f"""from_json('[' || {marked_json} || ',{{"end":0}}]', 'ARRAY<{data_type}>', {_PARSER_OPTIONS})"""
    # The single-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return f"""transform(array({objects}), objects ->
        CASE WHEN size(objects) = 2 AND get(objects, 1)['end'] IS NOT NULL THEN get(objects, 0) END)[0]"""


def _last_value(json_map: str, keys: str, marked_key: str) -> str:
    reverse_pos = f"CAST(array_position(reverse({keys}), {marked_key}) AS INT)"
    return f"coalesce(get(map_values({json_map}), size({json_map}) - {reverse_pos}), IF({reverse_pos} > 0, 'null', NULL))"
