"""Strict parsing of untrusted JSON that preserves the original text of each value.

On its own, ``from_json`` ignores trailing content, converts numbers through doubles and does not expose a value's JSON
type. The input is therefore preprocessed in two steps, both of which keep valid JSON valid and invalid JSON invalid:

- Escape sequences are double-escaped, so a string parses to its source text and never to a control character.
- Numbers and booleans become strings prefixed with a control character, the *marker*. Strings that start with a
  bracket also get the marker, to distinguish them from arrays and objects.

Each parsed field is therefore an encoded *token*, which the functions at the end of this module decode.
"""

import json
from collections.abc import Sequence

from centavo.functions.parsing import parse_id
from centavo.functions.sql import literal

_TOKEN_MARKER = "\x01"
# Preprocessed input can never parse to this value, so it cannot spoof the sentinels that wrap it.
_SENTINEL = "\x02"

# Matches any valid escape, except an escaped lowercase letter or underscore in a key: keys must still match field names.
_ESCAPE_PATTERN = r'(\\)["\\]|\\(?!u00(?i:5f|6[1-9a-f]|7[0-9a])(?:\w|\\u)*+"\s*+:)(?:[/bfnrt]|u\p{XDigit}{4})'
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LITERAL_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_NEXT_TOKEN_PATTERN = rf'\G((?:[^"\dtf-]++|"(?![\[{{]){_STRING_BODY_PATTERN}")*+)(?:({_LITERAL_PATTERN})(?=\s*+[,\]}}])|"({_STRING_BODY_PATTERN})")'
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def parse_object(text: str, fields: Sequence[str]) -> str:
    """Parse exactly one valid JSON object into a struct of tokens for ``fields``; return null for other input."""
    return _parse(text, _struct_type(fields), {fields[0]: _SENTINEL})


def parse_objects(text: str, fields: Sequence[str]) -> str:
    """Parse exactly one valid JSON array of objects and nulls into token structs; return null for other input."""
    return _parse(text, f"array<{_struct_type(fields)}>", [{fields[0]: _SENTINEL}])


def _struct_type(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{name} string' for name in fields)}>"


def _parse(text: str, value_type: str, sentinel_value: object) -> str:
    """Parse the text in an array between two sentinels, requiring exactly those three elements and no parse error."""
    sentinel = json.dumps(sentinel_value, separators=(",", ":"))
    prefix = literal(f'{{"items":[{sentinel},')
    suffix = literal(f",{sentinel}]}}")
    rewritten = _regexp_replace(
        _regexp_replace(text, _ESCAPE_PATTERN, r"\\$1$0"),
        _NEXT_TOKEN_PATTERN,
        r'$1"\\u0001$2$3"',
    )
    parsed = f"from_json(concat({prefix}, {rewritten}, {suffix}), 'items array<{value_type}>, fault string', {_STRICT_JSON_OPTIONS})"
    outer_items = "to_json(array(parsed.items[0], parsed.items[2]), map('ignoreNullFields', 'true'))"
    is_valid = f"parsed.fault IS NULL AND size(parsed.items) = 3 AND {outer_items} = {literal(f'[{sentinel},{sentinel}]')}"
    return f"transform(array({parsed}), parsed -> if({is_valid}, parsed.items[1], NULL))[0]"


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def as_text(token: str) -> str:
    """Decode a string token, or return another value's JSON text minus whitespace outside strings. Null stays null."""
    content = f"if(startswith({token}, {literal(_TOKEN_MARKER)}), substr({token}, 2), {token})"
    unmarked = _regexp_replace(
        content, r'(?<!\\)(?:"\\u0001([-+.\w]++)"|(")\\u0001(?=[\[{]))', "$1$2"
    )
    # Within an array or object, the quotes are the only characters that are not already escaped.
    escaped = _regexp_replace(unmarked, rf'\G({_STRING_BODY_PATTERN})"', r'$1\\"')
    unescaped = f"""from_json(concat('["', {escaped}, '"]'), 'array<string>')[0]"""
    return rf"if(contains({token}, '\\'), {unescaped}, {content})"


def as_string(token: str) -> str:
    """Return the value of a string token, or null for any other JSON type."""
    non_string_pattern = literal(rf"^(?:[\[{{]|{_TOKEN_MARKER}[^\[{{])")
    return f"if({token} RLIKE {non_string_pattern}, NULL, {as_text(token)})"


def as_number(token: str) -> str:
    """Return the original text of a number token, or null for any other JSON type."""
    # The minus sign and the digits all sort before the colon, and no other marker-prefixed value does.
    return f"if({token} BETWEEN {literal(_TOKEN_MARKER)} AND {literal(_TOKEN_MARKER + ':')}, substr({token}, 2), NULL)"


def integer(token: str) -> str:
    """Parse a number token with no fraction or exponent as a bigint; return null on overflow or for other values."""
    return parse_id(as_number(token))
