"""Extract the top-level members of a JSON object as raw JSON, with no size limit.

This is the slow-path parser for ``strict_json``. It tokenizes the text and validates it against
the JSON grammar with a stack, so values are never converted and nesting needs no recursion.
"""

from __future__ import annotations

from tillwatch.functions.sql import let, literal, lookup

# Matches an RFC 8259 token, falling back to any other non-whitespace character.
_TOKEN_PATTERN = literal(
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|[^ \t\r\n]"
)

# Transition table: top of stack -> token type -> replacement; any other pair is a syntax error.
# Token types are punctuation, "s" (string) and "v" (other scalar). Stack symbols give the expected
# input: D (document), V (value), O (object body), A (array body), M (more members) and
# E (more elements).
_GRAMMAR = {
    "D": {"{": "O"},
    "V": {"s": "", "v": "", "{": "O", "[": "A"},
    "O": {"}": "", "s": ":VM"},
    "M": {"}": "", ",": "s:VM"},
    "A": {"]": "", "s": "E", "v": "E", "{": "OE", "[": "AE"},
    "E": {"]": "", ",": "VE"},
    "s": {"s": ""},
    ":": {":": ""},
}
_AFTER_TOP_LEVEL_NAME = ":VM"


def parse_json_members(text: str) -> str:
    """Return SQL for a map from each top-level key to its raw JSON value.

    The result is null unless the text is a single valid object with no duplicate top-level keys.
    """
    raw_key = "tokens[colon - 1]"
    decoded_key = f"""IF(contains({raw_key}, '\\\\'), string(try_parse_json({raw_key})),
        substring({raw_key}, 2, length({raw_key}) - 2))"""
    value_end = "coalesce(get(colons, n + 1) - 2, size(tokens) - 1)"
    raw_value = f"array_join(slice(tokens, colon + 2, {value_end} - colon - 1), '')"
    member_map = f"map_from_arrays(names, transform(colons, (colon, n) -> {raw_value}))"
    validated_map = f"IF(size(array_distinct(names)) = size(names), {member_map}, NULL)"
    members_expr = let(
        "names",
        f"transform(colons, colon -> coalesce({decoded_key}, {raw_key}))",
        validated_map,
    )
    tokens = f"regexp_extract_all({text}, {_TOKEN_PATTERN}, 0)"
    return let(
        "tokens", tokens, let("colons", _top_level_colon_positions(), members_expr)
    )


def _top_level_colon_positions() -> str:
    """Return SQL for the indexes of top-level colons in ``tokens``; null if not a valid object."""
    token_type = """CASE
        WHEN token IN ('{', '}', '[', ']', ':', ',') THEN token
        WHEN length(token) > 1 OR token BETWEEN '0' AND '9' THEN IF(token LIKE '"%', 's', 'v')
    END"""
    transitions = {
        top + token: symbols
        for top, rules in _GRAMMAR.items()
        for token, symbols in rules.items()
    }
    new_top = let(
        "step", f"left(s.stack, 1) || {token_type}", lookup("step", transitions)
    )
    is_top_level_colon = f"s.stack = '{_AFTER_TOP_LEVEL_NAME}'"
    return f"""aggregate(
        tokens,
        struct('D' AS stack, 0 AS place, CAST(array() AS array<int>) AS colons),
        (s, token) -> struct(
            {new_top} || substring(s.stack, 2) AS stack,
            s.place + 1 AS place,
            IF({is_top_level_colon}, s.colons || array(s.place), s.colons) AS colons),
        s -> IF(s.stack = '', s.colons, NULL))"""
