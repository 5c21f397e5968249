"""Parse and extend JSON objects, accepting only input that is exactly one complete object.

Spark's parser stops after the first value and ignores trailing content. To detect it, the input is
parsed as the first element of an array whose second element is a sentinel. The sentinel ends up in
the expected position only if the input was exactly one value. It is random, so it cannot be forged.

The parser also reformats numbers. It is therefore used only to validate input and resolve escapes,
and anything returned as text is extracted from the original string.

Most producers send plain objects: compact, flat, with only strings and no escapes. A single regex
validates these, so they take a fast path that uses string functions instead of the parser.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get_json_object,
    json_object_keys,
    left,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

# A plain object, like {"a":"b","c":"d"}. Possessive quantifiers avoid stack overflow on long input.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}:{_PLAIN_STRING}"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}\z"

# Text enclosed in braces. Anything else is rejected up front, which avoids a parser exception.
_BRACED_TEXT = r"(?s)\A[ \t\r\n]*+\{.*\}[ \t\r\n]*+\z"

# A single- or double-quoted string, with escapes.
_QUOTED = "|".join(rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "\"'")

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Detects any number that the parser might reformat, such as 1.50, 1e2 or -0.
_NONCANONICAL_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])[-+.\deE]*+\s*+[,\]}]"

_SENTINEL_TOKEN = secrets.token_hex(16)
_SENTINEL_OBJECT = f'{{"_seal":"{_SENTINEL_TOKEN}"}}'


def is_object(text: Column, single_quotes: bool = False) -> Column:
    """Return whether `text` is exactly one JSON object; false for null."""
    is_parseable = _parse_struct(text, [], single_quotes).isNotNull()
    return text.isNotNull() & (text.rlike(_PLAIN_OBJECT) | is_parseable)


def text_fields(
    text: Column, names: Sequence[str], single_quotes: bool = False
) -> Column:
    """Extract the named fields as a struct of strings; null unless `text` is a valid object.

    Keys are case-sensitive, duplicate keys take the last value, and numbers keep their formatting.
    """
    plain_struct = struct(
        *[_extract_plain_value(text, name).alias(name) for name in names]
    )
    fields = [f"`{name}` string" for name in names]
    preserved_text = _preserve_number_literals(text, single_quotes)
    parsed_struct = _let(
        preserved_text, lambda col: _parse_struct(col, fields, single_quotes)
    )
    return when(text.rlike(_PLAIN_OBJECT), plain_struct).otherwise(parsed_struct)


def parse_typed_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse DDL `fields` like `id bigint` into a struct; null unless `text` is a valid object.

    A value that does not match its declared type becomes null, and the other fields are kept.
    """
    partial_result = from_json(
        text, ", ".join(fields), _parser_options(single_quotes=False)
    )
    return coalesce(
        _parse_struct(text, fields, single_quotes=False),
        when(is_object(text), partial_result),
    )


def numeric_variant_or_null(value: Column) -> Column:
    """Null out string and boolean variants, which a cast would wrongly coerce to numbers."""
    return when(~schema_of_variant(value).isin("STRING", "BOOLEAN"), value)


def extract_path(text: Column, path: str) -> Column:
    """Extract a JSON path like `$.a[0].b` as a string; null if absent or the object is invalid."""
    return when(is_object(text), get_json_object(text, path))


def text_members(text: Column, single_quotes: bool = False) -> Column:
    """Parse all top-level members into a map of strings; null unless `text` is a valid object."""

    def unwrap(item: Column, sentinel: Column) -> Column:
        return when(sentinel["_seal"] == _SENTINEL_TOKEN, deduplicate_map_keys(item))

    return _let(
        _preserve_number_literals(text, single_quotes),
        lambda col: _parse_with_sentinel(
            col, "map<string, string>", single_quotes, unwrap
        ),
    )


def parse_trusted_members(record: Column) -> Column:
    """Parse like `text_members`, but skip validation, for records built by `with_members`."""
    return from_json(
        _preserve_number_literals(record, single_quotes=False), "map<string, string>"
    )


def parse_trusted_fields(record: Column, names: Sequence[str]) -> Column:
    """Parse a record built by `with_members` into a struct of named strings and `other_keys`.

    `other_keys` is sorted and comma-separated. A plain object with exactly the named keys, in
    order, is split on its quotes and bypasses the parser.
    """

    def build_struct(values: Sequence[Column], other_keys: Column) -> Column:
        aliased = [value.alias(name) for name, value in zip(names, values)]
        return struct(*aliased, other_keys.alias("other_keys"))

    def extract_from_parts(parts: Column) -> Column:
        return build_struct([parts[4 * i + 3] for i in range(len(names))], lit(""))

    def extract_from_map(members: Column) -> Column:
        other_keys = array_except(map_keys(members), lit(list(names)))
        return build_struct(
            [members[name] for name in names], array_join(sort_array(other_keys), ",")
        )

    pattern = ",".join(rf'"\Q{name}\E":{_PLAIN_STRING}' for name in names)
    fast_path = when(
        record.rlike(rf"\A\{{{pattern}\}}\z"),
        _let(split(record, '"'), extract_from_parts),
    )
    return fast_path.otherwise(_let(parse_trusted_members(record), extract_from_map))


def normalize_object(text: Column, single_quotes: bool = False) -> Column:
    """Normalize an object to standard single-line JSON; null unless `text` is a valid object.

    This only removes whitespace between tokens and converts single quotes to double quotes.
    """
    is_valid = _parse_struct(text, [], single_quotes).isNotNull()
    return when(text.rlike(_PLAIN_OBJECT), text).when(is_valid, _minify(text))


def with_members(record: Column, members: Mapping[str, Column]) -> Column:
    """Add string members to a normalized object, keeping the last value of each duplicate key.

    The new keys and values must not require escaping. All other members are preserved verbatim.
    """
    new_members = [
        concat(lit(f'"{key}":"'), value, lit('"')) for key, value in members.items()
    ]
    prefix = when(record == "{}", "{").otherwise(
        concat(left(record, length(record) - 1), lit(","))
    )
    extended = concat(prefix, concat_ws(",", *new_members), lit("}"))
    keys = concat(json_object_keys(record), lit(list(members)))
    deduplicated = _let(
        keys,
        lambda col: F.filter(
            _split_members(extended), lambda _, i: _is_last_occurrence(col, i)
        ),
    )
    return when(_has_duplicates(keys), _build_object(deduplicated)).otherwise(extended)


def from_python_constants(text: Column) -> Column:
    """Convert True, False and None to their JSON literals, except inside strings."""
    for python_literal, json_literal in {
        "True": "true",
        "False": "false",
        "None": "null",
    }.items():
        pattern = rf"""\G((?:[^"'{python_literal[0]}]++|{_QUOTED})*+){python_literal}"""
        text = regexp_replace(text, pattern, f"$1{json_literal}")
    return text


def deduplicate_map_keys(parsed_map: Column) -> Column:
    """Keep only the last value of each map key. Spark's parser retains duplicate keys."""
    keys = map_keys(parsed_map)
    last_entries = F.filter(
        map_entries(parsed_map), lambda _, i: _is_last_occurrence(keys, i)
    )
    return when(_has_duplicates(keys), map_from_entries(last_entries)).otherwise(
        parsed_map
    )


def _minify(valid_json: Column) -> Column:
    """Remove whitespace between a valid object's tokens and convert it to double quotes."""

    def normalize_quotes(token: Column) -> Column:
        # Use a line feed as the placeholder for escaped backslashes; no valid string contains one.
        content = token.substr(lit(2), length(token) - 2)
        for old, new in (
            ("\\\\", "\n"),
            ("\\'", "'"),
            ('\\"', '"'),
            ('"', '\\"'),
            ("\n", "\\\\"),
        ):
            content = replace(content, lit(old), lit(new))
        return when(token.contains("'"), _quote(content)).otherwise(token)

    tokens = regexp_extract_all(valid_json, lit(rf"""{_QUOTED}|[^"'\s]++"""), 0)
    return array_join(transform(tokens, normalize_quotes), "")


def _split_members(compact: Column) -> Column:
    """Split a minified object into one string per top-level member."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        delimited = regexp_replace(token, rf'\G((?:[^",]++|{_STRING})*+),', "$1\n")
        lines = concat(acc["lines"], when(depth == 0, delimited).otherwise(token))
        return struct(depth.alias("depth"), lines.alias("lines"))

    body = compact.substr(lit(2), length(compact) - 2)
    tokens = regexp_extract_all(body, lit(rf'(?:[^"{{}}\[\]]++|{_STRING})++|.'), 0)
    initial = struct(lit(0).alias("depth"), lit("").alias("lines"))
    return split(aggregate(tokens, initial, append_token)["lines"], "\n")


def _preserve_number_literals(text: Column, single_quotes: bool) -> Column:
    """Quote all non-null top-level values if the parser might reformat a number in `text`."""

    def quote_value(member: Column) -> Column:
        key = regexp_extract(member, rf"\A{_STRING}:", 0)
        value = member.substr(length(key) + 1, length(member))
        escaped = _quote(regexp_replace(value, r'["\\]', r"\\$0"))
        is_string_or_null = member.rlike(rf'\A{_STRING}:["n]')
        return when(is_string_or_null, member).otherwise(concat(key, escaped))

    needs_quoting = (
        text.rlike(_NONCANONICAL_NUMBER)
        & _parse_struct(text, [], single_quotes).isNotNull()
    )
    quoted_object = _build_object(
        transform(_let(_minify(text), _split_members), quote_value)
    )
    return when(needs_quoting, quoted_object).otherwise(text)


def _quote(content: Column) -> Column:
    return concat(lit('"'), content, lit('"'))


def _build_object(members: Column) -> Column:
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _is_last_occurrence(keys: Column, index: Column) -> Column:
    return ~array_contains(F.slice(keys, index + 2, size(keys)), keys[index])


def _has_duplicates(items: Column) -> Column:
    return size(array_distinct(items)) < size(items)


def _extract_plain_value(text: Column, name: str) -> Column:
    prefix = f'"{name}":"'
    return when(
        text.contains(prefix),
        substring_index(substring_index(text, prefix, -1), '"', 1),
    )


def _parse_struct(text: Column, fields: Sequence[str], single_quotes: bool) -> Column:
    def unwrap(item: Column, sentinel: Column) -> Column:
        return when(
            sentinel["_seal"] == _SENTINEL_TOKEN,
            item.dropFields("_seal") if fields else item,
        )

    item_type = f"struct<{', '.join([*fields, '_seal string'])}>"
    return _parse_with_sentinel(text, item_type, single_quotes, unwrap)


def _parse_with_sentinel(
    text: Column,
    item_type: str,
    single_quotes: bool,
    unwrap: Callable[[Column, Column], Column],
) -> Column:
    def validate_and_unwrap(parsed: Column) -> Column:
        items = parsed["_items"]
        is_well_formed = parsed["_broken"].isNull() & (size(items) == 2)
        return when(is_well_formed, unwrap(items[0], items[1]))

    wrapped = concat(lit('{"_items":['), text, lit(f",{_SENTINEL_OBJECT}]}}"))
    schema = f"_items array<{item_type}>, _broken string"
    parsed = from_json(wrapped, schema, _parser_options(single_quotes))
    is_braced = (text.startswith("{") & text.endswith("}")) | text.rlike(_BRACED_TEXT)
    return when(is_braced, _let(parsed, validate_and_unwrap))


def _parser_options(single_quotes: bool) -> dict[str, str]:
    return {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "maxStringLen": str(2**31 - 1),
        "columnNameOfCorruptRecord": "_broken",
    }


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]
