"""Test the JSON functions against Python's parser. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import array, col, lit

from tests.helpers import evaluate_expression, make_wrapper_injection
from windrow.functions.json import (
    extract_path,
    from_python_constants,
    is_object,
    normalize_object,
    text_fields,
    text_members,
    parse_typed_fields,
    with_members,
    parse_trusted_fields,
)

SEEDS = [
    '{"a":"1","b":"x y"}',
    '{"a":"1","a":"2","b":""}',
    '{"b":"a","ba":"é","c":":"}',
    '{"a":5,"b":null,"c":{"a":"deep"},"d":[1,{"e":true}]}',
    ' {\n "a": "q\\"\\u3042\\\\", "b": -0.5 }\r\n',
    "{}",
]
NOT_OBJECTS = [
    '{"a":"1"} x',
    '{"a":"1"}{"a":"2"}',
    '{"a":"1"},{"a":"2"}',
    '{"a":"1"},{"a":"2"}]}',
    '{"a":"1"}]}',
    make_wrapper_injection('{"a":"1"}'),
    make_wrapper_injection('{"a":1.0}'),
    '{"a":"1"}}',
    '{"a":"1",}',
    '{"a":"tab\there"}',
    '{"a":"\\q"}',
    '{"c":{"d":True},"a":"1"}',
    '{"a":NaN}',
    '{"a":01}',
    '\ufeff{"a":"1"}',
    '[{"a":"1"}]',
    '"{}"',
    "null",
    " ",
    "",
]


def python_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts():
    """Return valid objects, invalid inputs and thousands of objects fuzzed by one or two characters."""
    rng = random.Random(7)

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ a1\n'])
        return text[:position] + inserted + text[position + rng.randrange(2) :]

    mutated_once = [mutate(rng.choice(SEEDS)) for _ in range(2000)]
    return SEEDS + NOT_OBJECTS + mutated_once + [mutate(text) for text in mutated_once]


def assert_text_matches_value(actual, expected):
    assert (
        actual if expected is None or isinstance(expected, str) else json.loads(actual)
    ) == expected


def test_is_object_accepts_only_complete_objects(spark, texts):
    assert not any(python_object(text) is not None for text in NOT_OBJECTS)
    actual = evaluate_expression(spark, [*texts, None], "string", is_object(col("x")))
    assert actual == [python_object(text) is not None for text in texts] + [False]


def test_text_fields_match_python_parser(spark, texts):
    parsed = evaluate_expression(
        spark, texts, "string", text_fields(col("x"), ["a", "b"])
    )
    for text, fields in zip(texts, parsed):
        expected = python_object(text)
        assert (fields is None) == (expected is None), text
        for name in fields or ():
            assert_text_matches_value(fields[name], expected.get(name))


def test_text_members_match_python_parser(spark, texts):
    parsed = evaluate_expression(spark, texts, "string", text_members(col("x")))
    for text, members in zip(texts, parsed):
        expected = python_object(text)
        assert (members is None) == (expected is None), text
        assert sorted(key for key, _ in members or ()) == sorted(expected or ())
        for key, value in members or ():
            assert_text_matches_value(value, expected[key])


def test_with_members_returns_single_line_with_unique_keys(spark, texts):
    merged_col = with_members(
        normalize_object(col("x")), {"b": lit("new"), "z": lit("last")}
    )
    for text, line in zip(
        texts, evaluate_expression(spark, texts, "string", merged_col)
    ):
        expected = python_object(text)
        if expected is None:
            assert line is None, text
            continue
        assert "\n" not in line
        assert json.loads(line) == expected | {"b": "new", "z": "last"}
        assert len(json.loads(line, object_pairs_hook=list)) == len(json.loads(line))


def test_trusted_fields_match_python_parser_for_any_key_layout(spark, texts):
    objects = [obj for obj in map(python_object, texts) if obj is not None]
    objects += [{"a": ",", "b": ":"}, {"a": "", "b": "}"}, {"b": "1", "a": "2"}]
    records = [
        json.dumps(obj, separators=(",", ":"), ensure_ascii=False) for obj in objects
    ]
    parsed = evaluate_expression(
        spark, records, "string", parse_trusted_fields(col("x"), ["a", "b"])
    )
    for expected, fields in zip(objects, parsed, strict=True):
        assert fields.pop("other_keys") == ",".join(
            sorted(expected.keys() - {"a", "b"})
        )
        for name, value in fields.items():
            assert_text_matches_value(value, expected.get(name))


def test_duplicate_keys_at_multiple_depths_resolve_to_last_value(spark):
    merged_col = with_members(normalize_object(col("x")), {"b": lit("new")})
    [line] = evaluate_expression(
        spark, ['{"b":1,"c":{"d":1,"d":2}}'], "string", merged_col
    )
    assert json.loads(line) == {"b": "new", "c": {"d": 2}}


NUMBERS = [
    "7.0",
    "1e400",
    "12345678901234567.890",
    "-0",
    "1E+2",
    '[0.10,{"x,":"]\\\\","y":1e2}]',
]


@pytest.mark.parametrize("lead", ["", '"a":1.5, "b":{"a":[1,2]}, "\\u0061":",",\n'])
def test_values_are_preserved_verbatim_with_and_without_duplicate_keys(spark, lead):
    texts = [f"""{{{lead}"a": {number} ,'c':'\\u00e9 "'}}""" for number in NUMBERS]
    input_col = col("x")
    merged_col = with_members(
        normalize_object(input_col, single_quotes=True), {"b": lit("new")}
    )
    outputs_col = array(
        text_fields(input_col, ["a"], True)["a"],
        text_members(input_col, True)["a"],
        merged_col,
    )
    assert evaluate_expression(spark, texts, "string", outputs_col) == [
        [number, number, f'{{"a":{number},"c":"\\u00e9 \\"","b":"new"}}']
        for number in NUMBERS
    ]


def test_single_quotes_are_accepted_only_when_enabled(spark):
    text = ["""{'a':'say "hi"', "b":['it\\'s']}"""]
    assert evaluate_expression(spark, text, "string", normalize_object(col("x"))) == [
        None
    ]
    [line] = evaluate_expression(
        spark, text, "string", normalize_object(col("x"), single_quotes=True)
    )
    assert json.loads(line) == {"a": 'say "hi"', "b": ["it's"]}


def test_python_constants_are_converted_only_outside_strings(spark):
    payload = {
        "True": 'say "None"',
        "it's": [True, None, False, True],
        "back\\": "False",
        "n": None,
    }
    normalized_col = normalize_object(
        from_python_constants(col("x")), single_quotes=True
    )
    line, invalid_result = evaluate_expression(
        spark, [repr(payload), '{"a":Trueish}'], "string", normalized_col
    )
    assert json.loads(line) == payload and invalid_result is None


def test_parses_very_large_flat_object(spark):
    members = {f"key{i}": "v" * 20 for i in range(50_000)} | {"a": "end"}
    text = json.dumps(members, separators=(",", ":"))
    assert evaluate_expression(
        spark, [text], "string", text_fields(col("x"), ["a"])
    ) == [{"a": "end"}]


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = [
        '{"n":1,"s":"a"}',
        '{"n":"1","s":"b"}',
        '{"n":[1],"s":"c"}',
        '{"n":"1","s":"d"} x',
    ]
    fields_col = parse_typed_fields(col("x"), ["n bigint", "s string"])
    parsed = evaluate_expression(spark, texts, "string", fields_col)
    assert parsed == [
        {"n": 1, "s": "a"},
        {"n": None, "s": "b"},
        {"n": None, "s": "c"},
        None,
    ]


def test_extract_path_reads_only_complete_objects(spark):
    texts = ['{"a":[{"b":"\\u00e9"},5]}', '{"a":[{"b":null},{"b":"x"}]}', '{"a":[]}']
    texts.append('{"a":[{"b":"cut off"}]')
    actual = evaluate_expression(
        spark, texts, "string", extract_path(col("x"), "$.a[0].b")
    )
    assert actual == ["é", None, None, None]
