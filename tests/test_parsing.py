"""Check strict JSON parsing against Python's parser on fuzzed synthetic documents."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.awkward import ANSWERS
from tests.support import at, create_df, values
from tickertone.functions.json_values import JsonMember
from tickertone.operators.parsing import is_json, with_json_object, with_json_objects
from tickertone.plans import completions, posts, scoring

INVALID = object()
DOCUMENT = (
    '{"a":"x\\n\\u00e9","b":[1,-2.5e3,{"c":null}],"skipped":{"d":"y","e":[true]}}'
)


def parse(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def documents() -> list[str]:
    rng, fuzzed_docs = Random(7), set(ANSWERS)
    fragments = [
        *"{}[]\",:\\'\n\t\x00 /0.+-eN",
        "",
        "",
        "NaN",
        "],[",
        "},{",
        "]}",
        "/**/",
        " ",
    ]
    for _ in range(20_000):
        text = DOCUMENT
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(2) :]
            )
        fuzzed_docs.add(text)
    return sorted(fuzzed_docs)


def collect_accepted_texts(parsed_df) -> set[str]:
    return {text for (text,) in values(parsed_df.filter(F.isnotnull("value")), "text")}


def test_is_json_matches_python_parser(spark, documents):
    df = create_df(spark, "text string", zip(documents))
    valid_texts = {text for text in documents if parse(text) is not INVALID}
    assert len(valid_texts) > 500
    assert {text for (text,) in values(df.filter(is_json("text")))} == valid_texts


def test_object_validation_matches_python_parser(spark, documents):
    df = create_df(spark, "text string", zip(documents))
    object_texts = {text for text in documents if isinstance(parse(text), dict)}
    assert (
        collect_accepted_texts(with_json_object(df, "value", "text", ["a", "b"]))
        == object_texts
    )


def test_object_list_validation_matches_python_parser(spark, documents):
    def is_object_or_object_list(value) -> bool:
        elements = value if isinstance(value, list) else [value]
        return all(isinstance(element, dict) for element in elements)

    texts = {
        *documents,
        *(f" [{{}},{text}]" for text in documents),
        "{},{}",
        "{}],[{}",
        "[null]",
    }
    parsed_df = with_json_objects(
        create_df(spark, "text string", zip(texts)), "value", "text", ["a", "b"]
    )
    assert collect_accepted_texts(parsed_df) == {
        text for text in texts if is_object_or_object_list(parse(text))
    }


def test_json_member_preserves_text_and_uses_last_duplicate_key(spark):
    cases = {
        '{"a":700.0}': ("700.0", 700.0),
        '{"a":"700.0"}': ("700.0", None),
        '{"a":{"b":1,"a":2,"a":"3"}}': ('{"b":1,"a":2,"a":"3"}', None),
        '{"a":"first", "\\u0061" :\n-2}': ("-2", -2.0),
        '{"a":1,"a":null}': (None, None),
        '{"a":"\\"a\\":1","\\"a":true}': ('"a":1', None),
        '{"a":false}': ("false", None),
    }
    parsed_df = with_json_object(
        create_df(spark, "text string", zip(cases)), "value", "text", ["a"]
    )
    member = JsonMember("value", "a")
    actual = values(parsed_df.select("text", member.as_text(), member.as_number()))
    assert {row[0]: row[1:] for row in actual} == cases


def test_deeply_nested_and_very_long_values_are_valid(spark):
    nested_array = "[" * 1100 + '"]",1' + "]" * 1100
    extra_values = nested_array, f'"{"x" * 21_000_000}"', "9" * 2000
    bodies = [
        f'{{"ticker":"A","sentiment":1,"reasoning":"r","more":{value}}}'
        for value in extra_values
    ]
    replies_df = create_df(
        spark, "model_replies", enumerate([*bodies, f"[{nested_array},2,3]"])
    )
    statuses = values(
        scoring.with_verdict(replies_df, "completion"), "msg_id", "status"
    )
    assert statuses == list(enumerate(["ok", "ok", "ok", "format_error"]))
    signal_counts = values(completions.analyses(replies_df), "msg_id", "n_signals")
    assert signal_counts == list(enumerate([1, 1, 1, 3]))


def test_verdict_defaults_and_failures(spark):
    failure = ("ERROR", 0.0, "API Failure", "format_error")
    cases = {
        '{"ticker":"A","sentiment":-1,"reasoning":"r"}': ("A", -1.0, "r", "ok"),
        '{"ticker":7,"sentiment":"0.5","reasoning":null}': ("7", 0.5, None, "ok"),
        '{"ticker":"A","sentiment":5,"reasoning":"r"}': ("A", 5.0, "r", "out_of_range"),
        "{}": ("UNKNOWN", 0.0, "No reasoning provided.", "defaulted"),
        '{"ticker":"A","sentiment":null}': failure,
        '{"ticker":"A","sentiment":"high"}': failure,
        '{"ticker":"A","sentiment":true}': failure,
        '[{"ticker":"A","sentiment":1}]': failure,
        None: failure,
    }
    verdicts_df = scoring.with_verdict(
        create_df(spark, "body string", zip(cases)), "body"
    )
    assert {row[0]: row[1:] for row in values(verdicts_df)} == cases


def test_encode_decode_round_trip(spark):
    schema = "post_id string, epoch_s bigint, source string, text string, author string"
    originals = [
        (None,) * 5,
        ("p", -(1 << 63), "", '"\\\r\n\x00 \U0001f680', " Žofie "),
    ]
    messages_df = posts.encode(create_df(spark, schema, originals))
    assert values(posts.decode(messages_df), *posts.POST_COLUMNS) == originals


def test_decode_preserves_other_fields_on_type_mismatch(spark):
    payload = (
        b'{"timestamp":"1","post_id":1.0,"author":{"z":1,"a":2},"text":"a","text":"b"}'
    )
    decoded_df = posts.decode(create_df(spark, "post_messages", [(1, at(), payload)]))
    assert values(decoded_df, *posts.POST_COLUMNS) == [
        ("1.0", None, None, "b", '{"z":1,"a":2}')
    ]
