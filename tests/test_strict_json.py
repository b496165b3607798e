"""Check strict JSON parsing against Python's JSON parser. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.support import collect_records
from wardlake.functions import strict_json
from wardlake.sources.literal import create_literal_df

SAMPLE = '{"id": "a\\"b", "n": -1.5e3, "part": {"list": [{"x": "é"}, {"x": null}], "on": true}}'
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        " {}\n",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{}]}",
    ),
    *(
        "{'id': 'a'}",
        '{"id": "a",}',
        '{id: "a"}',
        '{"id": "a"} x',
        '{"id": "a"}}',
        '{"n": 01}',
    ),
    *(
        '{"n": NaN}',
        '{"n": +1}',
        '{"id": "a\tb"}',
        '{"id": "\\x"}',
        '{"a": 1 /* note */}',
    ),
    *(
        '{"id": "a", "id": "b"}',
        '{"part": 5, "id": "a", "id": "b"}',
        '{"id": "a"}, "more": 1',
    ),
]


def generate_fuzzed_texts(count: int = 1500) -> list[str]:
    rng = random.Random(1)

    def mutate_sample() -> str:
        start = rng.randrange(len(SAMPLE))
        inserted = rng.choice(["", "", *'{}[]",:\\ 0'])
        return (
            SAMPLE[:start] + inserted + SAMPLE[start + rng.choice([0, 1, 1, 5, 200]) :]
        )

    return [SAMPLE, *EDGE_CASE_TEXTS, *(mutate_sample() for _ in range(count))]


def parse(text: str) -> tuple[bool, object]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return True, json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False, None


def evaluate(spark, texts, column_fn) -> dict:
    strict_json.allow_duplicate_keys(spark)
    df = create_literal_df(spark, ({"text": text} for text in texts), "text string")
    rows = collect_records(df.withColumn("result", column_fn(F.col("text"))))
    return {row["text"]: row["result"] for row in rows}


def test_is_valid_json_matches_python_parser(spark):
    results = evaluate(spark, generate_fuzzed_texts(), strict_json.is_valid_json)
    assert results == {text: parse(text)[0] for text in results}


def test_parse_object_accepts_valid_objects_and_rejects_other_input(spark):
    schema = "id string, part struct<list array<struct<x string>>>"
    results = evaluate(
        spark,
        generate_fuzzed_texts(),
        lambda text: strict_json.parse_object(text, schema),
    )
    for text, parsed in results.items():
        document = parse(text)[1]
        assert (parsed is not None) == isinstance(document, dict), text
        assert parsed is None or parsed["id"] == document.get("id"), text


def test_type_mismatch_does_not_affect_other_fields(spark):
    text = (
        '{"list": [5, {"x": "kept"}, [1], null], "one": [{"x": "no"}], "id": "after"}'
    )
    schema = "list array<struct<x string>>, one struct<x string>, id string"
    parsed = evaluate(
        spark, [text], lambda text: strict_json.parse_object(text, schema)
    )[text]
    assert parsed["list"] == [None, {"x": "kept"}, None, None]
    assert (parsed["one"], parsed["id"]) == (None, "after")


def test_only_top_level_private_keys_are_removed(spark):
    document = {
        "_note": {"a": 1},
        "quoted": 'say "_hi"\n',
        "looks_like_json": '{"a": 1}',
        "whole": 7.0,
        "nested": {"_kept": [1, None, "ü"]},
        "nothing": None,
        'odd"key': True,
    }
    (result,) = evaluate(
        spark, [json.dumps(document)], strict_json.without_private_keys
    ).values()
    del document["_note"]
    assert json.loads(result) == document
    assert isinstance(json.loads(result)["whole"], float)
