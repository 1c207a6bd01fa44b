"""Test that JSON parsing rejects malformed input and does not coerce types. The malformed samples are synthetic."""

import json
import random

from pyspark.sql import functions as F

from seasonlake.functions import json_text
from seasonlake.operators.documents import with_int_fields
from seasonlake.plans import incoming, lookups, quality
from tests.builders import breakdown, match, match_record, response
from tests.compare import assert_rows_equal, rows_of

VALID_JSON_SAMPLES = [
    '{"red":{"n":7},"blue":{"n":3,"s":"a\\"}"}}',
    '[{"key":"a","n":[1,2.5e1,null]},true]',
    "[]",
]
MUTATION_FRAGMENTS = [
    *"{}[],:\"'\\ \t0-.e",
    "NaN",
    ',"closed":true}',
    ',"x":null}}',
    ',"error":"busy"',
    "],[",
    "},{",
]


def generate_mutated_json(count):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(VALID_JSON_SAMPLES)
        for _ in range(rng.randint(0, 2)):
            offset = rng.choice([len(text), rng.randint(0, len(text))])
            text = (
                text[:offset]
                + rng.choice(["", *MUTATION_FRAGMENTS])
                + text[offset + rng.randint(0, 1) :]
            )
        yield text


def is_strict_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_validation_of_mutated_json_matches_strict_parser(spark):
    mutated_df = spark.createDataFrame(
        [(text,) for text in set(generate_mutated_json(6000))], "score_breakdown string"
    )
    parsed_df = with_int_fields(mutated_df, {"n": "red.n"}).withColumn(
        "sound", json_text.is_valid_json(F.col("score_breakdown"))
    )
    for text, parsed_value, is_valid in rows_of(parsed_df):
        assert is_valid == is_strict_json(text), text
        assert is_valid or parsed_value is None, text


def test_response_with_trailing_fields_does_not_supersede_older_valid_response(
    spark, export
):
    valid_response = response(1, [match_record(match("2026a_qm1"))])
    empty_feeds = dict.fromkeys(("feed_events", "feed_awards", "feed_teams"), ())
    root = export(
        feed_matches=[valid_response, response(2, '[],"error":"busy"', minute=1)],
        **empty_feeds,
    ).root
    assert_rows_equal(
        incoming.ingest_matches(spark, root).select("key"), [("2026a_qm1",)]
    )
    assert (
        quality.feed_validation_report(spark, root).agg(F.sum("unusable")).first()[0]
        == 1
    )


def test_breakdown_with_trailing_fields_yields_null_points(spark, export):
    malformed_breakdown = breakdown(
        "2024a_qm1", '{"red":{"autoPoints":7}},"blue":{"autoPoints":3}'
    )
    assert_rows_equal(
        lookups.avg_auto_points(
            spark, export(score_breakdowns=[malformed_breakdown]).root
        ),
        [(None,)],
    )


def test_malformed_recipient_does_not_drop_valid_recipients(spark, export):
    recipient_lists = [
        '[{"team_key":"team1"},{"team_key":"team2","x":1,"x":2}]',
        '[{"team_key":"team3"},7,"{\\"team_key\\":\\"team4\\"}"]',
        '"[{\\"team_key\\":\\"team5\\"}]"',
    ]
    records = (
        f'{{"award_type":{code},"name":"A","recipient_list":{text}}}'
        for code, text in enumerate(recipient_lists)
    )
    awards_df = incoming.ingest_awards(
        spark, export(feed_awards=[response(1, f"[{','.join(records)}]")]).root
    )
    assert_rows_equal(
        awards_df.select("award_type", "team_key"),
        [(0, "team1"), (0, "team2"), (1, "team3"), *[(1, None)] * 2],
    )


def test_strings_containing_json_are_not_coerced(spark, export):
    documents = ['{"red":{}}', "7", "[1]", {"red": {"note": '{"a":1}'}}]
    records = [
        match_record(match(f"2026a_qm{n}"), score_breakdown=document)
        for n, document in enumerate(documents)
    ]
    serialized_record = json.dumps(match_record(match("2026a_qm9")))
    responses = [
        response(n, [record, *[serialized_record] * (n % 2)], page=n)
        for n, record in enumerate(records)
    ]
    ingested_rows = sorted(
        rows_of(
            incoming.ingest_score_breakdowns(spark, export(feed_matches=responses).root)
        )
    )
    assert [json.loads(text) for _, _, text in ingested_rows] == documents
