"""Tests for raw weather response validation, using synthetic valid and corrupted responses."""

import json
import random
import re
from decimal import Decimal

from martwright.plans import weather_replies
from tests.comparison import collect_rows
from tests.made_up import make_weather_response, create_responses_df

VALID_BODY = json.dumps(make_weather_response())
UNREADABLE_RESULT = ("unreadable", [], [])
FRACTIONAL_FIELDS = {
    "temp",
    "temp_max",
    "temp_min",
    "feels_like",
    "speed",
    "lat",
    "lon",
}


def get_validation_results(spark, bodies) -> list[tuple | None]:
    rejected_rows = collect_rows(
        weather_replies.get_rejected_responses(
            weather_replies.parse_responses(create_responses_df(spark, bodies))
        )
    )
    rejections_by_id = {row[0]: row[1:4] for row in rejected_rows}
    return [rejections_by_id.get(response_id) for response_id in range(len(bodies))]


def make_body_with_extra_fields(fields: str) -> str:
    return f"{VALID_BODY[:-1]}, {fields}}}"


def test_body_must_be_exactly_one_json_object(spark):
    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY * 2,
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}]",
        f"{VALID_BODY},1]",
    ]
    invalid_bodies += [
        f"{VALID_BODY} x",
        VALID_BODY.replace('"', "'"),
        make_body_with_extra_fields('"x": NaN'),
        make_body_with_extra_fields('"x": 01'),
        make_body_with_extra_fields('"x": "\t"'),
    ]
    valid_bodies = [
        VALID_BODY,
        f" \n{VALID_BODY}\r\n\t",
        json.dumps(make_weather_response(), indent=2),
    ]
    assert get_validation_results(spark, invalid_bodies + valid_bodies) == [
        UNREADABLE_RESULT
    ] * len(invalid_bodies) + [None] * len(valid_bodies)


def test_duplicate_keys_use_last_value_and_keys_are_case_sensitive(spark):
    bodies = [
        make_body_with_extra_fields('"cod": "x", "cod": 1'),
        make_body_with_extra_fields('"cod": null'),
        VALID_BODY.replace('"name"', '"Name"'),
    ]
    assert get_validation_results(spark, bodies) == [
        None,
        ("bad_fields", ["cod"], []),
        ("bad_fields", ["name"], []),
    ]


def test_integer_fields_accept_only_whole_64_bit_values(spark):
    valid_tokens = [
        "7",
        "7.0",
        "7e2",
        '"7"',
        '"-7.00"',
        "9223372036854775807",
        "-9223372036854775808",
    ]
    invalid_tokens = [
        "7.5",
        '"7e2"',
        '" 7"',
        '""',
        "true",
        "[7]",
        "9223372036854775808",
        "1e30",
    ]
    results = get_validation_results(
        spark,
        [
            make_body_with_extra_fields(f'"cod": {token}')
            for token in valid_tokens + invalid_tokens
        ],
    )
    assert results == [None] * len(valid_tokens) + [("bad_fields", [], ["cod"])] * len(
        invalid_tokens
    )


def test_unknown_keys_are_ignored_and_do_not_satisfy_required_fields(spark):
    extra_keys_body = make_weather_response(
        **{f"key{i}": i for i in range(3_000)}, deep={"a": [{"b": {}}, 1]}
    )
    schema_like_key_body = VALID_BODY.replace(
        '"base": "masts"', '"a: BIGINT, base": "masts"'
    )
    assert get_validation_results(spark, [extra_keys_body, schema_like_key_body]) == [
        None,
        ("bad_fields", ["base"], []),
    ]


def test_typed_records_have_cast_values_and_renamed_fields(spark):
    body = make_weather_response(
        city_id="12.0", temp="-3.25", descriptions=["névoa", 'a "b"'], cod=2e2
    )
    (record,) = weather_replies.parse_typed_records(
        create_responses_df(spark, [body, "{}"])
    ).collect()
    assert (record.id_, record.cod, record.main_.temp, record.sys_.country) == (
        12,
        200,
        -3.25,
        "XB",
    )
    assert [(item.main_, item.description) for item in record.weather] == [
        ("Murky", "névoa"),
        ("Murky", 'a "b"'),
    ]


def _find_invalid_fields(value, template, path=""):
    """Reference validator: yield (path, is_missing) for each invalid field, using a valid response as the template."""
    if value is None:
        yield path, True
    elif isinstance(template, (dict, list, str)) and not isinstance(
        value, type(template)
    ):
        yield path, False
    elif isinstance(template, dict):
        for key in template:
            yield from _find_invalid_fields(
                value.get(key), template[key], f"{path}.{key}".lstrip(".")
            )
    elif isinstance(template, list):
        for element in value:
            yield from (
                _find_invalid_fields(element, template[0], path)
                if element is not None
                else [(path, False)]
            )
    elif not isinstance(template, str):
        is_decimal_string = isinstance(value, str) and re.fullmatch(
            r"-?[0-9]{1,18}(\.[0-9]+)?", value
        )
        number = (
            Decimal(value) if is_decimal_string or type(value) in (int, float) else None
        )
        min_value, max_value = (
            (0, weather_replies.MAX_EPOCH_SECONDS)
            if path == "dt"
            else (-(2**63), 2**63 - 1)
        )
        may_be_fractional = path.split(".")[-1] in FRACTIONAL_FIELDS
        if number is None or not (
            may_be_fractional or min_value <= number <= max_value and number % 1 == 0
        ):
            yield path, False


def test_validation_matches_reference_on_randomly_corrupted_responses(spark):
    rng = random.Random(1)
    fuzz_values = [
        None,
        True,
        3,
        -1,
        2.0,
        2.5,
        1e300,
        "4",
        "4.0",
        "4.5",
        "x",
        "",
        [],
        [None, 1],
        [{}],
        {},
        {"all": "1"},
    ]
    responses = []
    for _ in range(1_500):
        response = make_weather_response(descriptions=["a", "b"][: rng.randrange(3)])
        json_objects = [
            response,
            *(value for value in response.values() if isinstance(value, dict)),
            *response["weather"],
        ]
        for json_object in rng.sample(json_objects, rng.randrange(3)):
            key = rng.choice([*json_object, "extra"])
            json_object[key] = rng.choice(fuzz_values)
            if rng.random() < 0.15:
                del json_object[key]
        responses.append(response)

    expected = []
    for response in responses:
        invalid_fields = set(_find_invalid_fields(response, make_weather_response()))
        missing, mistyped = (
            sorted(
                path
                for path, is_missing in invalid_fields
                if is_missing == select_missing
            )
            for select_missing in (True, False)
        )
        expected.append(("bad_fields", missing, mistyped) if invalid_fields else None)
    assert get_validation_results(spark, responses) == expected
