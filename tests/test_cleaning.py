"""Test validation of raw and cleaned messages. The corrupted payloads are synthetic."""

import json

from platterwatch.jobs.intake import IngestTracker, IngestCounts
from platterwatch.operators import cleaning
from platterwatch.operators.reading_messages import (
    cleaned_fields,
    encode_cleaned,
    judge_cleaned,
)
from platterwatch.operators.repair import repair_messages
from platterwatch.schemas import HOURS, READING_FIELDS, TEMPERATURE
from tests.builders import (
    day_timestamp,
    cleaned_payload,
    make_df,
    message,
    day_millis,
    make_record,
    collect_sorted_rows,
)

REJECTION_CASES = [
    ({}, None),
    ({"date": "2024-02-29T23:59:59.999999"}, None),
    ({"date": "2023-04-01"}, "bad_date"),
    ({"date": "2023-04-01T00:00:00"}, "bad_date"),
    ({"date": "2023-04-01 00:00:00.000000"}, "bad_date"),
    ({"date": "2023-02-29T00:00:00.000000"}, "bad_date"),
    ({"date": "2023-04-01T00:00:60.000000"}, "bad_date"),
    ({"date": "0000-04-01T00:00:00.000000"}, "bad_date"),
    ({"date": "2023-04-01T00:00:00.000000\n"}, "bad_date"),
    ({"date": "", "serial": ""}, "bad_date"),
    ({"serial": "SN-1\n"}, None),
    ({"serial": "SN-1\r"}, "bad_serial"),
    ({"serial": "SN-1\r\n"}, "bad_serial"),
    ({"serial": "SN-1\n\n"}, "bad_serial"),
    ({"serial": "\n"}, "bad_serial"),
    ({"serial": "sn-1", "model": ""}, "bad_serial"),
    ({"model": " padded \n"}, None),
    ({"model": "A/B", "failure": ""}, "bad_model"),
    ({"model": "éco"}, "bad_model"),
    ({"failure": ""}, "missing_field"),
    ({"failure": "x", "vault": ""}, "missing_field"),
    ({"failure": "1", "degrees": ""}, "missing_field"),
    ({"failure": "1.0"}, "bad_number"),
    ({"failure": " "}, "bad_number"),
    ({"vault": "2147483648"}, "bad_number"),
    ({"vault": "1000\n"}, "bad_number"),
    ({"degrees": "31."}, "bad_number"),
    ({"degrees": "3e1"}, "bad_number"),
    ({"degrees": "٣١"}, "bad_number"),
]


def messages(spark, payloads):
    return make_df(spark, [message(payload) for payload in payloads])


def collect_in_message_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "message_id", *columns)]


def validate_records(spark, overrides):
    return cleaning.judge_raw(
        messages(spark, [json.dumps(make_record(**fields)) for fields in overrides])
    )


def test_rejection_reason_is_first_failed_rule(spark):
    overrides = [fields for fields, _ in REJECTION_CASES]
    reasons = [
        reason
        for (reason,) in collect_in_message_order(
            validate_records(spark, overrides), "reason"
        )
    ]
    assert list(zip(overrides, reasons)) == REJECTION_CASES


def test_decoding_requires_string_array_of_minimum_length(spark):
    valid_payload = json.dumps(make_record())
    not_arrays = [
        None,
        "",
        "null",
        "{}",
        valid_payload[:-1],
        valid_payload + "]",
        valid_payload * 2,
        valid_payload[:-1] + ",]",
        valid_payload[:-1] + ", 1]",
    ]
    too_short = ["[]", " [ ] ", json.dumps(make_record()[:25])]
    decoded_df = cleaning.decode_raw(
        messages(spark, [*not_arrays, *too_short, f"\n{valid_payload} "])
    )
    assert collect_in_message_order(decoded_df, "reason") == [("not_array",)] * len(
        not_arrays
    ) + [("too_short",)] * 3 + [(None,)]


def test_decoding_unescapes_and_otherwise_preserves_values(spark):
    fields = make_record("never", ' q"\\\n', "é\U0001f4be", "", " 7", "x")
    decoded_df = cleaning.decode_raw(
        messages(spark, [json.dumps(fields + ["\n" * 200_000] + ["é"] * 100_000)])
    )
    columns = (
        "date_text",
        "serial_number",
        "model",
        "failure",
        "vault_id",
        HOURS,
        TEMPERATURE,
        "reason",
    )
    assert collect_in_message_order(decoded_df, *columns) == [
        (*fields[:5], "12000.0", "x", None)
    ]


def test_casts_numeric_fields_and_truncates_temperature_towards_zero(spark):
    raw_values = [
        ("0", "1000", "31.9"),
        ("2", " +007 ", "-5.5"),
        ("-1", "-3", "100"),
        ("-0", "0", " 31.25 "),
        ("00", "1", "-0.9"),
    ]
    validated_df = validate_records(
        spark, [dict(zip(("failure", "vault", "degrees"), row)) for row in raw_values]
    )
    expected = [
        (False, 1000, 31),
        (True, 7, -5),
        (True, -3, 100),
        (False, 0, 31),
        (False, 1, 0),
    ]
    assert (
        collect_in_message_order(validated_df, "failure", "vault_id", TEMPERATURE)
        == expected
    )


def test_timestamps_parse_as_utc_during_session_time_zone_dst_gap(spark):
    validated_df = validate_records(spark, [{"date": "2023-03-12T02:30:00.000001"}])
    assert collect_in_message_order(validated_df, "event_time") == [
        (day_timestamp(-19, hours=2.5, microseconds=1),)
    ]


def test_cleaned_messages_floor_timestamps_to_millis_and_round_trip(spark):
    overrides = [
        {"date": "2023-04-01T00:00:00.001999", "serial": "A\n"},
        {"date": "1969-12-31T23:59:59.999900"},
    ]
    encoded_df = encode_cleaned(cleaning.valid(validate_records(spark, overrides)))
    expected = [
        (-1, "SN-1", "Model A_1.0", False, 1000, 31),
        (day_millis(1) + 1, "A\n", "Model A_1.0", False, 1000, 31),
    ]
    field_names = ("timestamp", *READING_FIELDS[1:])
    assert [json.loads(payload) for (payload,) in collect_sorted_rows(encoded_df)] == [
        dict(zip(field_names, row)) for row in expected
    ]
    assert (
        collect_sorted_rows(judge_cleaned(encoded_df).select(*cleaned_fields()))
        == expected
    )


def test_cleaned_message_validation_checks_types_but_not_values(spark):
    well_typed = [
        cleaned_payload(serial="lower case", degrees=-300, extra={"deep": [1]}),
        cleaned_payload(serial="5"),
    ]
    mistyped = [
        {"serial": 5},
        {"model": ["M"]},
        {"model": None},
        {"vault": "1"},
        {"degrees": 1.5},
        {"failure": "true"},
    ]
    malformed = [
        None,
        "{}",
        cleaned_payload()[:-1],
        *(cleaned_payload() + suffix for suffix in (" x", "]", "] x", ",{}]")),
    ]
    well_typed += [
        cleaned_payload(timestamp=millis) for millis in (2**62, 2**63 - 1, -(2**63))
    ]
    payloads = [
        *well_typed,
        *(cleaned_payload(**fields) for fields in mistyped),
        *malformed,
    ]
    reasons = collect_in_message_order(
        judge_cleaned(messages(spark, payloads)), "reason"
    )
    assert reasons == [(None,)] * len(well_typed) + [("unusable",)] * (
        len(mistyped) + len(malformed)
    )


def test_fast_path_decoding_matches_json_parser(spark):
    numeric_cases = [
        "0",
        "-0",
        "-7",
        "007",
        "+7",
        "7.0",
        "7e0",
        "2147483647",
        "2147483648",
        "9" * 19,
        "",
        "true",
        '"7"',
    ]
    string_cases = [
        '""',
        '" a.B-_ "',
        '"a,b"',
        '"$1"',
        '"a\\"b"',
        '"a\\u0041"',
        '"é"',
        '"a\tb"',
        "null",
        "7",
    ]
    base_payload = cleaned_payload(serial="SERIAL", vault=4242, timestamp=5353)
    payloads = [
        base_payload.replace(old, new)
        for old in ("4242", "5353")
        for new in numeric_cases
    ]
    payloads += [base_payload.replace('"SERIAL"', text) for text in string_cases] + [
        base_payload + "\n",
        base_payload.replace("false", "False"),
    ]
    payloads += [payload.replace(": ", ":").replace(", ", ",") for payload in payloads]

    # A leading space does not match the fast-path layout, which forces a fallback to the JSON parser.
    fast_path_rows, json_parser_rows = (
        collect_in_message_order(
            judge_cleaned(messages(spark, [prefix + payload for payload in payloads])),
            "reason",
            *READING_FIELDS,
        )
        for prefix in ("", " ")
    )
    assert [reason or values for reason, *values in fast_path_rows] == [
        reason or values for reason, *values in json_parser_rows
    ]
    assert sum(reason is None for reason, *_ in fast_path_rows) == 34


def test_repair_fixes_formatting_without_inferring_values(spark):
    repairable = [
        ({"date": "2023-04-02"}, {"date": "2023-04-02T00:00:00.000000"}),
        (
            {"date": "2023-04-02 03:04:05.6Z", "serial": "A\n"},
            {"date": "2023-04-02T03:04:05.600000", "serial": "A\n"},
        ),
        ({"serial": " sn-9\r\n"}, {"serial": "SN-9"}),
        ({"failure": "True", "vault": "1010.00"}, {"failure": "1", "vault": "1010"}),
        ({"degrees": "39,5"}, {"degrees": "39.5"}),
    ]
    unrepairable = [
        {"date": "2023-02-30"},
        {"date": "2023-04-02T00:00:00+02:00"},
        {"serial": "ß"},
        {"model": "A/B"},
    ]
    unrepairable += [
        {"vault": "1000.5"},
        {"degrees": "1,000"},
        {"degrees": "", "serial": "a"},
    ]
    payloads = [
        json.dumps([*make_record(**fields), "extra"])
        for fields in [*(old for old, _ in repairable), *unrepairable]
    ]
    repaired = collect_in_message_order(
        repair_messages(messages(spark, [*payloads, None, "[]"])), "payload"
    )
    assert [json.loads(payload) for (payload,) in repaired] == [
        [*make_record(**new), "extra"] for _, new in repairable
    ]


def test_rejected_records_are_counted_even_if_result_is_empty(spark):
    validated_df = validate_records(spark, [{}, {"serial": ""}, {"date": ""}])
    for condition in ("not failure", "failure"):
        tracker = IngestTracker(validated_df)
        tracker.valid.filter(condition).groupBy("vault_id").count().groupBy(
            "count"
        ).max().collect()
        assert tracker.counts() == IngestCounts(received=3, rejected=2)
