"""Test column expressions against Python's parsers and decimal arithmetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from rackpulse.functions import alerts
from rackpulse.functions.clock import (
    floor_to_multiple,
    time_of_day,
    timestamp_string_between,
    utc_day,
)
from rackpulse.functions.csv_cells import split_csv_line, unquote
from rackpulse.functions.parsing import (
    concat_date_time,
    parse_decimal,
    epoch_seconds,
    finite_or_null,
)
from rackpulse.functions.rounding import round_binary, round_decimal
from rackpulse.metrics import Thresholds
from rackpulse.operators.messages import decode
from tests.awkward_fleet import (
    INVALID_NUMBERS,
    INVALID_PAYLOADS,
    INVALID_TIMESTAMPS,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_PAYLOADS,
)
from tests.builders import make_df, time_text


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"position int, x {data_type}")
    return [
        row[1]
        for row in sorted(df.select("position", expression(F.col("x"))).collect())
    ]


def test_epoch_seconds_parses_only_valid_timestamps(spark):
    seconds = [0, -1, 951782400, 1741487400, 253402300799]
    assert evaluate(spark, epoch_seconds, map(time_text, seconds)) == seconds
    assert set(evaluate(spark, epoch_seconds, INVALID_TIMESTAMPS)) == {None}


def test_parses_only_finite_decimal_numbers(spark):
    def parse_number(text):
        return finite_or_null(parse_decimal(text))

    assert evaluate(spark, parse_number, EDGE_CASE_NUMBERS) == [
        float(text) for text in EDGE_CASE_NUMBERS
    ]
    assert set(
        evaluate(spark, parse_number, [*INVALID_NUMBERS, "e5", "1e", "--1", "+ 1", " "])
    ) == {None}


def test_concat_date_time_strips_whitespace_around_time(spark):
    timestamps = evaluate(
        spark,
        lambda ts: concat_date_time(F.lit("d"), ts),
        [" 1:2\t", " x y\n", "", None],
    )
    assert timestamps == ["d 1:2", "d x y", "d ", None]


def test_time_functions_use_utc_before_and_after_epoch(spark):
    seconds = [-1, 0, 86399, 1741487400]
    assert evaluate(spark, time_of_day, seconds, "bigint") == [
        time_text(s)[11:] for s in seconds
    ]
    assert evaluate(spark, utc_day, [-1, 0], "bigint") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate(
        spark, lambda x: floor_to_multiple(x, 10), [-11, -10, 9], "bigint"
    ) == [-20, -10, 0]


def test_timestamp_string_between_accepts_bound_beyond_max_timestamp(spark):
    timestamps = [time_text(4), time_text(5), "9999-12-31 23:59:59"]
    assert evaluate(
        spark, lambda x: timestamp_string_between(x, 5, 10**12), timestamps
    ) == [False, True, True]


@pytest.mark.parametrize(
    ("rounding", "spelling"), [(round_binary, float), (round_decimal, repr)]
)
def test_rounding_matches_decimal_half_up(spark, rounding, spelling):
    rng = random.Random(3)
    midpoints = [
        (2 * rng.randrange(10 ** rng.randrange(1, 9)) + 1) / 200 for _ in range(3000)
    ]
    numbers = [0.0, 0.015, 0.045, 0.125, 0.375, 5000.025, 1e-300, 1e15, *midpoints]
    numbers += [
        math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (0, math.inf)
    ]
    numbers += [rng.uniform(0, 200) for _ in range(3000)]
    numbers += [-number for number in numbers]
    expected = [
        float(Decimal(spelling(number)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for number in numbers
    ]
    assert evaluate(spark, rounding, numbers, "double") == expected


def test_alerts_require_values_strictly_above_threshold(spark):
    thresholds = Thresholds(1, 1, 1, 1)
    pairs = [[2.0, 2.0], [2.0, 1.0], [1.0, 2.0], [1.0, 1.0], [2.0, None], [None, 2.0]]

    def get_labels(rule):
        return evaluate(
            spark, lambda x: rule(x[0], x[1], thresholds), pairs, "array<double>"
        )

    assert get_labels(alerts.cpu_mem_alert) == [*alerts.LABELS[:3], "", "", ""]
    assert get_labels(alerts.net_disk_alert) == [
        *alerts.LABELS[3:],
        None,
        *alerts.LABELS[4:],
    ]


@pytest.mark.parametrize("level", [0, -1, math.nan, math.inf])
def test_thresholds_must_be_positive_and_finite(level):
    with pytest.raises(ValueError, match="net threshold"):
        Thresholds(net=level)


def test_split_csv_line_enforces_strict_quoting(spark):
    expected_by_line = {
        "a,,b ": ["a", None, "b "],
        ",": [None, None],
        '"a,b","","""",c': ["a,b", None, '"', "c"],
        '"a"",""b",': ['a","b', None],
        '"open,b': None,
        'a"b,c': None,
        '"a" ,b': None,
    }
    cells = evaluate(
        spark, lambda line: F.transform(split_csv_line(line), unquote), expected_by_line
    )
    assert cells == list(expected_by_line.values())


def test_payload_decodes_if_and_only_if_single_json_object(spark):
    # Fuzz the decoder with synthetic corruption: random edits to a valid payload.
    valid_payload = '{"timestamp": "2025-03-09 10:00:00", "server_id": "a", "metric": "cpu", "value": 10.5}'
    rng = random.Random(5)
    injection_payload = '{"metric":"cpu"},{"value":"end of payload"}]} junk'
    payloads = [
        valid_payload,
        injection_payload,
        *INVALID_PAYLOADS,
        *EDGE_CASE_PAYLOADS,
    ]
    for _ in range(4000):
        pos = rng.randrange(len(valid_payload) + 1)
        fragment = rng.choice(
            [*'{}[]",:\\ 0-.e\n\x01é', "", '"x": 1,', "NaN", "\\u0041"]
        )
        payloads.append(
            valid_payload[:pos]
            + fragment
            + valid_payload[pos + rng.choice([0, 0, 1, 2, 99]) :]
        )

    def parse_json_object(payload):
        try:
            message = json.loads(payload)
        except (TypeError, ValueError):
            return None
        return message if isinstance(message, dict) else None

    for row in decode(make_df(spark, zip(payloads), "payload string")).collect():
        message = parse_json_object(row.payload)
        assert row.decodes == (message is not None), row
        for name in ("timestamp", "server_id", "metric"):
            field = (message or {}).get(name)
            is_string_or_null = field is None or isinstance(field, str)
            assert (
                row[name] if is_string_or_null else json.loads(row[name])
            ) == field, row
        value = (message or {}).get("value")
        if type(value) in (int, float):
            assert row.value == (value if math.isfinite(value) else None), row


def test_decode_normalizes_numeric_server_ids_and_preserves_strings(spark):
    payloads = [
        (f'{{"server_id": {value}}}',) for value in ("1.50", "1.5", "1e2", '"1.50"')
    ]
    decoded = decode(make_df(spark, payloads, "payload string")).collect()
    assert [row.server_id for row in decoded] == ["1.5", "1.5", "100.0", "1.50"]
