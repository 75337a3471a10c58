"""Synthetic data for a small server fleet, covering edge cases and malformed rows.

The landed rows and messages span the Unix epoch, so timestamps are both negative and positive,
and cross every bucket, block, slab and day boundary.
"""

from __future__ import annotations

import json
import random

from rackpulse.metrics import METRICS, Thresholds
from tests.builders import epoch_to_datetime, make_landed_row, time_text

SERVERS = [
    "a",
    "A",
    "a ",
    "",
    'rack, "7"',
    "größe-節点",
    "\U0001f5a5",
    "～",
    "back\\slash",
    "x\ny",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-01-01 00:00:00",
    "1970-02-30 00:00:00",
    "1970-01-01 24:00:00",
    "1970-01-01 00:00:60",
    "1970-1-1 00:00:00",
    "1970-01-01T00:00:00",
    " 1970-01-01 00:00:00",
    "1970-01-01 00:00:00\n",
    "1970-01-01 00:00:00.0",
    "1970-01-01 00:00:0٣",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "1e999",
    "41,06",
    "22.8%",
    "1f",
    "0x1p3",
    "1 2",
    ".",
    "5\t",
]
EDGE_CASE_NUMBERS = [
    " 5.0 ",
    "+7",
    "8.",
    ".5",
    "1.5E1",
    "-1",
    "-0.0",
    "0",
    "100",
    "100.5",
    "0.015",
]
INVALID_PAYLOADS = [
    None,
    "",
    "   ",
    "null",
    "12",
    '"text"',
    "plain text",
    '{"metric": "cpu"',
    '[{"metric": "cpu"}]',
    '{"metric": "cpu"} x',
    '{"metric": "cpu"}{"metric": "mem"}',
    '{"metric": "cpu"},{"metric": "mem"}',
    '{"metric": "cpu"}]}',
    '{"metric": "cpu"}}',
    '{"metric": "cpu",}',
    "{'metric': 'cpu'}",
    '{"metric": "c\\qpu"}',
    '{"metric": "c\tpu"}',
    '{"metric": "cpu", "value": nan}',
    '{"metric": "cpu", "value": +INF}',
    '{"metric": "cpu", "value": +Infinity}',
    '{"metric": "cpu", "other": [1,]}',
    '{"timestamp": "t", "server_id": "a", "metric": "cpu", "value": 01}',
    '{"timestamp": "t", "server_id": "a", "metric": "cpu", "value": 1.}',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    ' {"metric": "cpu"}\n',
    '{"Metric": "cpu"}',
    '{"metric": "", "value": true}',
    '{"metric": 5, "server_id": true, "timestamp": [1,2], "value": [1]}',
    '{"metric": "net", "server_id": {"a":1}, "value": 1e999, "error": "INF"}',
    '{"metric": "mem", "value": -Infinity, "items": {"value": 3}}',
    '{"timestamp": "1970-01-01 00:00:05", "server_id": 17, "metric": "cpu", "value": " 1e1 "}',
    '{"timestamp": "1970-01-01 00:00:05", "server_id": "a:}", "metric": "cpu", "value": -0.0}',
    '{"timestamp":"1970-01-01 00:00:05","server_id":"a:}","metric":"cpu","value":0}',
    '{"value": 2E2, "metric": "\\u0064isk", "server_id": "a", "timestamp": "1970-01-01 00:00:06"}',
]
ARCHIVE_FILES = {
    "2025-03-06/plain.csv": [
        "ts,server_id,cpu_pct,mem_pct,net_in,disk_io",
        "10:00:00,a,1,2,3,4",
        "10:00:00,a,9,,n/a, 1e1 ",
        "",
        '" 10:00:05\t","rack, ""7""","1","","3","4"',
        ',"",,,,',
        "25:00:00,a,1,2,3,4",
        "ts,server_id,cpu_pct,mem_pct,net_in,disk_io",
        "10:00:10,a,1,2,3",
        "10:00:10,a,1,2,3,4,",
        '10:00:10,"a,1,2,3,4',
        '10:00:10,a"b,1,2,3,4',
        '10:00:10,"a"b,1,2,3,4',
        " ",
    ],
    "2025-03-07/shuffled.csv": [
        'note,"disk_io",net_in,mem_pct,cpu_pct,server_id,ts,,note',
        '"' + 'long, ""quoted"" ' * 3000 + '",4,3,2,1,"""",23:59:59,,',
    ],
    "2025-03-07/twice.csv": [
        "ts,ts,server_id,cpu_pct,mem_pct,net_in,disk_io",
        "1,2,3,4,5,6,7",
    ],
    "2025-03-07/padded.csv": [
        "ts, server_id,cpu_pct,mem_pct,net_in,disk_io",
        "1,2,3,4,5,6",
    ],
    "2025-03-07/unclosed.csv": [
        'ts,server_id,cpu_pct,mem_pct,net_in,disk_io,"x',
        "1,2,3,4,5,6,7",
    ],
    "2025-03-07/blank-header.csv": ["", "ts,server_id,cpu_pct,mem_pct,net_in,disk_io"],
    "2025-03-07/header-only.csv": ["ts,server_id,cpu_pct,mem_pct,net_in,disk_io"],
    "undated.csv": [
        "ts,server_id,cpu_pct,mem_pct,net_in,disk_io",
        "10:00:00,a,1,2,3,4",
    ],
}


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    samples = _samples(rng)
    lines = [
        (name, 5 + 2 * n, text)
        for name in ARCHIVE_FILES
        for n, text in enumerate(ARCHIVE_FILES[name])
    ]
    return {
        **{
            f"{metric}_samples": _build_landed_rows(metric, samples, rng)
            for metric in METRICS
        },
        "wide_samples": _build_wide_rows(samples, rng),
        "topic_messages": _records(samples, rng),
        "sample_file_lines": lines[::-1],
    }


def _samples(rng: random.Random) -> list[tuple[int, str | None, dict[str, float]]]:
    samples = []
    for server_idx, server in enumerate([*SERVERS, None]):
        for second in range(-893 + server_idx, 700, (5, 7, 15)[server_idx % 3]):
            if server_idx % 4 == 1 and (-200 < second < 130 or second > 500):
                continue
            values = {}
            for metric_idx, metric in enumerate(METRICS):
                threshold = getattr(Thresholds(), metric)
                is_spike = (second + 40 + 300 * (server_idx // 3)) % (
                    170 + 230 * metric_idx
                ) < 70
                level_shift = 0.3 * (server_idx % 2 == 0 and second > -300)
                level = 1.15 if is_spike else 0.3 + level_shift
                is_flatline = server_idx == 3 and -100 < second < 100
                values[metric] = (
                    threshold
                    if is_flatline
                    else round(threshold * rng.gauss(level, 0.05), 3)
                )
            samples += [(second, server, values)] * rng.choice([1, 1, 1, 1, 2])
    hot_key_samples = [
        (rng.choice([-1, 0]), "a", dict.fromkeys(METRICS, n / 3)) for n in range(150)
    ]
    return samples + hot_key_samples


def _build_landed_rows(
    metric: str, samples: list[tuple], rng: random.Random
) -> list[tuple]:
    rows = [
        make_landed_row(metric, "never", "timeless", 1),
        make_landed_row(metric, time_text(3), f"only-{metric}", 1),
        make_landed_row(metric, time_text(20), "valueless", None),
        make_landed_row(
            metric, time_text(20), "half", 99 if metric in ("cpu", "net") else None
        ),
        make_landed_row(metric, time_text(40), "huge", "1e39"),
        make_landed_row(metric, time_text(40), "huge", "90"),
        make_landed_row(
            metric, time_text(-950 if metric == "net" else 730), None, 9999
        ),
    ]
    for second, server, values in samples:
        timestamp = time_text(second)
        value = values[metric]
        random_draw = rng.random()
        if random_draw < 0.03:
            timestamp = rng.choice(INVALID_TIMESTAMPS)
        elif random_draw < 0.08:
            value = rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
        if random_draw < 0.95:
            rows.append(make_landed_row(metric, timestamp, server, value))
    if metric == "disk":
        rows += [
            (time_text(9), "a", invalid_metric, "7000")
            for invalid_metric in ("swap", "NET", None)
        ]
    rng.shuffle(rows)
    return rows


def _build_wide_rows(samples: list[tuple], rng: random.Random) -> list[tuple]:
    rows = [("noon", "timeless", 1, 2, 3, 4), ("12:00:00", "cr\r\nlf\r", 1, 2, 3, 4)]
    for second, server, values in samples[::2]:
        time_of_day = time_text(second + 12 * 3600)[11:]
        ts = rng.choice(
            [time_of_day] * 20
            + [f" {time_of_day}\t", f"{time_of_day} ", time_of_day[:5], "", None]
        )
        edge_cases = [None, float("nan"), float("inf"), -float("inf"), -1.0, 1e-7]
        rows.append(
            (ts, server, *(rng.choice([v] * 90 + edge_cases) for v in values.values()))
        )
    return rows


def _records(samples: list[tuple], rng: random.Random) -> list[tuple]:
    messages = [
        (topic, 0.5, payload)
        for topic in ("topic-cpu", "topic-disk", "topic-other")
        for payload in INVALID_PAYLOADS + EDGE_CASE_PAYLOADS
    ]
    out_of_range_samples = [
        (-1000, "early", dict.fromkeys(METRICS, 5)),
        (900, "a", dict.fromkeys(METRICS, 9e4)),
    ]
    below_fill_value_sample = (300, "half", dict.fromkeys(METRICS, -1.0))
    retained_samples = [sample for sample in samples if -250 < sample[0] < 250]
    for second, server, values in [
        *retained_samples,
        *out_of_range_samples,
        below_fill_value_sample,
    ]:
        for metric, value in values.items():
            fields = dict(
                timestamp=time_text(second),
                server_id=server,
                metric=metric,
                value=value,
            )
            corruptions = [
                {"timestamp": rng.choice(INVALID_TIMESTAMPS)},
                {"metric": rng.choice(["swap", "CPU", "net ", None])},
                {
                    "value": rng.choice(
                        [*INVALID_NUMBERS, *EDGE_CASE_NUMBERS, float("nan"), value + 9]
                    )
                },
            ]
            fields.update(rng.choice(corruptions + [{}] * 40))
            topic = rng.choice([f"topic-{metric}"] * 30 + ["topic-net", "topic-other"])
            delay = rng.choice([0.2, 1.7] * 20 + [-3, 60.9, 61, 400, 4000])
            messages.append((topic, second + delay, json.dumps(fields)))

    rows, offsets = [], {}
    for topic, append_time, payload in sorted(messages, key=lambda message: message[1]):
        partition = (topic, rng.randrange(2))
        offsets[partition] = offsets.get(partition, -70) + rng.choice(
            [1] * 30 + [2, 5, 200]
        )
        rows += [
            (*partition, offsets[partition], epoch_to_datetime(append_time), payload)
        ] * rng.choice([1] * 15 + [3])
    rng.shuffle(rows)
    return rows
