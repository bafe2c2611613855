"""Small input tables covering edge cases that are rare in typical data.

All rows, including the malformed payloads, are synthetic. One hot key accounts for a third of the
rows. Timestamps cross zero, tie, and fall exactly on window, interval and timeout boundaries.
Arrival times are out of order relative to ``seq``, as are log timestamps relative to offsets.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_rows
from tidegate.sources.tables import SCHEMAS, table_path

KEYS = ["hot"] * 5 + ["HOT", " hot", "", 'a,"b"\n', "é", "河", "rare", "cold", None]
AMOUNTS = [1, 2, 5, -9, 0, 40, -3, 2**31 - 1, -(2**31), None]
USERS = [7] * 4 + [-1, 0, 1, 2, 3, 2**40, 9, None]
ACTIONS = (
    ["view"] * 4
    + ["purchase"] * 3
    + ["sign_in", "sign_out", "View", " purchase", "", None]
)
EVENT_LAGS_MS = [
    0,
    0,
    1,
    500,
    2999,
    3000,
    3001,
    4000,
    6000,
    7000,
    8000,
    8001,
    11_999,
    12_000,
    70_000,
    -900,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'{"userId":7',
    b'{"userId":"7"}',
    b"\xc3(",
    b"{}",
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write every input table under ``output_dir`` and return the directory path."""
    rng = random.Random(seed)
    log_rows = _generate_log_rows(rng)
    lines = [
        "Ünïcode_9 İstanbul Kelvin five5 sixsix",
        "",
        None,
        "  ,a A a!",
        "日本語 x" * 3,
    ] * 2
    tables = {
        "user_actions": _generate_action_rows(rng),
        "behavior_log": log_rows,
        "replay_ranges": _generate_offset_ranges(rng, log_rows),
        "left_feed": _generate_feed_rows(rng, 260, "only left"),
        "right_feed": _generate_feed_rows(rng, 300, "only right"),
        "key_dimension": [
            (rng.choice(KEYS), rng.choice([1, 2, -3, None])) for _ in range(14)
        ],
        "item_dimension": [
            (
                rng.choice([1, 2, 5, None]),
                rng.choice(["a", "A", None]),
                rng.choice(AMOUNTS),
            )
            for _ in range(16)
        ],
        "key_ticks": [
            (
                seq,
                rng.choice(KEYS),
                rng.choice([i // 3] * 6 + [i // 3 - 3, i // 3 - 1, None]),
            )
            for i, seq in enumerate(_generate_sequence_numbers(rng, 240), start=-120)
        ],
        "number_feed": [
            (seq, AMOUNTS[i % 10])
            for i, seq in enumerate(_generate_sequence_numbers(rng, 101))
        ],
        "text_lines": [("notes.txt", line) for line in lines],
        "documents": list(enumerate(lines)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(table_path(str(output_dir), name), SCHEMAS[name], rows)
    return str(output_dir)


def _generate_sequence_numbers(rng: random.Random, n_rows: int) -> list[int]:
    return sorted(rng.sample(range(-(2**61), 2**61), n_rows))


def _clock(rng: random.Random, n_rows: int, steps_ms: list[int]) -> list[int]:
    timestamps = [0]
    while len(timestamps) < n_rows:
        timestamps.append(timestamps[-1] + rng.choice(steps_ms))
    midpoint = timestamps[n_rows // 2] // 1000 * 1000
    return [timestamp - midpoint for timestamp in timestamps]


def _generate_feed_rows(
    rng: random.Random, n_rows: int, unmatched_key: str
) -> list[tuple]:
    def generate_arrival_time() -> int:
        return 60_000 * rng.randint(-6, 6) + rng.choice(
            [0, 0, 0, 1, -1, 2, 19, 20, 21, -20]
        )

    keys = [*KEYS, unmatched_key]
    return [
        (seq, rng.choice(keys), rng.choice(AMOUNTS), generate_arrival_time())
        for seq in _generate_sequence_numbers(rng, n_rows)
    ]


def _generate_event(rng: random.Random, now_ms: int) -> tuple:
    user_id = rng.choice(USERS)
    client_ip = rng.choice([None, "", f"10.0.0.{(user_id or 0) % 5}"])
    event_time = None if rng.random() < 0.04 else now_ms - rng.choice(EVENT_LAGS_MS)
    category = rng.choice(["toys", 'a"\\\t\x01🪁', None])
    return (
        user_id,
        rng.choice([1, 1, 2, 3, 4, None]),
        category,
        client_ip,
        rng.choice(ACTIONS),
        event_time,
    )


def _generate_action_rows(rng: random.Random) -> list[tuple]:
    arrival_times = _clock(
        rng, 400, [0] * 12 + [1000] * 12 + [1, -1, -1000, 20_000, 60_000]
    )
    rows = []
    for seq, now_ms in zip(_generate_sequence_numbers(rng, 400), arrival_times):
        if rows and rng.random() < 0.12:
            _, *event, original_arrival_ms = rng.choice(rows[-9:])
            rows.append(
                (seq, *event, original_arrival_ms + rng.choice([0, 1, 60_000, 60_001]))
            )
        else:
            rows.append((seq, *_generate_event(rng, now_ms), now_ms))
    return rows


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    field_names = ("userId", "itemId", "category", "clientIp", "action", "ts")
    rows = []
    for topic in ("behavior_lagged", "behavior_steady"):
        offsets = {0: -3, 1: 470, 2: 2**33 - 20, 3: 0}
        for now_ms in _clock(
            rng, 320, [0] * 8 + [1000] * 9 + [100, 1, -1, 10_000, 20_000]
        ):
            partition = rng.choice([0, 0, 0, 0, 1, 1, 2, 2, 3])
            offsets[partition] += rng.choice(
                [1] * 12 + [2, 64, 2**30 if partition == 3 else 3]
            )
            event = dict(
                sorted(
                    zip(field_names, _generate_event(rng, now_ms - 3000 * partition))
                )
            )
            non_null_fields = {
                name: value for name, value in event.items() if value is not None
            }
            compact_json = json.dumps(
                non_null_fields, separators=(",", ":"), ensure_ascii=False
            ).encode()
            payloads = [compact_json] * 8 + [
                json.dumps(event).encode(),
                rng.choice(MALFORMED_PAYLOADS),
            ]
            since_epoch = timedelta(
                milliseconds=now_ms, microseconds=rng.choice([0, 0, 0, 1, 999])
            )
            logged_at = datetime(1970, 1, 1, tzinfo=UTC) + since_epoch
            payload = rng.choice(payloads)
            rows.append(
                (topic, partition, offsets[partition], logged_at, None, payload)
            )
    return rows


def _generate_offset_ranges(rng: random.Random, log_rows: list[tuple]) -> list[tuple]:
    rows = [(0, "no_such_topic", 0, 0, 10)]
    for range_id in range(1, 50):
        topic, partition, offset, *_ = rng.choice(log_rows)
        max_offset = max(row[2] for row in log_rows if row[:2] == (topic, partition))
        start = rng.choice(
            [offset, offset, offset - 1, None, -(2**40), max_offset + 1, max_offset + 2]
        )
        stop = rng.choice([offset, offset + 1, offset + 300, offset - 5, None, 2**62])
        rows.append((range_id, topic, partition, start, stop))
    return rows
