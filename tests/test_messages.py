"""Tests for strict payload decoding, using Python's JSON parser as the reference."""

import json
import random
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df, get_physical_plan
from tidegate.operators.messages import (
    EVENT_FIELDS,
    decode_messages,
    filter_valid_messages,
)
from tidegate.sources.tables import LOG, load

# Synthetic test payloads, most of them intentionally malformed.
COMPACT_PAYLOAD = b'{"action":"view","category":"a b","clientIp":"10.0.0.1","itemId":3,"ts":-5,"userId":0}'
WHITESPACE_PAYLOAD = (
    b' { "userId" : 1, "x": {"ts": [1, "\\"", {}]}, "category": "\\u00e9\\n\\"" }\r\n'
)
EDGE_CASES = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'""',
        b"[]",
        b"[{}]",
        b"{}",
        b"{",
        b"}",
        b"text",
    ],
    *[
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{} x",
        b'{},{"last":true}]}',
        b'{}],"items":[{}',
        b"{},",
    ],
    *[
        b'{"ts":1,}',
        b'{,"ts":1}',
        b'{"ts":1"userId":2}',
        b"{'ts':1}",
        b"{ts:1}",
        b"{/**/}",
    ],
    *[
        b'{"ts":01}',
        b'{"ts":-0}',
        b'{"ts":+1}',
        b'{"ts":1.0}',
        b'{"ts":1e3}',
        b'{"ts":1E+0}',
    ],
    *[
        b'{"ts":"1"}',
        b'{"ts":""}',
        b'{"ts":true}',
        b'{"ts":[1]}',
        b'{"ts":{}}',
        b'{"ts":null}',
    ],
    *[b'{"ts":%d}' % value for value in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)],
    *[b'{"action":""}', b'{"action":5}', b'{"action":false}', b'{"action":["a"]}'],
    *[
        b'{"action":"a\tb"}',
        b'{"action":"\\q"}',
        b'{"action":"\\\\"}',
        b'{"action":"$1\\/"}',
    ],
    *[
        b'{"action":"\xff"}',
        b'{"x":"\xed\xa0\x80"}',
        b"\xef\xbb\xbf{}",
        b"{}\x00",
        b"{}\x0c",
    ],
    *[
        b'{"action":"\\ud83e\\ude81"}',
        b'{"t\\u0073":4}',
        b'{"TS":"x","userid":1}',
        b'{"\\"ts":4}',
    ],
    *[b'{"ts":"x","ts":2}', b'{"ts":2,"ts":"x"}', b'{"ts":2,"ts":null}', b'{"ts":1}\n'],
    *[
        b'{"x":NaN}',
        b'{"x":-Infinity}',
        b'{"x":1e999}',
        b'{"corrupt":"x","last":false}',
    ],
    b'{"x":"' + b"\\n" * 50_000 + b'","category":"' + b"y" * 100_000 + b'"}',
]


def expected(payload):
    null_fields = [None] * len(EVENT_FIELDS)
    if not payload:
        return "empty", *null_fields
    try:
        event = json.loads(payload.decode(), parse_constant=int)
        field_values = [event.get(name) for name in EVENT_FIELDS]
    except (ValueError, AttributeError):
        return "malformed", *null_fields
    for value, (_, data_type) in zip(field_values, EVENT_FIELDS.values()):
        is_bigint = type(value) is int and -(2**63) <= value < 2**63
        if value is not None and not (
            isinstance(value, str) if data_type == "string" else is_bigint
        ):
            return "malformed", *null_fields
    return None, *field_values


def decode_payloads(spark, payloads, require=()):
    logged_at = datetime(2025, 1, 1, tzinfo=UTC)
    log_df = create_df(
        spark, LOG, [("t", 0, i, logged_at, None, p) for i, p in enumerate(payloads)]
    )
    columns = ["msg_offset", "reason", *[column for column, _ in EVENT_FIELDS.values()]]
    return [
        row[1:]
        for row in sorted(decode_messages(log_df, require).select(*columns).collect())
    ]


def assert_decoded_like_python(spark, payloads):
    assert dict(zip(payloads, decode_payloads(spark, payloads))) == {
        p: expected(p) for p in payloads
    }


def test_edge_cases(spark):
    assert_decoded_like_python(spark, EDGE_CASES)


def test_ignored_fields_have_no_size_limit(spark):
    fields = [
        b'"x":' + b"[" * 5000 + b"]" * 5000,
        b'"x":' + b'{"a":' * 1200 + b"1" + b"}" * 1200,
        b'"x":1' + b"0" * 1500,
        b'"x":0.' + b"3" * 1500,
        b'"' + b"n\\u00e9" * 60_000 + b'" :1',
    ]
    valid = [b'{%s,"userId":7}' % field for field in fields]
    malformed = [valid[0].replace(b"]", b"}", 1), valid[-1].replace(b'" :', b'\\q":')]
    actual = [(row[0], row[-1]) for row in decode_payloads(spark, valid + malformed)]
    assert actual == [(None, 7)] * 5 + [("malformed", None)] * 2


def test_truncated_and_mutated_payloads(spark):
    rng = random.Random(0)
    payloads = [
        payload[:end]
        for payload in (COMPACT_PAYLOAD, WHITESPACE_PAYLOAD)
        for end in range(len(payload) + 1)
    ]
    for _ in range(4000):
        mutated = bytearray(rng.choice((COMPACT_PAYLOAD, WHITESPACE_PAYLOAD)))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(mutated))
            inserted = rng.choices(b'"\\{}[],:0-.e t', k=rng.randint(0, 1))
            mutated[index : index + rng.randint(0, 2)] = inserted
        payloads.append(bytes(mutated))
    assert_decoded_like_python(spark, payloads)


values = (
    st.none()
    | st.integers()
    | st.text()
    | st.floats()
    | st.lists(st.text(), max_size=2)
)
names = st.sampled_from(list(EVENT_FIELDS)) | st.text(max_size=3)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    events=st.lists(
        st.dictionaries(names, values, max_size=3), min_size=30, max_size=40
    )
)
def test_arbitrary_json_objects(spark, events):
    json_options = [
        {},
        {"separators": (",", ":"), "ensure_ascii": False, "sort_keys": True},
    ]
    payloads = [
        json.dumps(event, **options).encode()
        for event in events
        for options in json_options
    ]
    assert_decoded_like_python(spark, payloads)


def test_reason_reports_first_missing_required_field(spark):
    payloads = [b"{}", b'{"ts":1}', b'{"userId":1}', b'{"ts":0,"userId":0}']
    reasons = [
        row[0]
        for row in decode_payloads(spark, payloads, require=["user_id", "event_ms"])
    ]
    assert reasons == ["no_user", "no_user", "no_time", None]


def test_payloads_are_parsed_once_without_python_udfs(spark, awkward_dir):
    events_df = filter_valid_messages(
        decode_messages(load(spark, awkward_dir, "behavior_log"))
    )
    plan = get_physical_plan(
        events_df.filter("topic = 'a' AND user_id > 1 AND action_name = 'view'")
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "EqualTo(topic,a)" in plan
