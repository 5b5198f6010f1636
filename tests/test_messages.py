"""Topic messages: decoding edge cases, de-duplication, and the replay round trip."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from connwatch.operators import capture, decode
from connwatch.schemas import LINE_SCHEMA, MEASUREMENTS, TOPIC_SCHEMA

# A made-up traffic payload; each case below changes one thing in it.
BASE = {"duration": 1, "protocol_type": "tcp", "src_bytes": 2, "dst_bytes": 3, "label": 1}
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def message_rows(payloads, topic="network_traffic"):
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, (bytes, type(None))) else p.encode("utf-8")
        rows.append((topic, 0, i, None, value, T0 + dt.timedelta(seconds=i), 0))
    return rows


def decode_one(spark, payload):
    df = spark.createDataFrame(message_rows([payload]), TOPIC_SCHEMA)
    rows = decode.decode_messages(df).collect()
    return rows[0] if rows else None


def changed(**kv):
    d = dict(BASE)
    d.update(kv)
    return json.dumps(d)


@pytest.mark.parametrize("payload,expected", [
    (json.dumps(BASE), (1, "tcp", 2, 3, 1)),
    (changed(sensor="s-1", capture_note="ünïcødé " * 50), (1, "tcp", 2, 3, 1)),
    (changed(src_bytes=-5), (1, "tcp", -5, 3, 1)),
    (changed(label="normal"), (1, "tcp", 2, 3, None)),
    (changed(label=2), (1, "tcp", 2, 3, 2)),
    (changed(protocol_type=6), (1, "6", 2, 3, 1)),
    (changed(protocol_type=" TCP "), (1, " TCP ", 2, 3, 1)),
    (changed(protocol_type=True), (1, None, 2, 3, 1)),
    (changed(protocol_type=None), (1, None, 2, 3, 1)),
    (json.dumps(BASE, indent=2), (1, "tcp", 2, 3, 1)),
    (changed(src_bytes=2147483647), (1, "tcp", 2147483647, 3, 1)),
])
def test_decoded_fields(spark, payload, expected):
    r = decode_one(spark, payload)
    assert (r.duration, r.protocol_type, r.src_bytes, r.dst_bytes, r.label) == expected


@pytest.mark.parametrize("payload", [
    '{"status": "init"}', "", None, json.dumps(BASE)[:-5], "[1, 2, 3]", "5",
    json.dumps(BASE).encode("utf-16"), changed(src_bytes="2"), changed(src_bytes=2147483648),
    changed(duration=1.5), changed(duration=1e2), changed(dst_bytes=None),
    json.dumps({k: v for k, v in BASE.items() if k != "dst_bytes"}),
    json.dumps({"Duration": 1, "protocol_type": "tcp", "src_bytes": 2, "dst_bytes": 3}),
])
def test_undecodable_messages_are_dropped(spark, payload):
    assert decode_one(spark, payload) is None


def test_subscribe_keeps_one_topic_and_one_copy(spark):
    rows = message_rows([json.dumps(BASE)] * 3)
    rows.append(rows[0])  # the same delivery twice
    rows.append(("sensor_heartbeat", 0, 99, b"s-1", b'{"sensor":"s-1"}', T0, 1))
    rows.append(("network_traffic", 1, 0, None, None, T0, 0))
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    sub = decode.subscribe(df).collect()
    assert sorted((r.partition, r.offset) for r in sub) == [(0, 0), (0, 1), (0, 2), (1, 0)]
    out = decode.decode_outcomes(df).first().asDict()
    assert out == {"messages": 5, "traffic_messages": 4, "decoded_rows": 3, "dropped_rows": 1}


# Invented token text for the round trip, Unicode and quotes included.
token_text = st.text(alphabet=st.characters(blacklist_characters=",\r\n\t ", blacklist_categories=("Cs",)),
                     min_size=1, max_size=8)
feature = st.one_of(st.integers(min_value=-(2 ** 40), max_value=2 ** 40), st.just("x"), st.just("1.5"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(feature, token_text, feature, feature, st.sampled_from(["normal", "neptune", "Normal"])),
                min_size=1, max_size=6))
def test_replay_then_decode_round_trip(spark, records):
    lines = []
    for i, (dur, proto, src, dst, name) in enumerate(records):
        toks = ["0"] * 41
        toks[0], toks[1], toks[4], toks[5] = str(dur), proto, str(src), str(dst)
        lines.append((i, "c.txt", i + 1, ",".join(toks + [name, "20"])))
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    msgs = capture.to_messages(capture.capture_records(df)).collect()
    assert len(msgs) == len(records)
    for m in msgs:
        body = json.loads(m.value.decode("utf-8"))
        assert set(body) <= set(MEASUREMENTS) | {"label"}
        assert all(isinstance(body[k], str) for k in body
                   if k not in ("duration", "src_bytes", "dst_bytes", "label"))
    archive = spark.createDataFrame(
        [("network_traffic", 0, m.line_id, m.key, m.value, T0, 0) for m in msgs], TOPIC_SCHEMA)
    got = {r.offset: r for r in decode.decode_messages(archive).collect()}
    for i, (dur, proto, src, dst, name) in enumerate(records):
        feats = [v if isinstance(v, int) and -(2 ** 31) <= v < 2 ** 31 else None for v in (dur, src, dst)]
        if None in feats:
            assert i not in got
            continue
        r = got[i]
        assert (r.duration, r.src_bytes, r.dst_bytes) == tuple(feats)
        assert r.protocol_type == proto and r.label == (0 if name == "normal" else 1)


@pytest.mark.parametrize("payload", [
    "{'duration': 1, 'src_bytes': 2, 'dst_bytes': 3}",
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3, "serror_rate": NaN}',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3} tail',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3}{"duration": 1, "src_bytes": 2, "dst_bytes": 3}',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3},{"duration": 1, "src_bytes": 2, "dst_bytes": 3}',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3}] tail',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3}]',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3}],[{"duration": 1',
    '{"duration": 1, "src_bytes": 2, "dst_bytes": 3},{"_seal": 1}] tail',
    "null", "",
])
def test_text_that_is_not_one_json_object_is_dropped(spark, payload):
    """Payloads made up for the test: each is broken JSON around usable fields."""
    from connwatch.operators.decode import decode_messages

    rows = spark.createDataFrame([(0, 0, payload.encode())], "partition int, offset bigint, value binary")
    assert decode_messages(rows).count() == 0
