"""Training and capture line parsing on small hand-built lines, odd ones included."""

from __future__ import annotations

import pytest

from connwatch.operators import capture, training
from connwatch.schemas import LINE_SCHEMA, MEASUREMENTS

# A clean 43-token training line (made up for the test): 41 measurements,
# label name, difficulty.
CLEAN = ("0,tcp,http,SF,181,5450,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,8,8,0.00,0.00,0.00,0.00,"
         "1.00,0.00,0.00,9,9,1.00,0.00,0.11,0.00,0.00,0.00,0.00,0.00,normal,21")


def tokens(line: str) -> list[str]:
    return line.split(",")


def with_token(line: str, index: int, value: str) -> str:
    t = tokens(line)
    t[index] = value
    return ",".join(t)


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(i + 1, "f.csv", i + 1, line) for i, line in enumerate(lines)], LINE_SCHEMA)


def parse_one(spark, line):
    rows = training.parse_training_lines(lines_df(spark, [line])).collect()
    return rows[0] if rows else None


def test_clean_training_line(spark):
    r = parse_one(spark, CLEAN)
    assert (r.duration, r.protocol_type, r.src_bytes, r.dst_bytes) == (0, "tcp", 181, 5450)
    assert r.same_srv_rate == 1.0 and r.dst_host_same_src_port_rate == 0.11
    assert (r.label_name, r.difficulty, r.label) == ("normal", 21, 0)


@pytest.mark.parametrize("line", ["", "   ", "\t\r", "\r"])
def test_blank_training_lines_are_skipped(spark, line):
    assert parse_one(spark, line) is None


@pytest.mark.parametrize("token,expected", [
    (" 12 ", 12), ("+3", 3), ("-7", -7), ("007", 7), ("1.5", None), ("", None), ("1_000", None),
    ("NaN", None), ("?", None), ("0x1F", None), ("١٢", None), ("-", None),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483649", None), ("1.0e-2", None),
    ("12\u0085", None), ("12\u2028", None), ("\u00a012", None), ("12\x0b", None),
])
def test_training_integer_tokens(spark, token, expected):
    assert parse_one(spark, with_token(CLEAN, 4, token)).src_bytes == expected


@pytest.mark.parametrize("token,expected", [
    ("0.07", 0.07), ("1", 1.0), ("1.0e-2", 0.01), ("-0.5", -0.5), (" 0.25\t", 0.25),
    ("NaN", None), ("", None), (".5", None), ("5.", None), ("Infinity", None), ("abc", None),
    ("0.5\u2028", None), ("0.5\u0085", None),
])
def test_training_rate_tokens(spark, token, expected):
    assert parse_one(spark, with_token(CLEAN, 24, token)).serror_rate == expected


@pytest.mark.parametrize("label_name,label", [
    ("normal", 0), ("Normal", 1), ("normal.", 1), ("NORMAL", 1), (" normal", 1), ("neptune", 1),
    ("", 1), ('"normal"', 0),
])
def test_training_labels(spark, label_name, label):
    assert parse_one(spark, with_token(CLEAN, 41, label_name)).label == label


def test_training_quotes_crlf_bom_and_widths(spark):
    quoted = ",".join(f'"{t}"' for t in tokens(CLEAN))
    r = parse_one(spark, quoted)
    assert (r.duration, r.protocol_type, r.label_name, r.label) == (0, "tcp", "normal", 0)
    # A comma inside quotes does not split; a quote inside a token is literal.
    r = parse_one(spark, with_token(CLEAN, 2, '"ht,tp"'))
    assert r.service == "ht,tp" and r.flag == "SF"
    r = parse_one(spark, with_token(CLEAN, 2, 'ht"tp'))
    assert r.service == 'ht"tp'
    assert parse_one(spark, CLEAN + "\r").difficulty == 21
    assert parse_one(spark, "﻿" + CLEAN).duration is None
    short = parse_one(spark, ",".join(tokens(CLEAN)[:41]))
    assert short.label_name is None and short.difficulty is None and short.label == 1
    long = parse_one(spark, CLEAN + ",extra,more")
    assert long.difficulty == 21
    header = parse_one(spark, ",".join(["duration", "protocol_type"] + ["x"] * 41))
    assert header.duration is None and header.protocol_type == "protocol_type"


def test_training_features_and_counts(spark):
    lines = [CLEAN, with_token(CLEAN, 41, "neptune"), with_token(CLEAN, 0, "x"), "", CLEAN]
    parsed = training.parse_training_lines(lines_df(spark, lines))
    feats = training.training_features(parsed).orderBy("line_id").collect()
    assert [r.line_id for r in feats] == [1, 2, 5]
    assert feats[0].features == [0.0, 181.0, 5450.0]
    counts = training.class_counts(parsed).first()
    assert counts.asDict() == {"parsed_rows": 4, "usable_rows": 3, "normal_rows": 2,
                               "attack_rows": 1}


# A 42-token capture line (no difficulty) as a capture file holds it.
CAPTURE = CLEAN.rsplit(",", 1)[0]


def record(spark, line):
    rows = capture.capture_records(lines_df(spark, [line])).collect()
    return rows[0] if rows else None


def test_capture_record_fields(spark):
    r = record(spark, CAPTURE)
    assert (r.duration, r.src_bytes, r.dst_bytes, r.label) == (0, 181, 5450, 0)
    assert r.land == "0" and r.serror_rate == "0.00" and r.protocol_type == "tcp"
    assert set(r.asDict()) == {"line_id", *MEASUREMENTS, "label"}


@pytest.mark.parametrize("line,kept", [
    ("", False), (",".join(tokens(CAPTURE)[:41]), False), (CAPTURE, True), (CAPTURE + ",21", True),
    (CAPTURE + ",21,x,y", True), ("  " + CAPTURE + " \t\r", True),
])
def test_capture_width_check(spark, line, kept):
    assert (record(spark, line) is not None) == kept


@pytest.mark.parametrize("token,expected", [
    (" 12 ", 12), ("+3", 3), ("1.5", None), ("", None), ("1_000", None), ("-5", -5),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("١٢", None),
    ("7\u2028", None),
])
def test_capture_feature_tokens(spark, token, expected):
    assert record(spark, with_token(CAPTURE, 5, token)).dst_bytes == expected


def test_capture_keeps_text_and_exact_labels(spark):
    r = record(spark, with_token(with_token(CAPTURE, 1, ' "TCP"'), 41, '"normal"'))
    assert r.protocol_type == ' "TCP"' and r.label == 1
    assert record(spark, "﻿" + CAPTURE).duration is None
    assert record(spark, with_token(CAPTURE, 41, "Normal")).label == 1


def test_capture_line_quality_counts(spark):
    lines = [CAPTURE, CAPTURE, "short,line", with_token(CAPTURE, 0, "x"),
             with_token(CAPTURE, 4, "2147483648"), ""]
    q = capture.line_quality(lines_df(spark, lines)).first().asDict()
    assert q == {"lines": 6, "kept_rows": 4, "short_lines": 2, "null_feature_rows": 1,
                 "wide_feature_rows": 1}
