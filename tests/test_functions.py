"""Column functions: tokenizing, line splitting, quotes, month labels, score parsing and rendering."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chartlex.functions import (
    composite_key,
    float_text,
    month_bucket,
    month_prefix,
    parse_float32,
    report_sentence,
    split_text_lines,
    strip_quotes,
    tokenize,
    trim_controls,
)
from chartlex.plans.word_counts import word_count

CONTROLS = "".join(chr(c) for c in range(0x21))


def py_tokens(line: str) -> list[str]:
    """Plain-Python statement of the token rule: strip U+0000..U+0020, split at ASCII white space."""
    return re.split(r"[ \t\n\x0b\f\r]+", line.strip(CONTROLS))


def test_edge_case_word_counts(spark):
    lines = ["the cat the", "The cat.", "", " \t ", "\tdog  dog\t", "a\x0bb", "a\xa0b",
             "\x01x\x01y\x01", "é"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted((r.word, r.n) for r in word_count(df).collect())
    want = [("", 2), ("The", 1), ("a", 1), ("a\xa0b", 1), ("b", 1), ("cat", 1), ("cat.", 1),
            ("dog", 2), ("the", 2), ("x\x01y", 1), ("é", 1)]
    assert got == sorted(want)


def test_tokenize_matches_plain_rule_on_random_lines(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "Z", " ", " ", "\t", "\x0b", "\x0c", "\r", "\n", "\x01", "\x00",
                "\xa0", "é", "́", ".", ",", "'", "�", "日"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    lines += ["", " ", "\x00\x20", "x"]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, value string")
    got = {r.i: list(r.t) for r in df.select("i", tokenize("value").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == py_tokens(line), repr(line)


def test_trim_controls_keeps_inner_and_high_characters(spark):
    df = spark.createDataFrame([("\x01\t a\x01b \xa0\r\n",), ("\x00\x1f ",), (None,)], "v string")
    got = [r.t for r in df.select(trim_controls("v").alias("t")).collect()]
    assert got == ["a\x01b \xa0", "", None]


@pytest.mark.parametrize("text,lines", [
    ("a\nb", ["a", "b"]), ("a\n", ["a"]), ("a\n\n", ["a", ""]), ("", [""]), ("\n", [""]),
    ("a\r\nb\rc\n", ["a", "b", "c"]), ("a\r\n\r\n", ["a", ""]), ("a\rb", ["a", "b"]),
])
def test_split_text_lines(spark, text, lines):
    df = spark.createDataFrame([(text,)], "t string")
    assert list(df.select(split_text_lines("t").alias("l")).first().l) == lines


def test_strip_quotes_and_month_labels(spark):
    df = spark.createDataFrame(
        [('Say "Hi"', "2019-05-02"), ('12"', "2019-05"), ("", "2019"), ("“q”", None)],
        "name string, rel string")
    got = df.select(strip_quotes("name").alias("n"), month_prefix("rel").alias("m")).collect()
    assert [(r.n, r.m) for r in got] == [("Say Hi", "2019-05"), ("12", "2019-05"), ("", "2019"),
                                         ("“q”", None)]


def test_month_bucket_and_composite_key_keep_nulls(spark):
    df = spark.sql("""SELECT * FROM VALUES ('US', DATE'2024-01-31'), ('', DATE'2024-02-01'),
                      (' US ', DATE'0999-03-04'), (NULL, DATE'2024-01-01'), ('UY', NULL) AS t(c, d)""")
    got = [r.k for r in df.select(composite_key("c", month_bucket("d")).alias("k")).collect()]
    assert got == ["US_2024-01", "_2024-02", " US _0999-03", None, None]


@pytest.mark.parametrize("text,value", [
    ("0.446", 0.446), ("8.57e-05", 8.57e-05), ("1E3", 1000.0), (" 0.5 ", 0.5), ("+1.5", 1.5),
    ("-0.25", -0.25), ("NaN", float("nan")), ("Infinity", float("inf")),
    ("-Infinity", float("-inf")), ("", None), ("n/a", None), ("abc", None), ("1.2.3", None),
    ("nan", None), ("NAN", None), ("inf", None), ("-infinity", None), ("-NaN", float("nan")),
    ("+Infinity", float("inf")), ("1.5f", None), ("1d", None), ("0x1p3", None), (".5", 0.5), ("1.", 1.0), ("\x01 3 \t", 3.0), ("1e39", float("inf")),
])
def test_parse_float32(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_float32("t").alias("f")).first().f
    if value is None:
        assert got is None
    elif value != value:
        assert got != got
    else:
        assert got == float(np.float32(value))


def java_float_text(x: float) -> str:
    """Shortest round-trip digits of a 32-bit float, laid out as Java's Float.toString does."""
    f = np.float32(x)
    if np.isnan(f):
        return "NaN"
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    mant, exp = np.format_float_scientific(f, unique=True).split("e")
    exp = int(exp)
    neg = mant.startswith("-")
    digits = mant.lstrip("-").replace(".", "").rstrip("0") or "0"
    if 1e-3 <= abs(float(f)) < 1e7:
        point = exp + 1
        if point <= 0:
            out = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            out = digits + "0" * (point - len(digits)) + ".0"
        else:
            out = digits[:point] + "." + digits[point:]
    else:
        out = digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)
    return ("-" if neg else "") + out


def _digits(text: str) -> str:
    m = re.sub(r"[eE].*$", "", text).replace("-", "").replace(".", "")
    return m.strip("0")


def test_float_text_is_shortest_round_trip(spark):
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2**32, 60000, dtype=np.uint64).astype(np.uint32)
    vals = np.frombuffer(bits.tobytes(), dtype=np.float32)
    vals = np.concatenate([
        vals[np.isfinite(vals)],
        (rng.integers(0, 10001, 20000) / 10000).astype(np.float32),
        (2.0 ** np.arange(-140, 127)).astype(np.float32),
        np.array([0.0, 1e7, 9999999, 0.001, 0.00099999994, 5e-4, 9.02e-06, 0.75, 1.0,
                  float("nan"), float("inf"), -float("inf")], dtype=np.float32),
    ])
    df = spark.createDataFrame([(float(v),) for v in vals], "f float")
    got = df.select("f", float_text("f").alias("s")).collect()
    for row in got:
        want = java_float_text(row.f)
        if row.s != want:
            # Exact ties may round either way; both are shortest and round-trip.
            assert len(_digits(row.s)) == len(_digits(want)), (row.f, row.s, want)
            assert float(np.float32(float(row.s))) == float(np.float32(row.f)), (row.f, row.s)


def test_report_sentence(spark):
    df = spark.createDataFrame([("Rep", 1.0, 0.75), ("", 0.0, -0.25), ("Tiny", 5e-4, None),
                                ("Bad", 0.5, float("nan"))], "t string, m float, a double")
    got = [r.s for r in df.select(report_sentence("t", "m", "a").alias("s")).collect()]
    assert got == [
        "song= Rep , max danceablity= 1.0, average danceability= 0.75",
        "song=  , max danceablity= 0.0, average danceability= -0.25",
        "song= Tiny , max danceablity= 5.0E-4, average danceability= null",
        "song= Bad , max danceablity= 0.5, average danceability= NaN",
    ]
