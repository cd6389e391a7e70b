"""Jobs without a SQL statement, checked against plain-Python versions on the given tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartlex.plans import chart_reports
from chartlex.sources.tables import read_table, scratch_path
from tests.test_functions import java_float_text

FIELD_SPLIT = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
JAVA_FLOAT = re.compile(r"^[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[fFdD]?)$")


def parse_score(text):
    """Nearest 32-bit float of a number's text, None when it is not a number."""
    if text is None:
        return None
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if JAVA_FLOAT.match(t):
        t = t.rstrip("fFdD") if not t.endswith(("NaN", "Infinity")) else t
        return float(np.float32(float(t.replace("Infinity", "inf"))))
    return None


def classify(line):
    """(fields, n_fields, reason) of a data line, by the quote-parity split rule."""
    body = line[:-1] if line.endswith("\r") else line
    fields = FIELD_SPLIT.split(body)
    n = len(fields)
    if n < 14:
        return fields, n, "too_few_fields"
    if len(fields[7].replace('"', "")) < 6:
        return fields, n, "bad_date"
    if parse_score(fields[13].replace('"', "")) is None:
        return fields, n, "bad_score"
    return fields, n, None


def lines_of(folder):
    t = pq.read_table(os.path.join(folder, "chart_csv_lines.parquet"))
    return list(zip(t.column("file_path").to_pylist(), t.column("line_no").to_pylist(),
                    t.column("line").to_pylist()))


def same_float(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_report_lines_and_sorted_text_match_plain_rendering(spark, folder):
    report = chart_reports.monthly_chart_report(read_table(spark, folder, "chart_entries"))
    rows = report.collect()

    def sentence(r):
        avg = "null" if r.avg_score is None else java_float_text(r.avg_score)
        return (f"song= {r.top_name} , max danceablity= {java_float_text(r.max_score)}, "
                f"average danceability= {avg}")

    want = {(r.country, r.month): sentence(r) for r in rows}
    got = {(r.country, r.month): r.line for r in chart_reports.format_report_lines(report).collect()}
    assert got == want
    out = scratch_path(spark, "report_text_test")
    chart_reports.write_report_text(report, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0]), encoding="utf-8").read()
    keyed = sorted(((f"{c}_{m}", s) for (c, m), s in want.items()), key=lambda kv: kv[0].encode())
    assert text == "".join(f"{k}\t{s}\n" for k, s in keyed)


def _unquote(field):
    if field is None:
        return None
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        return field[1:-1].replace('""', '"')
    return field
