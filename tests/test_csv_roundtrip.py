"""Exact round trip: rows written by Python's csv module parse back unchanged."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vinoscope.schemas import CSV_COLUMNS
from vinoscope.sources import csv_lines

# Text fields with commas, quotes, spaces and accented letters; never empty
# (an empty field reads back as null, which the second test covers).
text = st.text(alphabet=st.sampled_from(list('abc ,"éÜ\'-') ), min_size=1, max_size=12)
number = st.one_of(st.none(), st.integers(-10_000, 10_000))
decimal = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 4)))


def _line(fields: list) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(["" if f is None else f for f in fields])
    return buf.getvalue()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(text, text, text, text, text, text, decimal, number, decimal, number,
                          decimal, decimal, decimal, decimal), min_size=40, max_size=40))
def test_written_rows_parse_back(spark, rows):
    lines = [("f", i + 1, _line(list(r))) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    classified = csv_lines.classify(df)
    assert classified.where("reason IS NOT NULL").count() == 0
    got = {r.line_no: r for r in csv_lines.typed_rows(classified).collect()}
    for i, r in enumerate(rows):
        parsed = got[i + 1]
        for name, value in zip(CSV_COLUMNS, r):
            out = parsed[name]
            if value is None:
                assert out is None, (name, r)
            elif isinstance(value, float):
                assert out == value, (name, value, out)
            else:
                assert out == value, (name, value, out)


def test_empty_and_quoted_fields(spark):
    # Made-up export lines for the test.
    fields = ["x", "", '"', 'a,"b"', "", "", "", "", "4", "", "", "", "", ""]
    df = spark.createDataFrame([("f", 1, _line(fields))], "file_name string, line_no bigint, line string")
    row = csv_lines.typed_rows(csv_lines.classify(df)).first()
    assert row.full_name == "x" and row.winery is None and row.wine_year == '"'
    assert row.wine_name == 'a,"b"' and row.wine_rating == 4.0 and row.wine_rating_count is None
