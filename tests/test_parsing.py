"""Manifest parsing on small made-up files, including rows that span records."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from atlasfold.operators.parsing import manifest_cells, parse_issues, parse_records

SCHEMA = "manifest_id string, record_no long, record string"


def records_of(files: dict[str, list[str]]):
    return [(mid, n * 3, rec) for mid, recs in files.items() for n, rec in enumerate(recs)]


def expected_cells(files: dict[str, list[str]]):
    """What a CSV library reads from each file joined with line feeds."""
    out = set()
    for mid, recs in files.items():
        recs = [r[:-1] if r.endswith("\r") else r for r in recs]
        if recs and recs[0].startswith("\ufeff"):
            recs[0] = recs[0][1:]
        # An open quote swallows the row added after the last record.
        *rows, last = csv.reader(io.StringIO("\n".join([*recs, "end"])))
        if last != ["end"]:
            continue
        rows = [r for r in rows if r != []]
        if not rows or any(len(r) > len(rows[0]) for r in rows[1:]):
            continue
        header = rows[0]
        seen = set()
        for j, h in enumerate(header):
            if h in seen:
                continue
            seen.add(h)
            for i, r in enumerate(rows[1:], 1):
                out.add((mid, i, j + 1, h, r[j] if j < len(r) else None))
    return out


def cells(spark, files, block_size):
    df = spark.createDataFrame(records_of(files), SCHEMA)
    parsed = parse_records(df, block_size)
    return {tuple(r) for r in manifest_cells(parsed).collect()}, {
        r["manifest_id"]: r for r in parse_issues(parsed).collect()
    }


# Made-up manifest files for the test, each with one formatting trap.
FILES = {
    "m_span": ["Component,Notes,Id", 'Demo,"first line', "second line", 'third",x1', "Demo,plain,x2"],
    "m_blank_inside": ["Component,Notes", 'Demo,"a', "", 'b"', "", "Demo,c"],
    "m_bom_crlf": ["\ufeffComponent,Id\r", "Demo,1\r", "\r", "Demo,2\r"],
    "m_short": ["Component,A,B", "Demo", "Demo,1,2"],
    "m_long": ["Component,A", "Demo,1,2"],
    "m_open": ["Component,A", 'Demo,"never closed'],
    "m_repeat": ["Component,A,A,a", "Demo,1,2,3"],
    "m_header_only": ["Component,A"],
    "m_inch": ["Component,Size,Note", 'Demo,5" disc,x', 'Demo,"5" tubes,y', 'Demo,6",z', 'Demo,"a, ""b"" "c" d,e'],
    "m_reopen": ["Component,A,B", 'Demo,"one', 'two","three', 'four"', 'Demo,5" x,"p', '"', "Demo,q,r"],
    "m_late_mark": ["Component,A", "Demo,1", "\ufeff", '\ufeff"x', "Demo,2"],
    "m_only_mark": ["\ufeff", "Component,A", "Demo,1"],
    "m_marked_quote": ['\ufeff"Component","A', 'B"', "Demo,1"],
    "m_quotes": ['Component,Q', 'Demo,"say ""hi"", then, go"', 'Demo,""'],
}


def test_formatting_traps(spark):
    for block_size in (1, 2, 65536):
        got, issues = cells(spark, FILES, block_size)
        assert got == expected_cells(FILES), block_size
        assert issues["m_long"]["readable"] is False
        assert issues["m_open"]["readable"] is False
        assert issues["m_bom_crlf"]["has_bom"] and issues["m_bom_crlf"]["has_crlf"]
        assert issues["m_bom_crlf"]["n_blank"] == 1
        assert issues["m_short"]["n_short_rows"] == 1
        assert issues["m_repeat"]["n_repeated_headers"] == 1
        assert issues["m_header_only"]["n_data_rows"] == 0
    spanning = {c for c in got if c[0] == "m_span" and c[3] == "Notes"}
    assert (("m_span", 1, 2, "Notes", "first line\nsecond line\nthird")) in spanning


def test_long_cells(spark):
    """A quoted cell of several megabytes, over many lines and with many quotes."""
    csv.field_size_limit(1 << 26)
    cell = ['Demo,"start'] + ['say ""hi"", then go ' * 10_000] * 20 + ['end",x', "Demo,1,2"]
    files = {"m": ["Component,A,B", *cell, "Demo," + "a" * 3_000_000 + ",b", 'Demo,' + '5" ' * 500_000 + ",c"]}
    assert cells(spark, files, 4)[0] == expected_cells(files)


line_text = st.text(alphabet=st.sampled_from(list('a,"')), max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.dictionaries(st.sampled_from("uvwxyz"), st.lists(line_text, min_size=1, max_size=7), min_size=3),
    block_size=st.sampled_from([1, 2, 4, 1000]),
)
def test_stray_quotes_match_csv_library(spark, files, block_size):
    files = {name: ["h,h2,h3,h4,h5,h6,h7", *lines] for name, lines in files.items()}
    assert cells(spark, files, block_size)[0] == expected_cells(files)


cell_text = st.text(alphabet=st.sampled_from(list('ab ,"\n')), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.lists(cell_text, min_size=1, max_size=4), min_size=1, max_size=6),
    block_size=st.sampled_from([1, 2, 3, 1000]),
)
def test_matches_csv_library(spark, rows, block_size):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    records = buf.getvalue().split("\n")[:-1]
    files = {"m": records}
    got, _ = cells(spark, files, block_size)
    assert got == expected_cells(files)
