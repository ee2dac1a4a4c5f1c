"""The consolidation jobs against the plain-Python statement in ``tests/brute.py``."""

from __future__ import annotations

from collections import Counter

import pytest

from atlasfold.plans import queries
from tests.brute import Brute
from tests.compare import diff, spark_rows

SCALES = ["sf0.001", "odd"]

_brutes: dict[str, Brute] = {}


def brute(data_root, scale) -> Brute:
    key = f"{data_root}/{scale}"
    if key not in _brutes:
        _brutes[key] = Brute(key)
    return _brutes[key]


@pytest.fixture(params=SCALES)
def case(request, data_root):
    return f"{data_root}/{request.param}", brute(data_root, request.param)


def test_chosen_manifests(spark, case):
    folder, b = case
    got = spark_rows(queries.chosen_manifests(spark, folder), ["manifest_id", "center", "version"])
    want = Counter((m, c["center"], c["version"]) for m, c in b.chosen.items())
    assert got == want, diff(got, want)


def test_parsed_cells(spark, case):
    folder, b = case
    got = spark_rows(queries.parse_manifest_records(spark, folder))
    want = Counter()
    for mid, (readable, header, rows) in b.parsed.items():
        if not readable:
            continue
        seen = set()
        for j, h in enumerate(header):
            if h in seen:
                continue
            seen.add(h)
            for i, r in enumerate(rows, 1):
                want[(mid, i, j + 1, h, r[j] if j < len(r) else None)] += 1
    assert got == want, diff(got, want)


def test_manifest_components(spark, case):
    folder, b = case
    got = spark_rows(queries.manifest_components(spark, folder))
    want = Counter()
    for mid in b.parsed:
        comp, typed = b.component_of(mid)
        if typed:
            want[(mid, comp)] += 1
    assert got == want, diff(got, want)


def test_review(spark, case):
    folder, b = case
    rej = spark_rows(queries.rejected_manifests(spark, folder))
    want_rej = Counter(
        (m, r["center"], r["component"] if r["reason"] == "not_in_model" else None, r["reason"])
        for m, r in b.reviewed.items()
        if r["reason"] is not None
    )
    assert rej == want_rej, diff(rej, want_rej)
    acc = spark_rows(queries.accepted_manifests(spark, folder))
    want_acc = Counter(
        (m, r["center"], r["version"], r["component"], b.is_assay(r["component"]), r["component"] == "AccessoryManifest")
        for m, r in b.accepted.items()
    )
    assert acc == want_acc, diff(acc, want_acc)


def test_resolved_attributes(spark, case):
    folder, b = case
    got = spark_rows(queries.resolved_attributes(spark, folder))
    comps = {r["component"] for r in b.accepted.values()}
    want = Counter((c, a) for c in comps for a in b.attributes(c))
    assert got == want, diff(got, want)


def test_conformed_cells(spark, case):
    folder, b = case
    got = spark_rows(queries.conformed_cells(spark, folder))
    want = Counter()
    for mid in b.accepted:
        for i, row in enumerate(b.conformed(mid), 1):
            for a, v in row.items():
                want[(mid, i, a, v)] += 1
    assert got == want, diff(got, want)


def test_schema_catalog_descriptions(spark, case):
    folder, b = case
    got = queries.schema_catalog(spark, folder).collect()
    assert got
    for r in got:
        text, _ = b.description(r["name"])
        assert r["description"] == text, r["name"]
        assert r["type"] == ("integer" if r["name"] in ("File_Size", "Manifest_Version") else "STRING")
