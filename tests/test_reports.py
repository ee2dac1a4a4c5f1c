"""Report jobs against the plain-Python statement in ``tests/brute.py``."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from atlasfold.plans import queries
from tests.brute import MARKER, NULLS, _n
from tests.compare import diff, spark_rows
from tests.test_pipeline import brute

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def case(request, data_root):
    return f"{data_root}/{request.param}", brute(data_root, request.param)


def _rows(b):
    """(mid, component, center, row_no, conformed dict) for every accepted data row."""
    for mid, m in b.accepted.items():
        for i, r in enumerate(b.conformed(mid), 1):
            yield mid, m["component"], m["center"], i, r


def check(df, want, columns=None):
    got = spark_rows(df, columns)
    assert got == want, diff(got, want)


def test_component_row_counts(spark, case):
    folder, b = case
    n_man, n_rows = Counter(), Counter()
    for mid, m in b.accepted.items():
        n_man[(m["component"], m["center"])] += 1
        n_rows[(m["component"], m["center"])] += len(b.parsed[mid][2])
    want = Counter((c, ce, n_man[(c, ce)], n_rows[(c, ce)]) for (c, ce) in n_man)
    check(queries.component_row_counts(spark, folder), want)


def test_center_manifest_summary(spark, case):
    folder, b = case
    want = Counter()
    for center in b.center_set:
        folders = sum(1 for p in b.picks.values() if b.project_name.get(p["projectId"]) == center)
        acc = [m for m, r in b.accepted.items() if r["center"] == center]
        rej = [m for m, r in b.reviewed.items() if r["center"] == center and r["reason"]]
        rows = sum(len(b.parsed[m][2]) for m in acc)
        want[(center, folders, len(acc), len(rej), rows)] += 1
    check(queries.center_manifest_summary(spark, folder), want)


def test_fill_rates_and_cardinality(spark, case):
    folder, b = case
    n, filled, values = Counter(), Counter(), defaultdict(set)
    for _, comp, _, _, r in _rows(b):
        for a, v in r.items():
            n[(comp, a)] += 1
            if v is not None:
                filled[(comp, a)] += 1
                values[(comp, a)].add(v)
    want = Counter((c, a, n[(c, a)], filled[(c, a)], round(filled[(c, a)] / n[(c, a)], 9)) for (c, a) in n)
    check(queries.attribute_fill_rates(spark, folder), want)
    got = {(r["component"], r["attribute"]): r["approx_distinct"] for r in queries.attribute_value_cardinality(spark, folder).collect()}
    assert set(got) == set(n)
    for key, est in got.items():
        exact = len(values[key])
        assert abs(est - exact) <= 0.15 * exact + 1, (key, est, exact)


def test_id_backfill_counts(spark, case):
    folder, b = case
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for _, comp, _, _, r in _rows(b):
        c = acc[comp]
        c[0] += 1
        if r["Id"] is not None:
            c[1] += 1
        elif r["Uuid"] is not None:
            c[2] += 1
        else:
            c[3] += 1
    check(queries.id_backfill_counts(spark, folder), Counter((k, *v) for k, v in acc.items()))


def test_null_tokens_and_header_checks(spark, case):
    folder, b = case
    tokens, dropped, missing = Counter(), Counter(), Counter()
    for mid, m in b.accepted.items():
        _, header, rows = b.parsed[mid]
        attrs = b.attributes(m["component"])
        first = {}
        for i, h in enumerate(header):
            first.setdefault(h, i)
        for a in attrs:
            if a in first:
                for r in rows:
                    i = first[a]
                    if i < len(r) and r[i] in NULLS:
                        tokens[(m["component"], r[i])] += 1
            else:
                missing[(mid, m["component"], a)] += 1
        for h, i in first.items():
            if h not in attrs:
                filled = sum(1 for r in rows if i < len(r) and r[i] not in NULLS)
                dropped[(mid, m["component"], h, filled)] += 1
    agg = Counter()
    for k, v in tokens.items():
        agg[(k[0], k[1], v)] += 1
    check(queries.null_token_usage(spark, folder), agg)
    check(queries.dropped_manifest_columns(spark, folder), dropped)
    check(queries.missing_manifest_attributes(spark, folder), missing)


def test_entity_reports(spark, case):
    folder, b = case
    active_ids = set(b.active["id"])
    all_ids = set(b.fv["id"])
    released = {e for e in b.released["entityId"] if _n(e) is not None}
    unreleased, missing = Counter(), Counter()
    described = set()
    by_entity = defaultdict(lambda: (set(), set()))
    for mid, comp, center, _, r in _rows(b):
        e = r["entityId"]
        if e is not None:
            ms, cs = by_entity[e]
            ms.add(mid)
            cs.add(comp)
        if not b.is_assay(comp) or e is None:
            continue
        described.add(e)
        if e in active_ids and e not in released:
            unreleased[(comp, center, e)] += 1
        if e not in active_ids:
            missing[(mid, comp, center, e)] += 1
    check(queries.unreleased_assay_files(spark, folder), Counter((*k, v) for k, v in unreleased.items()))
    check(
        queries.manifest_entities_missing_from_view(spark, folder),
        Counter((*k, v, k[3] in all_ids) for k, v in missing.items()),
    )
    multi = Counter(
        (e, len(ms), tuple(sorted(ms)), tuple(sorted(cs))) for e, (ms, cs) in by_entity.items() if len(ms) >= 2
    )
    check(queries.entities_in_multiple_manifests(spark, folder), multi)
    backlog = Counter()
    for rec in b.active.to_dict("records"):
        name = _n(rec["name"])
        center = b.project_name.get(rec["projectId"])
        if (name is None or MARKER not in name) and center in b.center_set and rec["id"] not in described:
            size = _n(rec["dataFileSizeBytes"])
            backlog[(rec["id"], rec["projectId"], center, _n(rec["parentId"]), None if size is None else int(size))] += 1
    check(queries.files_without_metadata(spark, folder), backlog)


def test_enrichment_jobs(spark, case):
    folder, b = case
    files, rels, links, counts = Counter(), Counter(), Counter(), defaultdict(lambda: [set(), 0])
    for mid, comp, _, i, r in _rows(b):
        e = r["entityId"]
        if b.is_assay(comp):
            facts = b.file_facts.get(e, (None, None, None)) if e is not None else (None, None, None)
            files[(mid, i, e, *facts)] += 1
            for rel in b.releases.get(e, [(None, None)]):
                rels[(mid, i, e, *rel)] += 1
                if rel[0] is not None:
                    c = counts[(rel[0], comp)]
                    if e is not None:
                        c[0].add(e)
                    c[1] += 1
        if comp == "AccessoryManifest":
            link = r.get("Accessory Synapse ID")
            # A match's entityId equals the link (null-safe); no match gives nulls.
            matches = [(link, rel[0]) for rel in b.releases.get(link, [])] or [(None, None)]
            for ent, dr in matches:
                links[(mid, i, link, ent, dr)] += 1
    check(queries.assay_file_enrichment(spark, folder), files)
    check(queries.assay_release_enrichment(spark, folder), rels)
    check(queries.accessory_release_links(spark, folder), links)
    check(
        queries.release_component_counts(spark, folder),
        Counter((k[0], k[1], len(v[0]), v[1]) for k, v in counts.items()),
    )


def test_duplicate_rows_removed(spark, case):
    folder, b = case
    got = {r["component"]: (r["n_before"], r["n_after"], r["n_removed"]) for r in queries.duplicate_rows_removed(spark, folder).collect()}
    comps = {r["component"] for r in b.accepted.values()}
    assert set(got) == comps
    for c in comps:
        _, rows = b.table(c)
        assert got[c][1] == sum(rows.values()) == len(rows)
        assert got[c][0] - got[c][1] == got[c][2] >= 0


def test_parse_issues(spark, case):
    folder, b = case
    got = {r["manifest_id"]: r for r in queries.manifest_parse_issues(spark, folder).collect()}
    recs = b.records.sort_values(["manifest_id", "record_no"])
    for mid, g in recs.groupby("manifest_id"):
        r = got[mid]
        texts = list(g["record"])
        assert r["n_records"] == len(texts)
        assert r["n_blank"] == sum(1 for t in texts if t in ("", "\r", "\ufeff"))
        assert r["has_bom"] == texts[0].startswith("\ufeff")
        assert r["has_crlf"] == any(t.endswith("\r") for t in texts)
        readable, header, rows = b.parsed[mid]
        assert r["readable"] == readable, mid
        if readable:
            assert r["n_data_rows"] == len(rows)
            assert r["n_short_rows"] == sum(1 for x in rows if len(x) < len(header))
            assert r["n_repeated_headers"] == len(header) - len(set(header))
        else:
            assert r["n_data_rows"] is None


def test_attribute_parts_and_guards(spark, case):
    folder, b = case
    comps = {r["component"] for r in b.accepted.values()}
    resolved = {(c, a) for c in comps for a in b.attributes(c)}
    base = spark_rows(queries.base_attributes(spark, folder))
    cond = spark_rows(queries.conditional_attributes(spark, folder))
    extra = spark_rows(queries.extra_attributes(spark, folder))
    assert set(base) | set(cond) | set(extra) == resolved
    for c in comps:
        assert (c, "entityId") in base and (c, "Uuid") in base and (c, "Id") in base
    sinks = defaultdict(set)
    for c in comps:
        sinks[c.lower()].add(c)
    want = Counter((k, tuple(sorted(v))) for k, v in sinks.items() if len(v) > 1)
    check(queries.component_sink_collisions(spark, folder), want)
    assert queries.column_name_collisions(spark, folder).count() == 0
    desc = {r["name"]: (r["description"], r["source"]) for r in queries.column_descriptions(spark, folder).collect()}
    for name, (text, source) in desc.items():
        assert (text, source) == b.description(name), name


def test_header_near_misses(spark, case):
    folder, b = case
    want = Counter()
    for mid, m in b.accepted.items():
        header = b.parsed[mid][1]
        attrs = b.attributes(m["component"])
        seen = set()
        for h in header:
            if h in seen or h in attrs:
                seen.add(h)
                continue
            seen.add(h)
            for a in attrs:
                if h.replace(" ", "").lower() == a.replace(" ", "").lower():
                    want[(mid, m["component"], h, a)] += 1
    check(queries.header_near_misses(spark, folder), want)
