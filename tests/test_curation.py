"""Jobs for curators: provenance, participants, rule violations and schema changes."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from atlasfold.operators import catalog, enrich, profiles, provenance, rules, util
from atlasfold.operators.util import null_safe_left_join
from atlasfold.plans import queries
from tests.brute import Brute, items, label
from tests.compare import diff, spark_rows
from tests.test_reports import _rows, case

__all__ = ["case"]


def nearest(own, parents):
    """Breadth-first search from every node."""
    found = {}
    for start in {*own, *parents}:
        steps, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for origin in own.get(node, ()):
                found.setdefault((start, origin), steps[node])
            for parent in parents.get(node, ()):
                if parent not in steps:
                    steps[parent] = steps[node] + 1
                    queue.append(parent)
    return Counter((node, origin, n) for (node, origin), n in found.items())


def test_nearest_origins(spark):
    parents = {"a": {"b", "c"}, "b": {"a", "d"}, "c": {"d"}, "d": {"e"}, "e": {"b", "gone"}, "self": {"self"}, "x": {"gone"}}
    parents |= {f"n{i}": {f"n{i - 1}"} for i in range(1, 9)}
    own = {"a": {"B1"}, "d": {"B1", "B2"}, "e": {"B3"}, "n0": {"B4"}, "n4": {"B4"}, "self": {"B5"}}
    frames = [
        spark.createDataFrame([(k, v) for k, vs in table.items() for v in vs] * 2, columns)
        for table, columns in ((own, "node string, origin string"), (parents, "node string, parent string"))
    ]
    got = spark_rows(provenance.nearest_origins(*frames))
    want = nearest(own, parents)
    assert got == want, diff(got, want)


def test_file_biospecimen_provenance(spark, case):
    folder, b = case
    own, parents = defaultdict(set), defaultdict(set)
    for _, component, _, _, row in _rows(b):
        entity = row.get("entityId")
        if b.is_assay(component) and entity is not None:
            own[entity] |= {row[a] for a in ("Biospecimen ID", "Parent Biospecimen ID") if row.get(a) is not None}
            parents[entity] |= {row["Parent Data File ID"]} if row.get("Parent Data File ID") is not None else set()
    got, want = spark_rows(queries.file_biospecimen_provenance(spark, folder)), nearest(own, parents)
    assert got == want, diff(got, want)


def test_participant_profiles(spark, case):
    folder, b = case
    names = ["Gender", "Ethnicity", "Vital Status", "Primary Diagnosis", "Treatment Type", "Biospecimen ID"]
    want = defaultdict(lambda: [set() for _ in range(8)])
    for _, component, center, _, row in _rows(b):
        if row.get("Participant ID") is not None:
            for found, value in zip(want[row["Participant ID"]], [component, center, *map(row.get, names)]):
                found |= {value} - {None}
    got = {r[0]: [list(x) for x in r[1:]] for r in queries.participant_profiles(spark, folder).collect()}
    assert got == {p: [sorted(found) for found in lists] for p, lists in want.items()}


def test_profiles_keep_contradictions(spark):
    rows = spark.createDataFrame([("p", "Dead"), ("p", "Alive"), ("p", "Alive"), (None, "Dead"), ("q", None)], "id string, status string")
    got = profiles.participant_profiles(rows.selectExpr("id", "status", "'x' as kind"), "id", {"status": "statuses", "kind": "kinds"})
    assert sorted(map(tuple, got.collect())) == [("p", ["Alive", "Dead"], ["x"]), ("q", [], ["x"])]


NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def broken(entry, value):
    if entry is None:
        return []
    rule, allowed = entry["Validation_Rules"] or "", [i for _, i in items(entry["Valid_Values"])]
    if value is None:
        return ["missing"] if entry["Required"] else []
    found = ["not_listed"] if allowed and value not in allowed else []
    found += ["not_a_number"] if rule == "num" and not NUMBER.fullmatch(value) else []
    if rule.startswith("regex search ") and not re.search(rule.removeprefix("regex search "), value):
        found.append("no_match")
    return found


def test_metadata_rule_violations(spark, case):
    folder, b = case
    want = Counter(
        (mid, i, a, v, problem) for mid, _, _, i, row in _rows(b) for a, v in row.items() for problem in broken(b.first_entry.get(label(a)), v)
    )
    got = spark_rows(queries.metadata_rule_violations(spark, folder))
    assert got == want, diff(got, want)


def test_rules_of_all_kinds(spark):
    model = [
        (1, "Size", None, True, "num"), (2, "size", "1", False, None), (3, "Code", "A1, B2,", False, "regex search ^[A-Z]"),
        (4, "Broken", None, None, "regex search ([a-z"), (5, "Other", None, None, "unique"),
    ]
    model = spark.createDataFrame(model, "model_pos long, Attribute string, Valid_Values string, Required boolean, Validation_Rules string")
    names = ["Size", "Code", "Broken", "Other", "Unknown"]
    ordered = spark.createDataFrame([("C", i + 1, n) for i, n in enumerate(names)], "component string, ordinal int, attribute string")
    cells = [["007", "A1", "x", "x", "x"], ["1.", "a1", None, None, None], [".5e-3\n", "B2,", "", "", ""], [None, None, "", "", ""], ["1.2.3", "A1 ", "", "", ""]]
    rows = spark.createDataFrame([("m", i, "C", row) for i, row in enumerate(cells)], "manifest_id string, row_no long, component string, values array<string>")
    got = rules.rule_violations(rows, rules.component_rules(ordered, rules.attribute_rules(model)))
    assert {(r["row_no"], r["attribute"], r["problem"]) for r in got.collect()} == {
        (1, "Code", "not_listed"), (1, "Code", "no_match"), (2, "Size", "not_a_number"), (2, "Code", "not_listed"),
        (3, "Size", "missing"), (4, "Size", "not_a_number"), (4, "Code", "not_listed"),
    }


def test_published_schema_drift(spark, case):
    folder, b = case
    columns = []
    for state in (b, Brute(b.folder, "data_model_previous")):
        components = {r["component"] for r in state.accepted.values()}
        columns.append({c: set(state.table_columns(c)) for c in components})
    now, before = columns
    want = Counter((c, n, "added") for c in now for n in now[c] - before.get(c, set()))
    want += Counter((c, n, "removed") for c in now for n in before.get(c, set()) - now[c])
    got = spark_rows(queries.published_schema_drift(spark, folder))
    assert got == want, diff(got, want)


def test_schema_changes(spark):
    now, before = (spark.createDataFrame(rows, "component string, column_name string") for rows in (
        [("A", "x"), ("A", "y"), ("N", "x"), ("N", "x")], [("A", "x"), ("A", "Y"), ("Gone", "x")]))
    assert set(map(tuple, catalog.schema_changes(now, before).collect())) == {("A", "y", "added"), ("A", "Y", "removed"), ("N", "x", "added")}
    assert catalog.schema_changes(now, now).isEmpty()


def test_unresolved_references(spark, case):
    folder, b = case
    rows = list(_rows(b))
    people = {row.get("Participant ID") for _, component, _, _, row in rows if component == "Demographics"}
    samples = {row.get("Biospecimen ID") for _, component, _, _, row in rows if component == "Biospecimen"}
    defined = {
        "Participant ID": people, "Biospecimen ID": samples, "Parent Biospecimen ID": samples,
        "Parent Data File ID": set(b.active["id"]), "Accessory Synapse ID": set(b.fv["id"]),
    }
    counts = Counter(
        (mid, component, a, row[a]) for mid, component, _, _, row in rows for a in defined if row.get(a) is not None and row[a] not in defined[a]
    )
    got = spark_rows(queries.unresolved_references(spark, folder))
    want = Counter((*key, n) for key, n in counts.items())
    assert got == want, diff(got, want)


def test_release_download_lists(spark, case, scratch):
    folder, b = case
    parent = {r["id"]: r["parentId"] for r in b.fv.to_dict("records")}
    listed = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/released_entities.parquet").collect():
        if r["entityId"] is not None and r["Data_Release"] is not None:
            listed[r["entityId"]].add(r["Data_Release"])
    want = Counter()
    for file in b.active["id"]:
        at, seen, found = file, set(), {}
        while isinstance(at, str) and at not in seen:
            for release in listed.get(at, ()):
                found.setdefault(release, len(seen))
            seen.add(at)
            at = parent.get(at)
        want.update((release, file, n) for release, n in found.items())
    got = queries.release_download_lists(spark, folder, f"{scratch}/lists")
    rows = spark_rows(got, ["Data_Release", "entityId", "n_links"])
    assert rows == want, diff(rows, want)
    facts = queries.cloud_storage_paths(spark, folder).withColumnRenamed("id", "entityId")
    assert got.select("entityId", "Cloud_Storage_Path").exceptAll(got.select("entityId").join(facts, "entityId")).isEmpty()
    names = {r["Data_Release"] for r in spark.read.parquet(f"{folder}/released_entities.parquet").select("Data_Release").distinct().collect()}
    one = sorted(names - {None})[0]
    assert set(spark.read.parquet(f"{scratch}/lists/release={one}").select("Data_Release").distinct().toPandas()["Data_Release"]) == {one}


def test_released_folders_in_a_cycle(spark):
    """Made-up entities: a cycle of folders, a parent that is not in the inventory, and a file listed itself."""
    parents = [("f1", "a"), ("a", "b"), ("b", "a"), ("f2", "gone"), ("f3", None), ("f4", "f4")]
    entities = spark.createDataFrame([(i, p, i.upper()) for i, p in parents], "id string, parentId string, name string")
    for column, kind in (("dataFileSizeBytes", "long"), ("dataFileMD5Hex", "string"), ("dataFileConcreteType", "string"), ("dataFileBucket", "string"), ("dataFileKey", "string")):
        entities = entities.selectExpr("*", f"cast(null as {kind}) as {column}")
    released = spark.createDataFrame([("b", "R1"), ("b", "R1"), ("gone", "R1"), ("f1", "R2"), (None, "R2"), ("f3", None), ("f4", "R1 ")], "entityId string, Data_Release string")
    got = provenance.released_files(entities.where("id like 'f%'"), entities, released).select("Data_Release", "entityId", "n_links")
    assert sorted(map(tuple, got.collect())) == [("R1", "f1", 2), ("R1", "f2", 1), ("R1 ", "f4", 0), ("R2", "f1", 0)]


def test_null_keys_match_null_keys(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 3), (None, 4)], "k string, n int")
    for right in ([("a", "x"), ("a", "x"), (None, "y"), (None, "y"), (None, None)], [("a", "x")]):
        table = spark.createDataFrame(right, "r string, label string")
        want = Counter()
        for k, n in map(tuple, left.collect()):
            want.update([(k, n, r, v) for r, v in right if r == k] or [(k, n, None, None)])
        assert spark_rows(null_safe_left_join(left, table, "k", "r")) == want


def test_equal_releases_without_an_entity_are_joined_once(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("b", 4)], "entity_id string, n int")
    facts = "id string, dataFileSizeBytes long, dataFileMD5Hex string, dataFileConcreteType string, dataFileBucket string, dataFileKey string"
    released = [(None, "R1", "p")] * 5 + [(None, "R2", None), ("a", "R1", None), ("a", "R1", None)]
    released = spark.createDataFrame(released, "entityId string, Data_Release string, CDS_Release string")
    got = enrich.enrich_assay_rows(rows, spark.createDataFrame([], facts), released).select("n", "Data_Release", "copies")
    assert sorted(map(tuple, got.collect())) == [(1, "R1", 5), (1, "R2", 1), (2, "R1", 5), (2, "R2", 1), (3, "R1", 2), (4, None, None)]


def test_equal_rows_without_an_entity_are_joined_once(spark):
    rows = spark.createDataFrame([(None, 1)] * 3 + [("a", 2)] * 2, "entity_id string, n int")
    facts = "id string, dataFileSizeBytes long, dataFileMD5Hex string, dataFileConcreteType string, dataFileBucket string, dataFileKey string"
    released = spark.createDataFrame([(None, "R1", "p")] * 5 + [(None, "R2", None), ("a", "R1", None)], "entityId string, Data_Release string, CDS_Release string")
    got = enrich.enrich_assay_rows(rows, spark.createDataFrame([], facts), released).select("n", "Data_Release", "repeats", "copies")
    assert sorted(map(tuple, got.collect())) == [(1, "R1", 3, 5), (1, "R2", 3, 1), (2, "R1", 2, 1)]
    got = enrich.link_accessory_rows(rows, released, "entity_id").select("n", "Data_Release", "repeats", "copies")
    assert sorted(map(tuple, got.collect())) == [(1, "R1", 3, 5), (1, "R2", 3, 1), (2, "R1", 2, 1)]


def test_rows_without_a_key_are_dealt_over_many_tasks(spark):
    left = spark.range(2000).selectExpr("cast(null as string) as k", "id").coalesce(1)
    table = spark.createDataFrame([(None, "x")] * 3, "r string, label string")
    joined = null_safe_left_join(left, table, "k", "r").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in joined) == 6000 and max(r["count"] for r in joined) < 600


def test_rows_without_a_key_are_dealt_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(util, "TASK_ROWS", 100)
    left = spark.range(2000).selectExpr("cast(null as string) as k", "id")
    table = spark.range(10).selectExpr("cast(null as string) as r", "id as label")
    joined = null_safe_left_join(left, table, "k", "r").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in joined) == 20_000 and max(r["count"] for r in joined) <= 200
