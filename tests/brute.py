"""A plain-Python statement of the consolidation, for checking the Spark jobs.

It reads the same Parquet tables with pandas, parses each manifest with the
standard ``csv`` module and walks the rules one row at a time.  It is slow and
single-threaded on purpose: it shares no code with the library.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict
from functools import cached_property

import pandas as pd

EXCLUDED = {"syn1000000020", "syn1000000021", "syn1000000022", "syn1000000023", "syn1000000024"}
MARKER = "synapse_storage_manifest"
ASSAY = ("Level", "Auxiliary", "Other", "ExSeq", "Experiment")
NULLS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
EXTRAS = {
    "BulkRNA-seqLevel2": ["Parent Biospecimen ID"],
    "BulkWESLevel2": ["Parent Biospecimen ID"],
    "ImagingLevel2": ["Parent Data File ID"],
}
DEFAULT_TEXT = "Description unavailable. Contact DCC for more information"


def _n(v):
    """pandas missing value -> None."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def label(text: str) -> str:
    return text.replace(" ", "").lower()


def items(text):
    if text is None:
        return []
    return [(i + 1, p.strip(" ")) for i, p in enumerate(text.split(",")) if p.strip(" ") != ""]


def parse_manifest(records: list[str]):
    """(readable, header, rows) by the CSV rules; rows are lists of fields."""
    recs = [r[:-1] if r.endswith("\r") else r for r in records]
    if recs and recs[0].startswith("\ufeff"):
        recs[0] = recs[0][1:]
    *rows, last = csv.reader(io.StringIO("\n".join([*recs, "end"])))
    if last != ["end"]:
        return False, None, None
    rows = [r for r in rows if r != []]
    if not rows:
        return False, None, None
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return False, header, data
    return True, header, data


class Brute:
    def __init__(self, folder: str, model: str = "data_model"):
        self.folder = folder
        read = lambda t: pd.read_parquet(f"{folder}/{t}.parquet")
        self.fv = read("file_view")
        self.records = read("manifest_records")
        self.released = read("released_entities")
        self.projects = read("projects")
        self.centers = read("centers")
        self.model = read(model)
        self.notes = read("column_notes")

    # -- discovery --------------------------------------------------------
    @cached_property
    def active(self):
        fv = self.fv
        return fv[(fv["type"] == "file") & ~fv["projectId"].isin(EXCLUDED)]

    @cached_property
    def picks(self):
        a = self.active
        c = a[a["name"].map(lambda n: isinstance(n, str) and MARKER in n)]
        c = c[c["parentId"].notna()]
        out = {}
        for pid, g in c.groupby("parentId"):
            out[pid] = {
                "manifest_id": max(g["id"]),
                "projectId": max(g["projectId"]),
                "modifiedOn": g["modifiedOn"].max(),
            }
        return out

    @cached_property
    def project_name(self):
        return dict(zip(self.projects["projectId"], self.projects["name"]))

    @cached_property
    def center_set(self):
        return set(self.centers["center_name"])

    @cached_property
    def chosen(self):
        version = dict(zip(self.fv["id"], self.fv["currentVersion"]))
        out = {}
        for pid, p in self.picks.items():
            name = self.project_name.get(p["projectId"])
            if name in self.center_set:
                out[p["manifest_id"]] = {"center": name, "version": int(version[p["manifest_id"]])}
        return out

    # -- parsing ------------------------------------------------------------
    @cached_property
    def parsed(self):
        out = {}
        r = self.records.sort_values(["manifest_id", "record_no"])
        for mid, g in r.groupby("manifest_id"):
            out[mid] = parse_manifest(list(g["record"]))
        return out

    def component_of(self, mid):
        readable, header, rows = self.parsed.get(mid, (False, None, None))
        if not readable or not rows or "Component" not in header:
            return None, False
        v = rows[0][header.index("Component")] if header.index("Component") < len(rows[0]) else None
        return (None if v is None or v in NULLS else v), True

    # -- model -----------------------------------------------------------------
    @cached_property
    def first_entry(self):
        m = self.model[self.model["Attribute"].notna()].sort_values("model_pos")
        out = {}
        for rec in m.to_dict("records"):
            out.setdefault(label(rec["Attribute"]), {k: _n(v) for k, v in rec.items()})
        return out

    def attributes(self, component):
        """The ordered attribute list, by first appearance."""
        attrs = ["entityId", "Uuid", "Id"]
        tmpl = self.first_entry.get(component.lower())
        attrs += [i for _, i in items(tmpl["DependsOn"])]
        base = list(attrs)
        hops = set()
        for a in base:
            if a in ("Data Type", "Assay Type"):
                continue
            e = self.first_entry.get(label(a))
            if not e:
                continue
            for _, v in items(e["Valid_Values"]):
                ve = self.first_entry.get(label(v))
                if ve:
                    hops |= {(ve["model_pos"], *item) for item in items(ve["DependsOn"])}
        attrs += [item for _, _, item in sorted(hops)]
        attrs += EXTRAS.get(component, [])
        seen, out = set(), []
        for a in attrs:
            if a not in seen:
                seen.add(a)
                out.append(a)
        return out

    # -- review ------------------------------------------------------------------
    @cached_property
    def reviewed(self):
        out = {}
        for mid, c in self.chosen.items():
            readable = self.parsed.get(mid, (False,))[0]
            comp, typed = self.component_of(mid)
            if not readable:
                reason = "unreadable"
            elif not typed:
                reason = "no_component"
            elif comp is None:
                reason = "null_component"
            else:
                e = self.first_entry.get(comp.lower())
                reason = "not_in_model" if e is None or e["DependsOn"] is None else None
            out[mid] = dict(c, component=comp, reason=reason)
        return out

    @cached_property
    def accepted(self):
        return {m: r for m, r in self.reviewed.items() if r["reason"] is None}

    def is_assay(self, component):
        return any(t in component for t in ASSAY)

    # -- rows --------------------------------------------------------------------
    def conformed(self, mid):
        """Rows of an accepted manifest as dicts attribute -> value."""
        _, header, rows = self.parsed[mid]
        attrs = self.attributes(self.accepted[mid]["component"])
        first = {}
        for i, h in enumerate(header):
            first.setdefault(h, i)
        out = []
        for r in rows:
            row = {}
            for a in attrs:
                i = first.get(a)
                v = r[i] if i is not None and i < len(r) else None
                row[a] = None if v is None or v in NULLS else v
            out.append(row)
        return out

    @cached_property
    def file_facts(self):
        out = {}
        for rec in self.active.to_dict("records"):
            t, b, k = (_n(rec["dataFileConcreteType"]), _n(rec["dataFileBucket"]), _n(rec["dataFileKey"]))
            path = None
            if t is not None and b is not None and k is not None:
                path = ("s3://" if "S3" in t else "gs://") + b + "/" + k
            size = _n(rec["dataFileSizeBytes"])
            out[rec["id"]] = (None if size is None else int(size), _n(rec["dataFileMD5Hex"]), path)
        return out

    @cached_property
    def releases(self):
        out = defaultdict(list)
        for rec in self.released.to_dict("records"):
            out[_n(rec["entityId"])].append((_n(rec["Data_Release"]), _n(rec["CDS_Release"])))
        return out

    def published(self, component):
        """The attributes whose cells are published, and the names of all columns before they are sanitized."""
        attrs = self.attributes(component)
        accessory, assay = component == "AccessoryManifest", self.is_assay(component)
        pub = [a for a in attrs if a != "Uuid" and not (accessory and not assay and a == "entityId")]
        names = pub + ["Center", "Manifest_Id", "Manifest_Version"]
        if assay:
            names += ["File_Size", "md5", "Cloud_Storage_Path", "Data_Release", "CDS_Release"]
        elif accessory:
            names += ["entityId", "Data_Release"]
        return pub, names

    def table_columns(self, component):
        return [re.sub("[^0-9a-zA-Z]+", "_", n) for n in self.published(component)[1]]

    def table(self, component):
        """The published rows of one component: (column names, Counter of rows)."""
        pub, _ = self.published(component)
        accessory, assay = component == "AccessoryManifest", self.is_assay(component)
        rows = set()
        for mid, m in self.accepted.items():
            if m["component"] != component:
                continue
            for r in self.conformed(mid):
                r = dict(r)
                if r.get("Id") is None:
                    r["Id"] = r.get("Uuid")
                base = tuple(r[a] for a in pub) + (m["center"], mid, m["version"])
                if assay:
                    facts = self.file_facts.get(r["entityId"], (None, None, None)) if r["entityId"] is not None else (None, None, None)
                    for rel in self.releases.get(r["entityId"], [(None, None)]):
                        rows.add(base + facts + rel)
                elif accessory:
                    link = r.get("Accessory Synapse ID")
                    matches = self.releases.get(link)
                    if matches:
                        for rel in matches:
                            rows.add(base + (link, rel[0]))
                    else:
                        rows.add(base + (None, None))
                else:
                    rows.add(base)
        return self.table_columns(component), Counter(rows)

    def description(self, name):
        m = self.model[self.model["Attribute"] == name].sort_values("model_pos")
        if len(m) and _n(m.iloc[0]["Description"]) is not None:
            return m.iloc[0]["Description"][:1024], "model"
        n = self.notes[self.notes["column_name"] == name]
        if len(n):
            return n.iloc[0]["description"][:1024], "notes"
        return DEFAULT_TEXT, "default"
