"""Brute-force reading of landed post files in plain Python, record by record.

It is deliberately simple: parse each line or array element with ``json``,
and derive every post result from those records. Tests compare the Spark
jobs with it on the small tables.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


@dataclass
class Record:
    file_id: int
    landed_at: object
    position: int
    raw: str | None
    obj: dict | None  # None when malformed

    @property
    def malformed(self) -> bool:
        return self.obj is None

    def field(self, name):
        return None if self.obj is None else self.obj.get(name)


def load_files(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/post_files.parquet").to_pylist()


def records(files: list[dict]) -> list[Record]:
    out = []
    for f in files:
        if f["format"] == "json_lines":
            for i, line in enumerate(re.split(r"\r?\n", f["content"])):
                if re.fullmatch(r"[ \t\n\x0b\f\r]*", line):
                    continue
                try:
                    obj = json.loads(line)
                except ValueError:
                    obj = None
                out.append(Record(f["file_id"], f["landed_at"], i + 1, line, obj if isinstance(obj, dict) else None))
        else:
            for i, el in enumerate(json.loads(f["content"])):
                out.append(Record(f["file_id"], f["landed_at"], i + 1, json.dumps(el), el if isinstance(el, dict) else None))
    return out


def as_int(v, lo, hi):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if lo <= v <= hi else None


def long_field(r: Record, name: str):
    return as_int(r.field(name), LONG_MIN, LONG_MAX)


def int_field(r: Record, name: str):
    return as_int(r.field(name), INT_MIN, INT_MAX)


def text_field(r: Record, name: str):
    v = r.field(name)
    return v if isinstance(v, str) else None


def meta_field(r: Record):
    v = r.field("meta")
    if not isinstance(v, dict):
        return None
    return {"edited": v.get("edited"), "lang": v.get("lang")}


def post_row(r: Record) -> tuple:
    return (long_field(r, "id"), long_field(r, "userId"), text_field(r, "title"), text_field(r, "body"),
            r.field("tags"), meta_field(r))


def valid_with_id(recs):
    return [r for r in recs if not r.malformed and long_field(r, "id") is not None]


def current(recs):
    best = {}
    for r in valid_with_id(recs):
        k = long_field(r, "id")
        order = (r.landed_at, r.file_id, r.position)
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}
