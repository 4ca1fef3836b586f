"""Store renderings equal a plain-Python rendering of the same events."""

import base64
import datetime as dt
import json
import math
import os

import pytest

from hazardlake.plans import storage, strict

SKIP = ("id", "processed_time")


def text_of(v):
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
    return str(v)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_wide_column_cells_brute_force(spark, tables):
    events = strict.processed_events(spark, tables)
    expected = sorted((r["id"], f"info:{c}", text_of(r[c]))
                      for r in events.collect() for c in events.columns if c not in SKIP and r[c] is not None)
    got = sorted((r.row_key, r.column, r.value) for r in storage.wide_column_cells(spark, tables).collect())
    assert got == expected


def test_wide_column_payloads_brute_force(spark, tables):
    def b64(s):
        return base64.b64encode(s.encode("utf-8")).decode()
    events = strict.processed_events(spark, tables)
    expected = sorted(
        (f"hazard_events/{r['id']}", b64(r["id"]),
         tuple((b64(f"info:{c}"), b64(text_of(r[c]))) for c in events.columns if c not in SKIP and r[c] is not None))
        for r in events.collect())
    got = []
    for r in storage.wide_column_payloads(spark, tables).collect():
        body = json.loads(r.payload)["Row"][0]
        got.append((r.path, body["key"], tuple((c["column"], c["$"]) for c in body["Cell"])))
    assert sorted(got) == expected


def test_sparse_documents_brute_force(spark, tables):
    events = strict.processed_events(spark, tables)
    docs = {(r.type, r.row_key): json.loads(r.document) for r in storage.sparse_event_documents(spark, tables).collect()}
    assert len(docs) == events.count()
    for r in events.collect():
        d = docs[(r["type"], r["id"])]
        want = {c for c in events.columns if c not in SKIP and r[c] is not None}
        assert set(d) == want
        for c in want:
            v = r[c]
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(d[c])
            elif isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(d[c].replace("Z", "+00:00")).replace(tzinfo=None) == v
            else:
                assert d[c] == v
