"""Landing and bronze loading against plain-Python re-implementations over the same tables."""

import datetime as dt
import gzip
import json
import os
import re
from collections import Counter

import duckdb
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

TIME = re.compile(r"([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
FOLDERS = ["sf0.01", "odd"]


def _rows(folder, table, order):
    path = os.path.join(data_dir(), folder, f"{table}.parquet")
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}') ORDER BY {order}").fetchall()


def _time(text):
    m = TIME.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def expected_landing(folder):
    landed = {r[0] for r in _rows(folder, "landed_files", "path")}
    out, seen = {}, set()
    for rid, _, code, body in _rows(folder, "feed_responses", "response_id"):
        reason, path = None, None
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if code != 200:
            reason = "http_status"
        elif not isinstance(doc, dict):
            reason = "not_json"
        else:
            recs = doc.get("records")
            first = recs[0] if isinstance(recs, list) and recs else None
            lu = first.get("last_update") if isinstance(first, dict) else None
            if not isinstance(recs, list) or not recs:
                reason = "no_records"
            elif lu is None or lu == "":
                reason = "no_last_update"
            elif _time(lu) is None:
                reason = "bad_last_update"
            else:
                t = _time(lu)
                day = t.strftime("%Y_%m_%d")
                path = f"india/{day}/air_quality_data_{t.strftime('%Y_%m_%d_%H_%M_%S')}.json.gz"
        if reason:
            status = "rejected"
        elif path in landed or path in seen:
            status = "duplicate"
        else:
            status = "landed"
        if path:
            seen.add(path)
        out[rid] = (status, reason, path, body)
    return out


def _split(raw):
    data = bytes(raw)
    try:
        if data[:2] == b"\x1f\x8b":
            data = gzip.decompress(data)
        text = data.decode("utf-8")
    except Exception:
        return None
    dec, pos, docs = json.JSONDecoder(), 0, []
    while True:
        while pos < len(text) and text[pos] in " \t\n\r":
            pos += 1
        if pos == len(text):
            return docs or None
        try:
            obj, pos = dec.raw_decode(text, pos)
        except ValueError:
            return None
        docs.append(obj)


def _count(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def expected_bronze(folder):
    rows, bad = Counter(), {}
    for path, mtime, _, content in _rows(folder, "landed_files", "path"):
        docs = _split(content)
        if docs is None:
            bad[path] = "not_json"
            continue
        parsed = []
        for d in docs:
            recs = d.get("records") if isinstance(d, dict) else None
            first = recs[0] if isinstance(recs, list) and recs and isinstance(recs[0], dict) else {}
            ts = _time(first.get("last_update"))
            count = _count(d.get("total")) if isinstance(d, dict) else None
            version = d.get("version") if isinstance(d, dict) else None
            reason = "null_index_record_ts" if ts is None else "null_record_count" if count is None else (
                "null_json_version" if version is None else None)
            parsed.append((ts, count, None if version is None else str(version), reason))
        first_bad = next((p[3] for p in parsed if p[3]), None)
        if first_bad:
            bad[path] = first_bad
            continue
        for ts, count, version, _ in parsed:
            rows[(ts, count, version, path, mtime.replace(tzinfo=None))] += 1
    return rows, bad


def test_a_landing_job_that_fails_leaves_no_files(spark, scratch):
    from hazewatch.sources.files import write_gzipped

    files = spark.createDataFrame([(f"day/{i}.json.gz", "{}") for i in range(20)], "path string, body string").repartition(4)
    broken = files.withColumn("body", F.when(F.col("path") != "day/7.json.gz", F.col("body")))
    with pytest.raises(Exception, match="NoneType"):
        write_gzipped(broken, scratch)
    assert os.listdir(scratch) == []
    write_gzipped(files, scratch)
    write_gzipped(files, scratch)
    assert os.listdir(scratch) == ["day"] and len([f for f in os.listdir(f"{scratch}/day") if f.endswith(".gz")]) == 20
