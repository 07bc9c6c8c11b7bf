"""CSV upload ingestion on built uploads (the file contents are made up for the test)."""

import datetime as dt

from cyclelife.sources import uploads as up

HEADER = "Battery_ID,Cycle_Number,Time_Seconds,Voltage_V,Current_A,Temperature_C,Capacity_Ah"


def _frames(spark, files):
    t0 = dt.datetime(2026, 1, 1)
    uploads = [(uid, name, t0 + dt.timedelta(days=day)) for uid, name, day, _ in files]
    lines = [(uid, i + 1, text) for uid, _, _, content in files for i, text in enumerate(content)]
    return (
        spark.createDataFrame(uploads, "upload_id long, file_name string, uploaded_at timestamp"),
        spark.createDataFrame(lines, "upload_id long, line_no long, line string"),
    )


FILES = [
    # Superseded by upload 2 (same name, later).
    (1, "a.csv", 0, [HEADER, "X,1,0,4,-1,20,2"]),
    (2, "a.csv", 5, [
        "\ufeffTemperature_C,Note,Battery_ID,Cycle_Number,Time_Seconds,Voltage_V,Current_A,Capacity_Ah\r",
        '20,"free, text",X,1,0.5,4.1,-2,1.9\r',
        '21,plain,"Y",2,NA,3.9O1,-2,1.8\r',
        "22,short,Z,3\r",
        "\r",
        '23,"quoted ""word""",W,7,1e1,N/A,-4,\r',
    ]),
    (3, "b.csv", 1, ["battery_id,cycle_number,time_seconds,voltage_v,current_a,temperature_c,capacity_ah", "x,1,0,4,-1,20,2"]),
    (4, "c.csv", 1, []),
    (5, "d.csv", 1, ["Battery_ID,Cycle_Number,Time_Seconds,Current_A,Temperature_C", "X,1,0,-1,20"]),
    (6, "e.csv", 1, [HEADER, "E,2.5,0,4,-1,20,2", "E,2,0,4,-1,20,2", "E,2,0,4,-1,20,2"]),
]


def test_headers_are_checked_by_exact_name(spark):
    uploads, lines = _frames(spark, FILES)
    got = {r["upload_id"]: (r["Accepted"], r["Missing_Columns"]) for r in up.conform_uploads(uploads, lines).collect()}
    assert got[2] == (True, [])
    assert got[3] == (False, sorted(HEADER.split(",")))
    assert got[4] == (False, sorted(HEADER.split(",")))
    assert got[5] == (False, ["Capacity_Ah", "Voltage_V"])


def test_ingest_and_rejects(spark):
    uploads, lines = _frames(spark, FILES)
    loaded = {(r["upload_id"], r["line_no"]): r for r in up.ingest(uploads, lines).collect()}
    assert set(loaded) == {(2, 2), (2, 6), (6, 3), (6, 4)}
    first = loaded[(2, 2)]
    assert (first["Battery_ID"], first["Cycle_Number"], first["Temperature_C"], first["Capacity_Ah"]) == ("X", 1, 20.0, 1.9)
    last = loaded[(2, 6)]
    assert (last["Time_Seconds"], last["Voltage_V"], last["Capacity_Ah"]) == (10.0, None, None)
    rej = {(r["upload_id"], r["line_no"], r["Reason"]) for r in up.rejects(uploads, lines).collect()}
    assert rej == {
        (2, 3, "bad_number"), (2, 4, "field_count"), (3, None, "missing_columns"),
        (4, None, "empty"), (5, None, "missing_columns"), (6, 2, "bad_number"),
    }
    _, refused = up.ingest_with_rejects(uploads, lines)
    missing = {r["upload_id"]: r["Missing_Columns"] for r in refused.where("line_no IS NULL").collect()}
    assert missing[5] == ["Capacity_Ah", "Voltage_V"]


def _python_ingest(uploads, lines):
    """The ingestion rules written out with Python's csv module, for comparison."""
    import csv
    import re

    required = HEADER.split(",")
    missing_tokens = {"", "NA", "NaN", "nan", "N/A", "NULL", "null"}
    number = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    integer = re.compile(r"^[+-]?\d+$")
    latest = {}
    for uid, name, at in uploads:
        if name not in latest or (at, uid) > latest[name]:
            latest[name] = (at, uid)
    by_upload = {}
    for uid, no, text in sorted(lines):
        by_upload.setdefault(uid, []).append((no, text))
    loaded, refused = {}, set()
    for _, uid in latest.values():
        content = by_upload.get(uid, [])
        if not content:
            refused.add((uid, None, "empty"))
            continue
        head = content[0][1].lstrip("﻿")
        head = head[:-1] if head.endswith("\r") else head
        names = head.split(",")
        if any(c not in names for c in required):
            refused.add((uid, None, "missing_columns"))
            continue
        for no, text in content[1:]:
            text = text[:-1] if text.endswith("\r") else text
            if not text.strip():
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(names):
                refused.add((uid, no, "field_count"))
                continue
            cell = {c: None if fields[names.index(c)] in missing_tokens else fields[names.index(c)] for c in required}
            if any(
                cell[c] is not None and not (integer if c == "Cycle_Number" else number).match(cell[c])
                for c in required[1:]
            ):
                refused.add((uid, no, "bad_number"))
                continue
            loaded[(uid, no)] = (
                cell["Battery_ID"],
                None if cell["Cycle_Number"] is None else int(cell["Cycle_Number"]),
                *[None if cell[c] is None else float(cell[c]) for c in required[2:]],
            )
    return loaded, refused


def test_ingest_matches_python_parser(spark, data_root):
    import os

    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        uploads = spark.read.parquet(f"{tables}/uploads.parquet")
        lines = spark.read.parquet(f"{tables}/upload_lines.parquet")
        want_loaded, want_refused = _python_ingest(
            [tuple(r) for r in uploads.collect()], [tuple(r) for r in lines.collect()]
        )
        got = {(r[0], r[1]): tuple(r[2:]) for r in up.ingest(uploads, lines).collect()}
        assert got == want_loaded
        assert {tuple(r) for r in up.rejects(uploads, lines).collect()} == want_refused


def test_stray_quotes_load_and_huge_numbers_are_quarantined(spark):
    # The upload is made up for the test.
    import datetime

    from cyclelife.sources.uploads import ingest, rejects

    header = "Battery_ID,Cycle_Number,Time_Seconds,Voltage_V,Current_A,Temperature_C,Capacity_Ah,Note"
    lines = [header, 'A,1,0,3.9,-1,24,1.8,5" probe', 'A,2,0,3.9,-1,24,1.8,"a, b"', "A,99999999999999999999,0,3.9,-1,24,1.8,x"]
    uploads = spark.createDataFrame([(1, "a.csv", datetime.datetime(2026, 1, 5))], "upload_id long, file_name string, uploaded_at timestamp")
    table = spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(lines)], "upload_id long, line_no long, line string")
    assert sorted(r["line_no"] for r in ingest(uploads, table).collect()) == [2, 3]
    assert [(r["line_no"], r["Reason"]) for r in rejects(uploads, table).collect()] == [(4, "bad_number")]


def test_empty_fields_anywhere_are_missing_values(spark):
    values = ["B", "1", "2.5", "4.1", "-1.0", "20.5", "1.9"]
    lines_of = [["" if i in gaps else v for i, v in enumerate(values)] for gaps in ([], [0], [3], [6], [0, 1], [5, 6], range(7))]
    uploads, lines = _frames(spark, [(1, "gaps.csv", 0, [HEADER, *[",".join(x) for x in lines_of]])])
    loaded = {r["line_no"]: r for r in up.ingest(uploads, lines).collect()}
    typed = [str, int, float, float, float, float, float]
    for number, cells in enumerate(lines_of, 2):
        want = [t(c) if c else None for t, c in zip(typed, cells, strict=True)]
        assert [loaded[number][c] for c in HEADER.split(",")] == want
    assert up.rejects(uploads, lines).count() == 0
