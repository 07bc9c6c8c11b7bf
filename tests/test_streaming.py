"""Streaming jobs on built readings files: restarts resume without loss or double counting."""

import datetime as dt
import glob
import os

from cyclelife.operators import cycles as cyc
from cyclelife.plans import merge
from cyclelife.sources import bucketed as bk
from cyclelife.sources import snapshots as snap
from cyclelife.sources.readings import conform_readings
from cyclelife.sources import uploads as up
from cyclelife.streaming import readings as rs
from cyclelife.streaming import uploads as us
from cyclelife.streaming.readings import READINGS_SCHEMA

T0 = dt.datetime(2026, 1, 5)


def _rows(unit, cycles, late=False):
    out = []
    for c in cycles:
        for t in range(3):
            cap = 2.0 - 0.05 * c
            out.append((unit, c, float(t), 4.0 - 0.1 * t, -2.0, 25.0 + t, cap, T0 + dt.timedelta(days=c + (30 if late else 0))))
    return out


def _land(spark, rows, path):
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(path)


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _same(a, b):
    from tests.helpers import close

    return len(a) == len(b) and all(all(close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def test_labelled_stream_restarts_and_matches_batch(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = _rows("A", range(1, 6)) + _rows("B", range(1, 4)) + [(None, 1, 0.0, 4.0, -1.0, 20.0, 1.0, T0)]
    _land(spark, first, f"{landing}/batch-1")
    rs.stream_labelled_cycles(rs.readings_stream(spark, f"{landing}/batch-*"), out, ckpt)
    # More files land, including late samples of old cycles and an exact repeat.
    second = _rows("A", range(6, 12)) + _rows("B", [2], late=True) + _rows("A", [1])
    _land(spark, second, f"{landing}/batch-2")
    rs.stream_labelled_cycles(rs.readings_stream(spark, f"{landing}/batch-*"), out, ckpt)
    every = conform_readings(spark.createDataFrame(first + second, READINGS_SCHEMA))
    cols = ["Battery_ID", "Cycle_Number", "Voltage_V_mean", "Voltage_V_std", "EOL_Cycle", "RUL_Cycles"]
    assert _same(_sorted(bk.read_table(spark, out), cols), _sorted(cyc.labelled_cycles(every), cols))


def test_replayed_batch_rewrites_its_version(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    snap.write_version(df, root, 0)
    snap.write_version(df.selectExpr("k", "'b' AS v"), root, 1)
    snap.write_version(df.selectExpr("k", "'c' AS v"), root, 1)
    assert snap.versions(spark, root) == [0, 1]
    assert snap.read_latest(spark, root).first()["v"] == "c"
    assert snap.latest_before(spark, root, 1) == 0


def test_merge_of_late_readings_equals_full_build(spark, scratch_dir):
    rows = _rows("A", range(1, 8)) + _rows("B", range(1, 5))
    late = _rows("A", [3], late=True) + _rows("A", range(8, 10), late=True) + _rows("C", [1], late=True)
    every = conform_readings(spark.createDataFrame(rows + late, READINGS_SCHEMA))
    first = conform_readings(spark.createDataFrame(rows, READINGS_SCHEMA))
    new = conform_readings(spark.createDataFrame(late, READINGS_SCHEMA))
    root = f"{scratch_dir}/store"
    merge.merge_new_readings(spark, root, first, "first")
    cols = cyc.BATTERY.labelled_columns()
    merged = _sorted(merge.merge_new_readings(spark, root, new, "late"), cols)
    # The store is updated in place, so each read is collected before the next merge.
    again = _sorted(merge.merge_new_readings(spark, root, new, "late"), cols)
    want = _sorted(cyc.labelled_cycles(every), cols)
    assert _same(merged, want) and _same(again, want)
    assert _same(_sorted(merge.merge_new_readings(spark, root, new.limit(0), "none"), cols), want)
    assert merge.merge_new_readings(spark, f"{scratch_dir}/empty", new.limit(0), "none").count() == 0


def test_update_stopped_half_way_leaves_the_table_and_can_run_again(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    frame = lambda rows: spark.createDataFrame(rows, "unit string, n long")
    bk.replace_groups(spark, root, frame([(f"u{i}", i) for i in range(50)]), ["unit"], ["unit"])
    # An update that stopped before its commit marker: new rows of one unit, and nothing else.
    half = f"{snap.version_path(root, 1)}/buckets=64/_bucket=3"
    frame([("u1", -1)]).write.parquet(half)
    assert {r["unit"]: r["n"] for r in bk.read_table(spark, root).collect()} == {f"u{i}": i for i in range(50)}
    for _ in range(2):
        bk.replace_groups(spark, root, frame([("u1", 100), ("new", 7)]), ["unit"], ["unit"])
        want = {f"u{i}": i for i in range(50)} | {"u1": 100, "new": 7}
        assert sorted(map(tuple, bk.read_table(spark, root).collect())) == sorted(want.items())


def test_buckets_of_a_small_table_are_written_by_several_tasks(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    rows = spark.createDataFrame([(f"u{i}", i) for i in range(500)], "unit string, n long")
    bk.replace_groups(spark, root, rows, ["unit"], ["unit"])
    files = glob.glob(f"{root}/**/part-*.parquet", recursive=True)
    assert len(files) == bk.FIRST_BUCKETS
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_buckets_multiply_with_the_table(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/table"
    rows = spark.createDataFrame([(f"u{i}", i) for i in range(200)], "unit string, n long")
    bk.replace_groups(spark, root, rows, ["unit"], ["unit"])
    monkeypatch.setattr(bk, "BUCKET_BYTES", 200)
    bk.replace_groups(spark, root, rows.where("n < 5").selectExpr("unit", "-n AS n"), ["unit"], ["unit"])
    assert bk._layout(spark, root)[0] > bk.FIRST_BUCKETS
    want = sorted((f"u{i}", -i if i < 5 else i) for i in range(200))
    assert sorted(map(tuple, bk.read_table(spark, root).collect())) == want
    some = bk.read_groups(spark, root, rows.where("n = 7"), ["unit"])
    assert [tuple(r) for r in some.collect()] == [("u7", 7)]


def test_uploads_in_parts_equal_a_batch_load(spark, scratch_dir):
    # The uploads are made up for the test.
    header = "Battery_ID,Cycle_Number,Time_Seconds,Voltage_V,Current_A,Temperature_C,Capacity_Ah"
    good = [header, "A,1,0,3.9,-1,24,1.8", "A,2,0,3.9,-1,24,1.7", "A,x,0,3.9,-1,24,1.7"]
    files = [(1, "a.csv", T0, good), (2, "b.csv", T0, good), (3, "c.csv", T0, good[:3]),
             (4, "a.csv", T0 + dt.timedelta(days=1), ["nothing", "useful"]), (5, "b.csv", T0 + dt.timedelta(days=1), good[:2])]
    uploads = spark.createDataFrame([f[:3] for f in files], us.UPLOADS_SCHEMA)
    lines = spark.createDataFrame([(f[0], n, line) for f in files for n, line in enumerate(f[3], 1)], us.LINES_SCHEMA)
    # The second upload of a file withdraws the rows of the first, and one line comes before its upload.
    parts = [("upload_id <= 2", "upload_id <= 2 or (upload_id = 3 and line_no = 2)"), ("upload_id > 2", "upload_id > 3 or (upload_id = 3 and line_no <> 2)")]
    for n, (some_uploads, some_lines) in enumerate(parts):
        uploads.where(some_uploads).write.parquet(f"{scratch_dir}/uploads/batch-{n}")
        lines.where(some_lines).write.parquet(f"{scratch_dir}/lines/batch-{n}")
        events = us.upload_events(spark, f"{scratch_dir}/uploads/batch-*", f"{scratch_dir}/lines/batch-*", 100)
        us.stream_ingest_uploads(events, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    loaded, refused = up.ingest_with_rejects(uploads, lines)
    for name, want in (("readings", loaded), ("quarantine", refused)):
        found = us.read_results(spark, f"{scratch_dir}/out", name)
        assert sorted(map(str, found.select(want.columns).collect())) == sorted(map(str, want.collect())), name
