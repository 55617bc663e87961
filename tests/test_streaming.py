"""Streaming cell and panel maintenance: resume, replay, late vintages and deletions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from wayfarer.config import OBSERVATION_SCHEMA, PANEL_COLUMNS
from wayfarer.operators.vintages import latest_vintages
from wayfarer.plans.panel import build_panel_from_log
from wayfarer.sources.tables import read_observations, scan_economies
from wayfarer.streaming.vintages import CellStream, PanelStream, await_all, read_log_stream, run_stream


def _land(df, staging, landing, name):
    """Write ``df`` as one Parquet file and move it into the landing folder, as an arrival."""
    out = os.path.join(staging, name)
    df.coalesce(1).write.mode("overwrite").parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(out, part), os.path.join(landing, f"{name}.parquet"))


def _run(spark, handler, landing, root, per_trigger=None):
    await_all(run_stream(read_log_stream(spark, landing, max_files_per_trigger=per_trigger), handler, f"{root}/_ck"))


def _same(a, b):
    problems = diff_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert not problems, "\n".join(problems)


def _parts(spark, folder, parts):
    log = read_observations(spark, folder).withColumn("t", F.col("landed_at").cast("double"))
    cuts = log.approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + cuts + [float("inf")]
    return [log.where((F.col("t") >= edges[i]) & (F.col("t") < edges[i + 1])).drop("t") for i in range(parts)]


def test_cell_stream_resumes_and_matches_batch(spark, scratch):
    src = data_dir("sf0.001")
    staging, landing, root = (os.path.join(scratch, n) for n in ("staging", "landing", "state"))
    parts = _parts(spark, src, 4)
    for i, part in enumerate(parts[:2]):
        _land(part, staging, landing, f"arrival-{i}")
    _run(spark, CellStream(spark, root), landing, root, per_trigger=1)
    # A new run resumes from the checkpoint and reads only the files that arrived since.
    for i, part in enumerate(parts[2:], start=2):
        _land(part, staging, landing, f"arrival-{i}")
    handler = CellStream(spark, root)
    _run(spark, handler, landing, root, per_trigger=1)
    _same(handler.current(), latest_vintages(read_observations(spark, src)))
    bad = handler.quarantined()
    assert bad.count() == bad.select("msg_id").distinct().count() > 0


def test_replaying_a_batch_changes_nothing(spark, scratch):
    src = data_dir("sf0.001")
    log = read_observations(spark, src).dropDuplicates(["msg_id"])  # the stream deduplicates upstream
    handler = CellStream(spark, os.path.join(scratch, "state"))
    first, second = (part.dropDuplicates(["msg_id"]) for part in _parts(spark, src, 2))
    handler(handler.updates(first), 0)
    # What the state store emits for batch 1: the cells it touches, with their running totals.
    touched = handler.updates(second).select("economy", "series", "year")
    cumulative = handler.updates(log).join(touched, ["economy", "series", "year"], "left_semi")
    handler(cumulative, 1)
    once = sorted(handler.current().collect())
    handler(cumulative, 1)  # the same batch again, as after a failure before the checkpoint commit
    assert once == sorted(handler.current().collect())
    _same(handler.current(), latest_vintages(log))


def test_panel_stream_matches_batch_build(spark, scratch):
    src = data_dir("sf0.001")
    staging, landing, root = (os.path.join(scratch, n) for n in ("staging", "landing", "panel"))
    for i, part in enumerate(_parts(spark, src, 3)):
        _land(part, staging, landing, f"arrival-{i}")
    handler = PanelStream(spark, root, scan_economies(spark, src))
    _run(spark, handler, landing, root, per_trigger=1)
    expected = build_panel_from_log(read_observations(spark, src), scan_economies(spark, src))
    _same(handler.current().select(*PANEL_COLUMNS), expected)


def _log(spark, rows):
    day = lambda d: dt.datetime(2021, 1, d)
    return spark.createDataFrame([(e, s, p, v, day(r), day(l), m) for e, s, p, v, r, l, m in rows], OBSERVATION_SCHEMA)


def test_late_older_vintage_never_replaces_newer(spark, scratch):
    # Made-up log rows: the newer release lands first, an older one lands late.
    staging, landing, root = (os.path.join(scratch, n) for n in ("staging", "landing", "state"))
    _land(_log(spark, [("X", "S", "YR2001", 5.0, 5, 6, 2), ("X", "S", "bad", 1.0, 5, 6, 9)]), staging, landing, "a")
    _run(spark, CellStream(spark, root), landing, root)
    _land(_log(spark, [("X", "S", "YR2001", 1.0, 1, 7, 1), ("X", "S", "YR2001", 5.0, 5, 6, 2)]), staging, landing, "b")
    handler = CellStream(spark, root)
    _run(spark, handler, landing, root)
    row = handler.current().first()
    assert (row.value, row.msg_id, row.vintages) == (5.0, 2, 2)  # the redelivered message counts once
    assert [(r.msg_id, r.reason) for r in handler.quarantined().collect()] == [(9, "unparsed")]


def test_panel_stream_deletes_keys_that_stop_qualifying(spark, scratch):
    staging, landing, root = (os.path.join(scratch, n) for n in ("staging", "landing", "panel"))
    economies = spark.createDataFrame([("AAA", "Aland", "HIC")], "id string, name string, incomeLevel string")
    rows = [("AAA", "ST.INT.RCPT.CD", "YR2001", 10.0, 1, 1, 1), ("AAA", "ST.INT.RCPT.CD", "YR2002", 20.0, 1, 1, 2)]
    _land(_log(spark, rows), staging, landing, "a")
    handler = PanelStream(spark, root, economies)
    _run(spark, handler, landing, root)
    assert sorted(r.year for r in handler.current().collect()) == [2001, 2002]
    # A later release withdraws the 2002 value: the key no longer has any measure.
    _land(_log(spark, [("AAA", "ST.INT.RCPT.CD", "YR2002", None, 2, 2, 3)]), staging, landing, "b")
    handler = PanelStream(spark, root, economies)
    _run(spark, handler, landing, root)
    assert [(r.year, r.receipts) for r in handler.current().collect()] == [(2001, 10.0)]


def test_revisions_count_however_late_they_land(spark, scratch):
    # Made-up log rows: files land months out of order, with copies of one message across them.
    staging, landing, root = (os.path.join(scratch, n) for n in ("staging", "landing", "state"))
    day = lambda d: dt.datetime(2021, 1, 1) + dt.timedelta(days=d)
    rows = [
        [("X", "S", "YR2001", 5.0, day(200), day(210), 1), ("X", "S", "bad", 1.0, day(200), day(210), 2)],
        [("X", "S", "YR2002", 7.0, day(5), day(6), 3), ("X", "S", "worse", 1.0, day(5), day(6), 4)],
        [("X", "S", "YR2002", 7.0, day(5), day(6), 3), ("X", "S", "bad", 1.0, day(200), day(210), 2)],
    ]
    for k, part in enumerate(rows):
        _land(spark.createDataFrame(part, OBSERVATION_SCHEMA), staging, landing, f"file-{k}")
        _run(spark, CellStream(spark, root), landing, root)
    handler = CellStream(spark, root)
    _same(handler.current(), latest_vintages(spark.read.schema(OBSERVATION_SCHEMA).parquet(landing)))
    assert sorted(r.msg_id for r in handler.quarantined().collect()) == [2, 4]


def test_an_economy_that_loses_its_class_leaves_the_panel(spark, scratch):
    staging, landing, root = (os.path.join(scratch, n) for n in ("staging", "landing", "panel"))
    dimension = lambda level: spark.createDataFrame([("AAA", "Aland", level)], "id string, name string, incomeLevel string")
    _land(_log(spark, [("AAA", "ST.INT.RCPT.CD", "YR2001", 10.0, 1, 1, 1)]), staging, landing, "a")
    _run(spark, PanelStream(spark, root, dimension("HIC")), landing, root)
    assert PanelStream(spark, root, dimension("HIC")).current().count() == 1
    handler = PanelStream(spark, root, dimension(None))
    _run(spark, handler, landing, root)
    assert handler.current().count() == 0


def test_a_log_file_replaced_at_its_path_is_read_again(spark, scratch):
    from wayfarer.streaming.jobs import stream_latest_vintages

    path = os.path.join(scratch, "observation_log.parquet")
    for value in (1.0, 2.5):
        staging = os.path.join(scratch, f"staging-{value}")
        _land(_log(spark, [("X", "S", "YR2001", value, 1, 1, 1)] * (1 + (value > 2))), staging, staging, "log")
        os.replace(os.path.join(staging, "log.parquet"), path)
        assert [r.value for r in stream_latest_vintages(spark, scratch).collect()] == [value]


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    # Made-up log rows: the second batch has news of one economy only, and is replayed.
    economies = spark.createDataFrame([(c, c, "HIC") for c in "ABCDEFGH"], "id string, name string, incomeLevel string")
    handler = PanelStream(spark, scratch, economies)
    handler(handler.updates(_log(spark, [(c, "ST.INT.RCPT.CD", "YR2001", 1.0, 1, 1, k) for k, c in enumerate("ABCDEFGH")])), 0)
    files = lambda: set(spark.read.parquet(f"{scratch}/panel").inputFiles())
    before = files()
    for _ in range(2):
        handler(handler.updates(_log(spark, [("A", "ST.INT.RCPT.CD", "YR2001", 5.0, 2, 2, 9)])), 1)
    assert len(before - files()) == 1 and len(before) > 1
    assert {r.country_code: r.receipts for r in handler.current().collect()} == dict.fromkeys("ABCDEFGH", 1.0) | {"A": 5.0}
