"""Readers and writers: exact round trips, empty inputs, layouts and idempotent merges."""

from __future__ import annotations

import contextlib
import io
import os
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake.operators.graph import attach_event_vertices
from ridelake.plans.inputs import TripTables
from ridelake.sources import graphs, merge, tables
from ridelake.sources.schemas import SCHEMAS, STATIONS, TRIP_DOCS, TRIPS, conform
from ridelake.operators import admission
from ridelake.plans import documents, loads
from ridelake.plans import graph as graph_plans

MICRO = datetime(2026, 5, 4, 3, 2, 1, 123456)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ridelake-src-")


def test_documents_round_trip_through_json(spark):
    # Made-up documents covering empty, null and partly null event arrays and non-ASCII text.
    docs = spark.createDataFrame(
        [
            (1, 10, 1, 2, MICRO, MICRO, 2.5, []),
            (2, None, None, None, None, None, None, None),
            (3, 11, 3, 3, MICRO, None, 1.25, [("ERROR", MICRO, "café ☃"), (None, None, None)]),
        ],
        TRIP_DOCS,
    )
    path = scratch() + "/docs"
    tables.write_documents(docs, path)
    back = tables.read_table(spark, path, "trip_docs", format="json")
    assert sorted(back.collect()) == sorted(docs.collect())


def test_empty_documents_write_nothing_and_read_empty(spark):
    path = scratch() + "/docs"
    tables.write_documents(spark.createDataFrame([], TRIP_DOCS), path)
    assert tables.read_table(spark, path, "trip_docs", format="json").count() == 0


def test_trips_round_trip_through_csv(spark):
    rows = [(1, None, 2, 3, MICRO, None, 0.1 + 0.2, MICRO), (2, 5, None, None, None, MICRO, -1.0, MICRO)]
    trips = spark.createDataFrame(rows, TRIPS)
    path = scratch() + "/csv"
    tables.write_csv(trips, path)
    for line_breaks in (True, False):
        assert sorted(tables.read_csv(spark, path, TRIPS, line_breaks).collect()) == sorted(trips.collect())


def test_empty_folder_reads_as_typed_table(spark):
    folder = scratch()
    df = tables.read_table(spark, folder, "trips")
    assert df.schema == TRIPS and df.count() == 0


def test_conform_renames_orders_and_types(spark):
    raw = spark.createDataFrame([(7, "x", 3, 4)], "start_station_id int, extra string, _id int, end_station_id long")
    out = conform(raw, "trip")
    assert out.columns[:4] == ["trip_id", "user_id", "start_station", "end_station"]
    r = out.first()
    assert (r.trip_id, r.user_id, r.start_station, r.end_station) == (3, None, 7, 4)


def test_upsert_keeps_newest_and_is_idempotent(spark):
    path = scratch() + "/current"

    def t(i, cost, day):
        return (i, 1, 1, 1, MICRO, MICRO, cost, datetime(2026, 1, day))

    merge.create_keyed_table(spark.createDataFrame([t(1, 1.0, 5), t(2, 2.0, 5)], TRIPS), path, "trip_id", 4)
    batch = spark.createDataFrame([t(1, 9.0, 6), t(2, 8.0, 4), t(3, 3.0, 1), t(3, 3.5, 2)], TRIPS)
    for _ in range(2):
        merge.upsert(spark, path, batch, "trip_id", "updated_at", 4)
        got = {r.trip_id: r.total_cost for r in merge.read_keyed_table(spark, path, TRIPS, "trip_id", "updated_at").collect()}
        assert got == {1: 9.0, 2: 2.0, 3: 3.5}


def test_upsert_replaces_null_keys_too(spark):
    path = scratch() + "/counts"
    first = spark.createDataFrame([(None, 1), ("A", 2)], "k string, n long")
    merge.upsert(spark, path, first, "k")
    merge.upsert(spark, path, spark.createDataFrame([(None, 5)], "k string, n long"), "k")
    assert sorted(merge.read_keyed_table(spark, path, first.schema, "k").collect(), key=str) == sorted(
        [(None, 5), ("A", 2)], key=str
    )


def test_trips_by_user_layout_needs_no_shuffle(spark, sf01):
    stored = loads.cluster_trips_by_user(spark, sf01, buckets=8)
    assert "Exchange" not in plan_text(stored.groupBy("user_id").count())


def test_event_layout_keeps_empty_and_null_types_apart(spark, odd):
    target = scratch() + "/events"
    stored = loads.cluster_events_by_type(spark, odd, target=target)
    kinds = {r.event_type for r in stored.select("event_type").distinct().collect()}
    assert None in kinds and "" in kinds
    errors = loads.events_of_type(spark.read.parquet(target), "ERROR")
    assert "PartitionFilters: [isnotnull(event_type_key" in plan_text(errors)
    assert errors.count() == stored.where("event_type = 'ERROR'").count()


def test_load_writes_quarantine_with_reasons(spark, odd):
    target = scratch() + "/relational"
    counts = {r.table_name: r for r in loads.load_relational_tables(spark, odd, target).collect()}
    quarantine = spark.read.parquet(f"{target}/quarantine")
    per_table = dict(quarantine.groupBy("table_name").count().collect())
    for name, r in counts.items():
        assert r.rows_rejected == per_table.get(name, 0)
    reasons = {r.reason.split(":")[0] for r in quarantine.select("reason").distinct().collect()}
    assert {"not_kept_version", "missing_parent"} <= reasons
    quarantined = quarantine.count()
    rerun = {r.table_name: r for r in loads.load_relational_tables(spark, odd, target).collect()}
    assert rerun == counts
    assert spark.read.parquet(f"{target}/quarantine").count() == quarantined
    assert spark.read.parquet(f"{target}/trips").where(F.col("trip_id").isNull()).count() == 0


def test_rejected_copies_of_a_busy_key_are_all_listed(spark, monkeypatch):
    monkeypatch.setattr(admission, "LISTED_TOGETHER", 7)
    keys = [1] * 50 + [2, None, None]
    stations = spark.createDataFrame([(k, "n" * 101 if k == 1 else "n", "c", 1) for k in keys], STATIONS)
    found = admission.classify_rows(stations, "stations")
    assert [r.station_id for r in found.where("reason IS NULL").collect()] == [2]
    listed = admission.rejected_rows(found, "stations").groupBy("row_key", "reason").count().collect()
    assert {tuple(r) for r in listed} == {(1, "too_long:name", 1), (1, "duplicate", 49), (None, "null_key", 2)}


def test_document_and_graph_stores_pick_current_trips_once(spark, monkeypatch):
    base, at = scratch(), lambda day: datetime(2026, 5, day)
    trip = lambda key, user, start, end, day: (key, user, start, end, at(1), at(2), 1.0, at(day))
    rows = {
        "users": [(1, "A", "B", MICRO, "X"), (2, "A" * 51, "B", MICRO, "X")],
        "stations": [(1, "N", "C", 10)],
        "trips": [
            trip(1, 9, 1, 1, 3), trip(1, 1, 1, 1, 4), trip(1, 1, 1, 1, 4),  # corrected, and written twice
            trip(2, None, 1, 1, 3), trip(3, 1, 8, 1, 3), trip(4, 2, 1, 1, 3),
            trip(5, 1, 1, 1, 3), trip(5, 1, None, 1, 4),
        ],
        "trip_events": [
            (i, key, kind, at(1), "v", at(2))
            for i, key, kind in [(1, 1, "E"), (1, 1, "E"), (2, 4, None), (3, None, "E"), (4, 7, "E"), (5, 5, "E" * 101)]
        ],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    plans = []

    def noted(save):
        return lambda df, *args, **options: plans.append(plan_text(df)) or save(df, *args, **options)

    monkeypatch.setattr(documents, "write_documents", noted(documents.write_documents))
    monkeypatch.setattr(graph_plans, "materialize", noted(graph_plans.materialize))
    found = {tuple(r) for r in loads.reconcile_trip_stores(spark, base).collect()}
    assert found == {(2, True, False, 0, 0), (3, False, False, 0, 0), (4, False, True, 0, 1), (5, True, False, 0, 1)}
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    # Nothing stays behind when the stores are loaded.
    assert not TripTables(spark, base).current_trips().storageLevel.useDisk


def test_table_of_one_step_is_read_without_a_shuffle(spark):
    path, schema = scratch() + "/keyed", "k long, at long, v string"
    typed = spark.createDataFrame([], schema).schema
    read = lambda: merge.read_keyed_table(spark, path, typed, "k", "at")
    rows = [(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (None, 1, None), (None, 3, "x"), (2, None, "")]
    merge.upsert(spark, path, spark.createDataFrame(rows, schema), "k", "at", 4)
    assert "Exchange" not in plan_text(read())
    assert {tuple(r) for r in read().collect()} == {(1, 2, "new"), (None, 3, "x"), (2, None, "")} and read().count() == 3
    merge.upsert(spark, path, spark.createDataFrame([(1, 1, "late"), (2, 5, "y")], schema), "k", "at", 4)
    assert {tuple(r) for r in read().collect()} == {(1, 2, "new"), (None, 3, "x"), (2, 5, "y")} and read().count() == 3


def test_replace_dataset_and_append(spark):
    path = scratch() + "/dataset"
    users = spark.createDataFrame([(1, "A", "B", MICRO, "X")], "user_id long, first_name string, surname string, birthdate timestamp_ntz, country_origin string")
    stations = spark.createDataFrame([(1, "N", "C", 10)], "station_id long, name string, city string, capacity int")
    tables.replace_dataset({"users": users, "stations": stations}, path)
    tables.replace_dataset({"users": users, "stations": stations}, path)
    assert tables.read_table(spark, f"{path}/users", "users").count() == 1
    tables.write_table(users, f"{path}/users", "users", mode="append")
    back = tables.read_table(spark, f"{path}/users", "users")
    assert back.count() == 2 and back.first().birthdate == MICRO


def test_command_line_lists_and_runs_jobs(spark, sf01, capsys):
    from ridelake import cli

    jobs = cli.available_jobs()
    assert {"user_trip_stats", "station_pagerank", "stream_trip_upsert", "load_relational_tables"} <= set(jobs)
    out = scratch() + "/out"
    assert cli.main(["run", "round_trip_counts", sf01, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf01}/stations.parquet").count()


def test_failed_read_of_a_stored_table_raises(spark):
    path = scratch() + "/current"
    schema = spark.createDataFrame([], "k long, n long").schema
    merge.upsert(spark, path, spark.createDataFrame([(1, 1)], schema), "k")
    damaged = next(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))
    with open(damaged, "wb") as f:
        f.write(b"not parquet: made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge.read_keyed_table(spark, path, schema, "k").collect()


def test_upsert_adds_a_step_and_keeps_stored_files(spark):
    path = scratch() + "/current"
    rows = spark.range(500).selectExpr("id AS k", "id AS n")
    merge.upsert(spark, path, rows, "k", buckets=4)
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs if "part-" in f}
    merge.upsert(spark, path, spark.createDataFrame([(7, -1)], "k long, n long"), "k", buckets=4)
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    # A stop halfway leaves part of a step; the same rows then come again in a later one.
    merge.upsert(spark, path, rows.where("k < 3"), "k", buckets=4)
    merge.upsert(spark, path, rows.where("k < 7"), "k", buckets=4)
    got = {r.k: r.n for r in merge.read_keyed_table(spark, path, rows.schema, "k").collect()}
    assert got == {k: -1 if k == 7 else k for k in range(500)}
    merge.compact(spark, path, path + "-new", rows.schema, "k")
    assert merge.read_keyed_table(spark, path + "-new", rows.schema, "k").count() == 500


def test_thousands_of_steps_are_read_from_few():
    for last in (999, 1000, 4094):
        read = merge.steps_to_read(last, 0, lambda step: True)
        assert len(read) <= 7 * 4 and sum(map(merge.steps_held, read)) == last + 1
    # A step left halfway is passed over, and those it would have taken in are read themselves.
    assert merge.steps_to_read(16, 0, lambda step: step != 15) == [16, 14, 13, 12, 11, 10, 9, 8, 7]


def test_many_small_upserts_keep_every_key_and_survive_a_stop(spark):
    path = scratch() + "/current"
    schema = spark.createDataFrame([], "k long, n long, at long").schema
    expected = {}

    def add(step: int) -> None:
        # Key 0 comes each time, ever older; key 1 each time, ever newer.
        rows = [(0, step, -step), (1, step, step), (step + 2, step, 0)]
        merge.upsert(spark, path, spark.createDataFrame(rows, schema), "k", "at", buckets=2)
        expected.update({0: 0, 1: step, step + 2: step})

    def check() -> None:
        table = merge.read_keyed_table(spark, path, schema, "k", "at")
        assert {r.k: r.n for r in table.collect()} == expected

    for step in range(8):
        add(step)
    assert len(merge.read_keyed_table(spark, path, schema, "k", "at").inputFiles()) <= 2
    # As if the write of the step that took in the others had stopped before its end.
    os.remove(f"{path}/step={7:012d}/_SUCCESS")
    add(7)
    check()
    for step in range(8, 16):
        add(step)
    check()


def test_merge_of_an_empty_feed_is_empty(spark):
    folder = scratch()
    spark.createDataFrame([], TRIPS).write.parquet(f"{folder}/trips.parquet")
    merged = loads.merge_trip_versions(spark, folder)
    assert merged.schema == TRIPS and merged.count() == 0


@pytest.mark.parametrize("table", ["users", "trip_events"])
def test_csv_keeps_text_as_it_is(spark, odd, table):
    stored = spark.read.parquet(f"{odd}/{table}.parquet")
    text = next(f.name for f in stored.schema if f.dataType.simpleString() == "string")
    for value in (" both ", "", 'a "quote"', "back\\slash", "two\nlines", "\\N,"):
        stored = stored.union(stored.limit(1).withColumn(text, F.lit(value)))
    stored = stored.persist()
    path = scratch() + "/csv"
    tables.write_csv(stored, path)
    back = tables.read_csv(spark, path, stored.schema)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_stored_graph_forgets_the_earlier_one_and_appends_events_once(spark, odd):
    path = scratch() + "/graph"
    plain = TripTables(spark, odd).graph
    with_events = attach_event_vertices(plain, TripTables(spark, odd).trip_events())
    graphs.write_graph(plain, path)
    for _ in range(2):
        graphs.append_event_vertices(attach_event_vertices(graphs.read_graph(spark, path), TripTables(spark, odd).trip_events()), path)
        assert graphs.read_graph(spark, path).edges.count() == with_events.edges.count()
    graphs.write_graph(plain, path)
    assert graphs.read_graph(spark, path, with_events=True).events.count() == 0


def test_busy_rider_is_written_by_several_tasks(spark):
    folder = scratch()
    riders = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    trips = spark.range(200_000).select(F.col("id").alias("trip_id"), riders.cast("long").alias("user_id"), F.rand(1).alias("x"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        stored = tables.write_clustered(trips, f"busy_{os.path.basename(folder).replace('-', '_')}", folder + "/t", bucket_by=["user_id"], num_buckets=8)
    finally:
        spark.conf.unset(size)
    assert stored.count() == 200_000
    assert stored.where("user_id = 1").select(F.input_file_name()).distinct().count() > 1


def test_unpacked_documents_hold_every_event(spark, odd):
    target = scratch() + "/unpacked"
    events = documents.unpack_trip_docs(spark, odd, target).collect()
    docs = spark.read.parquet(f"{odd}/trip_docs.parquet").collect()
    place = {(e.trip_id, e.position): (e.event_type, e.event_time, e.event_value) for e in events}
    expected = {(d["_id"], i): tuple(e or (None,) * 3) for d in docs for i, e in enumerate(d.events or [], 1)}
    assert place == expected and len({e.event_id for e in events}) == len(events) == len(expected)
    assert spark.read.parquet(f"{target}/trips").count() == len(docs)


def test_plain_session_stores_and_checkpoints(odd):
    # A process of its own, as a session keeps the checkpoint folder it once had.
    script = (
        "import sys; from pyspark.sql import SparkSession; from ridelake.plans import documents, graph\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert graph.station_components(spark, sys.argv[1]).count() and documents.load_trip_documents(spark, sys.argv[1]).count()\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", script, odd], cwd=root, check=True, timeout=300)
