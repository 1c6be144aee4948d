"""Handovers, similar riders, timed routes, circuits and medians against plain Python on small tables."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import pytest

from ridelake.operators import matching, routes, statistics
from ridelake.plans import graph, reports
from ridelake.plans.inputs import TripTables

TRIP = "trip_id long, user_id long, start_station long, end_station long, start_time timestamp_ntz, end_time timestamp_ntz"
MIDNIGHT = datetime(2026, 3, 1)


def random_trips(rng: random.Random, n: int, stations: int) -> list[tuple]:
    rows = []
    for i in range(n):
        start = MIDNIGHT + timedelta(minutes=rng.randrange(4000))
        end = start + timedelta(minutes=rng.randrange(-3, 200))
        row = [i, rng.randrange(9), rng.randrange(stations), rng.randrange(stations), start, end]
        if rng.random() < 0.1:
            row[rng.randrange(1, 6)] = None
        rows.append(tuple(row))
    return rows


def served(trips: list[tuple]) -> set[tuple]:
    """Play each station's day: arrivals queue up, departures take the first vehicle that was there before."""
    days = defaultdict(list)
    for trip, _, a, b, start, end in trips:
        if start and end and end < start:
            continue
        if b is not None and end:
            days[b, end.date()].append((end, 1, trip))
        if a is not None and start:
            days[a, start.date()].append((start, 0, trip))
    found = set()
    for (station, _), moves in days.items():
        queue = deque()
        for at, arrives, trip in sorted(moves):
            if arrives:
                queue.append((trip, at))
            else:
                found.add((trip, station, at, *(queue.popleft() if queue else (None, None))))
    return found


def test_handovers_equal_a_replay_of_each_day(spark):
    rng = random.Random(1)
    for n, stations in ((400, 3), (60, 2), (0, 1)):
        trips = random_trips(rng, n, stations)
        found = matching.vehicle_handovers(spark.createDataFrame(trips, TRIP)).collect()
        assert len(found) == len(served(trips)) and {tuple(r) for r in found} == served(trips)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_handovers_of_a_dataset(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    names = ["trip_id", "user_id", "start_station", "end_station", "start_time", "end_time"]
    trips = [tuple(r) for r in TripTables(spark, base).current_trips().select(*names).collect()]
    assert {tuple(r) for r in reports.vehicle_handovers(spark, base).collect()} == served(trips)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(150)] + [None, "ab", "ab", "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    expected = {
        (i, j, edits(a, b)) for i, a in enumerate(texts) for j, b in enumerate(texts) if i < j and a and b and edits(a, b) <= 2
    }
    found = [tuple(r) for r in matching.similar_texts(rows, "id", "text").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_similar_texts_of_some_length_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(6):
        first = "".join(rng.choices("abcdé", k=rng.randrange(9, 30)))
        texts.append(first)
        for _ in range(10):
            changed = list(first)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(changed))
                changed[at : at + rng.randrange(2)] = rng.choices("abcdé", k=rng.randrange(2))
            texts.append("".join(changed))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    expected = {(i, j, edits(a, b)) for i, a in enumerate(texts) for j, b in enumerate(texts) if i < j and edits(a, b) <= 2}
    found = matching.similar_texts(rows, "id", "text")
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 60
    # The keys are far more than the texts: no task or driver may get them whole.
    assert "BroadcastHashJoin [key" not in found._jdf.queryExecution().executedPlan().toString()


def test_duplicate_riders_of_a_dataset(spark, odd):
    riders = {}
    for r in TripTables(spark, odd).users().collect():
        first, last = (n.strip(" ").lower() if n else "" for n in (r.first_name, r.surname))
        if first and last and r.birthdate:
            riders[r.user_id] = f"{first} {last} {r.birthdate:%Y-%m-%d}"
    ids = sorted(riders)[:400]
    expected = {(a, b, edits(riders[a], riders[b])) for a in ids for b in ids if a < b and abs(len(riders[a]) - len(riders[b])) < 3}
    found = {tuple(r) for r in reports.duplicate_riders(spark, odd).collect()}
    kept = set(ids)
    assert {r for r in found if r[0] in kept and r[1] in kept} == {r for r in expected if r[2] <= 2}


def first_arrivals(stations: list[int], trips: list[tuple], start: int, since: datetime) -> dict:
    """Follow trips by start time until nothing improves."""
    reached, changed = {start: since}, True
    while changed:
        changed = False
        for _, _, a, b, begin, end in trips:
            if None in (a, b, begin, end) or end < begin or a not in reached or begin < reached[a]:
                continue
            if b not in reached or end < reached[b]:
                reached[b], changed = end, True
    return {s: reached.get(s) for s in stations}


def test_earliest_arrivals_equal_a_search(spark):
    rng = random.Random(3)
    stations = list(range(14))
    vertices = spark.createDataFrame([(s,) for s in stations], "id long")
    for n in (60, 25):
        trips = random_trips(rng, n, 12)
        rows = spark.createDataFrame(trips, TRIP).withColumnsRenamed({"start_station": "src", "end_station": "dst"})
        found = {r.id: r.arrives_at for r in routes.earliest_arrivals(vertices, rows, 1, MIDNIGHT).collect()}
        assert found == first_arrivals(stations, trips, 1, MIDNIGHT)


def test_earliest_arrivals_of_a_dataset(spark, odd):
    t = TripTables(spark, odd)
    names = ["trip_id", "user_id", "start_station", "end_station", "start_time", "end_time"]
    trips = [tuple(r) for r in t.graph_trips().select(*names).collect()]
    stations = [r.station_id for r in t.stations().collect()]
    found = {r.station_id: r.arrives_at for r in graph.earliest_arrivals(spark, odd).collect()}
    assert found == first_arrivals(stations, trips, 1, datetime(2026, 1, 1, 8))


def test_circuits_of_random_graphs(spark):
    rng = random.Random(4)
    for n, m in ((30, 45), (12, 11), (5, 0)):
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
        reach = {v: {v} for v in range(n)}
        for _ in range(n):
            for a, b in edges:
                for seen in reach.values():
                    if a in seen:
                        seen.add(b)
        expected = {v: min(u for u in reach[v] if v in reach[u]) for v in range(n)}
        vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
        found = routes.circuits(vertices, spark.createDataFrame(edges, "src long, dst long"))
        assert {r.id: r.circuit for r in found.collect()} == expected
    ring = spark.createDataFrame([(i, (i + 1) % 9) for i in range(9)], "src long, dst long")
    with pytest.raises(RuntimeError):
        routes.circuits(spark.createDataFrame([(v,) for v in range(9)], "id long"), ring, max_rounds=3)


def test_triangles_of_random_graphs(spark):
    rng = random.Random(7)
    for n, m in ((25, 160), (12, 20), (4, 0)):
        edges = [(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(m)]
        near = {v: {b if a == v else a for a, b in edges if v in (a, b) and a != b} for v in range(n)}
        expected = {v: (len(near[v]), sum(len(near[v] & near[u]) for u in near[v]) // 2) for v in range(n)}
        vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
        found = routes.triangles(vertices, spark.createDataFrame(edges, "src long, dst long"))
        assert {r.id: (r.neighbours, r.triangles) for r in found.collect()} == expected
        # Lists of neighbours are joined by one vertex; pairs of neighbours are far more rows.
        assert "Join [a#" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("step", [1, 7, 1 << 18])
def test_exact_medians(spark, step):
    rng = random.Random(5)
    rows = [(k, rng.choice([None, *range(-20, 60)])) for k in (1, 2, 3, None) for _ in range(rng.randrange(1, 60))] + [(9, 4)]
    groups = defaultdict(list)
    for k, v in rows:
        if k is not None and v is not None:
            groups[k].append(v)
    expected = {k: sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2] for k, v in groups.items()}
    found = statistics.exact_medians(spark.createDataFrame(rows, "k long, v long").where("k IS NOT NULL"), "k", "v", step)
    assert {r.k: r.twice_median for r in found.collect()} == expected
