"""Released and held visits are all visits, however the two streams arrive."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from mendtab.streaming.held_visits import held_visits, release_visits
from mendtab.streaming.visits import append_to, drain, read_stream


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_wait_for_their_patient(spark, tmp_path, seed):
    rng, day = random.Random(seed), datetime(2020, 1, 1)
    patients = [(p, day + timedelta(days=rng.randrange(50))) for p in range(30)]
    visits = [(rng.randrange(90), rng.choice([None, 3, 3, *range(40)]), day + timedelta(days=rng.randrange(50)), "note") for _ in range(200)]
    frames = {"patients": spark.createDataFrame(patients, "patient_id long, registered_at timestamp_ntz"),
              "visits": spark.createDataFrame(visits + visits[:20], "visit_id long, patient_id long, received_at timestamp_ntz, notes string")}
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    pieces = {name: df.randomSplit([1.0] * 3, seed) for name, df in frames.items()}
    order = ["visits", "patients", "visits", "visits", "patients", "patients"] if seed == 1 else ["patients", "visits"] * 3
    for name, df in frames.items():
        df.limit(0).coalesce(1).write.parquet(str(tmp_path / name))
    for name in order:  # each time the stream stops and starts again
        pieces[name].pop().coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        streams = [read_stream(spark, str(tmp_path / n), frames[n].schema) for n in ("visits", "patients")]
        drain(append_to(release_visits(*streams, parts=3), out, checkpoint))
    registered = dict(patients)
    expected, waiting = Counter(), Counter()
    for v, p, received, note in visits + visits[:20]:
        if p is not None and p not in registered:
            waiting[v, p, received, note] += 1
        else:
            known = registered.get(p, received)
            expected[v, p, received, max(known, received), known > received] += 1
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == expected
    assert Counter(map(tuple, held_visits(frames["visits"], frames["patients"]).collect())) == waiting and waiting


def test_released_visits_leave_the_state(spark, tmp_path):
    day = datetime(2020, 1, 1)
    frames = {"patients": spark.createDataFrame([(p, day) for p in range(40)], "patient_id long, registered_at timestamp_ntz"),
              "visits": spark.createDataFrame([(v, v % 40, day) for v in range(3000)], "visit_id long, patient_id long, received_at timestamp_ntz")}
    for name, df in frames.items():
        df.coalesce(1).write.parquet(str(tmp_path / name))
    streams = [read_stream(spark, str(tmp_path / n), frames[n].schema) for n in ("visits", "patients")]
    query = append_to(release_visits(*streams, parts=1), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    drain(query)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3000
    assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) <= 64
