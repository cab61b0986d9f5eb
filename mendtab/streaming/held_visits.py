"""Visits that wait for their patient's registration, so that a late one causes no false orphans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RELEASED = ["visit_id", "patient_id", "received_at", "released_at", "was_held"]
#: Patients are dealt to this many groups, which share their state.
GROUPS = 64


def _release() -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """For one group of patients: release the visits whose patient has arrived, and keep the others in the state."""
    patient = np.dtype([("patient_id", "i8"), ("registered", "i8")])
    visit = np.dtype([("patient_id", "i8"), ("visit_id", "i8"), ("received", "i8"), ("missing", "i1")])

    def rows_of(frame: pd.DataFrame, kind: np.dtype) -> np.ndarray:
        rows = np.empty(len(frame), kind)
        for name in kind.names:
            rows[name] = frame["at" if name in ("registered", "received") else name].to_numpy()
        return rows

    def run(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, held = (np.frombuffer(part, kind) for part, kind in zip(state.get if state.exists else (b"", b""), (patient, visit)))
        patients, visits = [known], [held]
        for frame in frames:
            patients.append(rows_of(frame[frame["is_patient"]], patient))
            visits.append(rows_of(frame[~frame["is_patient"]], visit))
        arrived = np.sort(np.concatenate(patients[1:]), order=["patient_id", "registered"])
        arrived = arrived[~np.isin(arrived["patient_id"], known["patient_id"])]
        known = np.sort(np.concatenate([known, arrived[np.unique(arrived["patient_id"], return_index=True)[1]]]), order="patient_id")
        waiting = np.concatenate(visits)
        place = np.searchsorted(known["patient_id"], waiting["patient_id"])
        found = np.zeros(len(waiting), bool)
        inside = place < len(known)
        found[inside] = known["patient_id"][place[inside]] == waiting["patient_id"][inside]
        state.update((known.tobytes(), waiting[~found].tobytes()))
        out = pd.DataFrame({name: waiting[name][found] for name in visit.names})
        yield out.assign(registered=known["registered"][place[found]])

    return run


def release_visits(visits: DataFrame, patients: DataFrame, parts: int = 8) -> DataFrame:
    """A stream of visits whose patient has arrived, from streams of visits and of patients.

    A visit is held until its patient arrives, however long that takes, and then released once; visits without a
    ``patient_id`` pass at once. ``released_at`` and ``was_held`` come from the rows' own times, so batches and the order
    of arrival change nothing. Patients must be unique; identifiers are whole numbers.

    The state keeps the patients and the visits that still wait, packed for a whole group of patients; a released visit
    leaves it. The visits of one patient are dealt to ``parts`` groups, each with its own copy of the patient, so a very
    busy patient is no single task.
    """
    rows = visits.select("visit_id", "patient_id", "received_at")
    received, registered = rows.schema["received_at"].dataType, patients.schema["registered_at"].dataType
    group = F.pmod(F.xxhash64(F.col("patient_id").cast("long")), F.lit(GROUPS)).cast("int").alias("group")
    number = F.col("patient_id").cast("long").alias("patient_id")

    def micros(c: str) -> Column:
        return F.unix_micros(F.col(c).cast("timestamp"))

    known = patients.where("patient_id IS NOT NULL").select(
        group, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("is_patient"), number, F.lit(0).cast("long").alias("visit_id"),
        F.coalesce(micros("registered_at"), F.lit(-1 << 63)).alias("at"), F.lit(0).cast("byte").alias("missing"))
    missing = F.when(F.col("visit_id").isNull(), 1).otherwise(0) + F.when(F.col("received_at").isNull(), 2).otherwise(0)
    dealt = rows.where("patient_id IS NOT NULL").select(
        group, F.pmod(F.xxhash64("visit_id", "received_at"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("is_patient"), number,
        F.coalesce(F.col("visit_id").cast("long"), F.lit(0)).alias("visit_id"), F.coalesce(micros("received_at"), F.lit(0)).alias("at"),
        missing.cast("byte").alias("missing"))
    found = known.unionByName(dealt).groupBy("group", "part").applyInPandasWithState(
        _release(), "patient_id long, visit_id long, received long, missing byte, registered long", "patients binary, visits binary",
        "append", GroupStateTimeout.NoTimeout)
    released = found.select(
        F.when(F.col("missing").bitwiseAND(1) == 0, F.col("visit_id")).cast(rows.schema["visit_id"].dataType).alias("visit_id"),
        F.col("patient_id").cast(rows.schema["patient_id"].dataType).alias("patient_id"),
        F.when(F.col("missing").bitwiseAND(2) == 0, F.timestamp_micros("received")).cast(received).alias("received_at"),
        F.when(F.col("registered") != F.lit(-1 << 63), F.timestamp_micros("registered")).cast(registered).alias("registered_at"))
    late = F.coalesce(F.col("registered_at") > F.col("received_at"), F.lit(False))
    released = released.withColumns({"released_at": F.greatest("received_at", "registered_at"), "was_held": late})
    free = rows.where("patient_id IS NULL").withColumns({"released_at": F.col("received_at"), "was_held": F.lit(False)})
    return released.select(RELEASED).unionByName(free.select(RELEASED))


def held_visits(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Of the visits received so far (a table, not a stream), those that still wait for their patient."""
    known = patients.select(F.col("patient_id").alias("__patient")).where("__patient IS NOT NULL")
    return visits.where("patient_id IS NOT NULL").join(known, F.col("patient_id") == F.col("__patient"), "left_anti")
