"""Streams over files that arrive out of order, with redelivered copies, a restart and a replayed batch."""

import glob
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carestar.plans.reference_sql import reference_sql
from carestar.streaming import jobs as streams
from rowsets import duck_connection, duck_rows, spark_rows


def _split(src, dest_dir, name, parts, seed):
    """Write the table as ``parts`` files in shuffled row order, some rows delivered twice."""
    table = pq.read_table(src)
    rnd = random.Random(seed)
    idx = list(range(table.num_rows))
    rnd.shuffle(idx)
    again = idx[: max(1, len(idx) // 50)]
    chunks = [idx[i::parts] for i in range(parts)]
    chunks[-1] = chunks[-1] + again
    os.makedirs(dest_dir, exist_ok=True)
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest_dir, f"{name}-{i:02d}.parquet")
        pq.write_table(table.take(pa.array(chunk)), path)
        files.append(path)
    return files


def _run(spark, start, source, out):
    streams.run_to_completion(start(spark, source, out, max_files_per_trigger=1))


@pytest.mark.parametrize("job,table,schema,sql", [
    (streams.hourly_reading_counts, "observation", streams.HOURLY_SCHEMA, "observation_stream_hourly_counts"),
    (streams.monitoring_sessions, "observation", streams.SESSION_SCHEMA, "observation_monitoring_sessions"),
    (streams.latest_visit_per_patient, "encounter", streams.LATEST_SCHEMA, "encounter_stream_latest"),
])
def test_stream_final_result_survives_restart_and_replay(spark, sf001, tmp_path, job, table, schema, sql):
    staged = tmp_path / "staged"
    files = _split(os.path.join(sf001, f"{table}.parquet"), str(staged), table, 5, seed=5)
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    out = str(tmp_path / "out")
    for f in files[:2]:
        os.rename(f, arriving / os.path.basename(f))
    _run(spark, job, str(arriving), out)
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(
        os.path.basename(p)))
    # The last batch wrote its output but its progress is lost, so it runs again on restart.
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for f in files[2:]:
        os.rename(f, arriving / os.path.basename(f))
    _run(spark, job, str(arriving), out)
    got = streams.final_result(spark, out, schema)
    if table == "encounter":
        got = got.select("patient_id", "encounter_date", "status")
    want = duck_rows(duck_connection(sf001), reference_sql(sql))
    assert spark_rows(got) == want


def test_status_event_stream_matches_batch_append_and_replays_add_nothing(spark, sf001, tmp_path):
    from carestar.plans import jobs
    from carestar.sources.scan import read_table

    files = _split(os.path.join(sf001, "status_event.parquet"), str(tmp_path / "ev"), "status_event", 3, seed=9)
    out = str(tmp_path / "out")
    log, occ, person = (read_table(spark, sf001, n) for n in ("fact_status_change", "fact_task_occurrence",
                                                               "dim_person"))
    streams.run_to_completion(streams.status_event_ingest(spark, str(tmp_path / "ev"), log, occ, person, out,
                                                          max_files_per_trigger=None))
    appended = streams.appended_rows(spark, out)
    batch = jobs.status_log_append(spark, sf001)
    cols = [c for c in batch.columns]
    assert spark_rows(appended.select(*cols)) == spark_rows(batch)
    keys = [r.change_key for r in appended.collect()]
    top = max(r.change_key for r in log.select("change_key").collect())
    assert sorted(keys) == list(range(top + 1, top + 1 + len(keys)))
    assert files


def test_late_reading_merges_sessions_and_leaves_others_alone(spark, tmp_path):
    import datetime as dt

    def rows(items):
        return pa.table({
            "id": [i for i, _, _ in items], "patient_id": [p for _, p, _ in items],
            "encounter_id": pa.array([None] * len(items), pa.string()), "type": ["Heart Rate"] * len(items),
            "value": ["70"] * len(items), "unit": ["bpm"] * len(items),
            "recorded_at": pa.array([dt.datetime.fromisoformat(t) for _, _, t in items], pa.timestamp("us")),
        })

    arriving = tmp_path / "arriving"
    arriving.mkdir()
    out = str(tmp_path / "out")
    pq.write_table(rows([("a1", "a", "2024-01-01 10:00:00"), ("a2", "a", "2024-01-01 10:25:00"),
                         ("a3", "a", "2024-01-01 11:20:00"), ("b1", "b", "2024-01-01 10:10:00"),
                         ("a9", "a", "2024-03-01 08:00:00")]), arriving / "observation-00.parquet")
    _run(spark, streams.monitoring_sessions, str(arriving), out)
    pq.write_table(rows([("a4", "a", "2024-01-01 10:52:00"), ("a5", "a", "2024-01-03 09:00:00"),
                         ("a2", "a", "2024-01-01 10:25:00")]), arriving / "observation-01.parquet")
    _run(spark, streams.monitoring_sessions, str(arriving), out)
    got = sorted((r.patient_id, str(r.session_start), str(r.session_end), r.readings)
                 for r in streams.final_result(spark, out, streams.SESSION_SCHEMA).collect())
    assert got == [
        ("a", "2024-01-01 10:00:00", "2024-01-01 11:20:00", 4),
        ("a", "2024-01-03 09:00:00", "2024-01-03 09:00:00", 1),
        ("a", "2024-03-01 08:00:00", "2024-03-01 08:00:00", 1),
        ("b", "2024-01-01 10:10:00", "2024-01-01 10:10:00", 1),
    ]
