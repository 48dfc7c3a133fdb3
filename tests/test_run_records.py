import datetime as dt
import os
import uuid

from rowscore.operators.run_records import busy_times, gather_run_parts, run_records
from rowscore.sources.tables import read_table


def at(seconds):
    return dt.datetime(2026, 3, 1, 12) + dt.timedelta(seconds=seconds)


def test_busy_time_ends_with_the_first_end_after_the_first_start(spark):
    # Made-up events, out of order and repeated.
    events = [
        ("again", at(9.5), 4, "completed"), ("again", at(5), 3, "running"), ("again", at(2), 1, "running"), ("again", at(1), 2, "failed"), ("again", at(9.5), 4, "completed"),
        ("at once", at(3), 5, "running"), ("at once", at(3), 6, "failed"),
        ("never ended", at(3), 7, "running"), ("never ended", at(2), 8, "completed"),
        ("never started", at(3), 9, "completed"), ("other case", at(3), 10, "Running"), ("other case", at(4), 11, "completed"),
    ]
    rows = spark.createDataFrame(events, "run_id string, time timestamp, seq long, new_state string")
    assert {r.run_id: (r.started, r.busy) for r in busy_times(rows).collect()} == {"again": (at(2), 7_500_000), "at once": (at(3), 0)}
    assert busy_times(rows.limit(0)).count() == 0


def test_records_come_from_the_bucketed_table_without_a_shuffle(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    tables = [read_table(spark, root, t) for t in ("run_requests", "run_results", "run_transitions", "log_lines")]
    name = f"parts_{uuid.uuid4().hex}"
    parts = gather_run_parts(*tables, name, os.path.join(scratch_dir, name), buckets=5)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    runs = parts.groupBy("run_id").count()
    assert "Exchange" not in plan(runs)
    records = run_records(parts, read_table(spark, root, "models"), read_table(spark, root, "aliases"))
    above = [line for line in plan(records).splitlines() if "Exchange hashpartitioning(run_id" in line]
    assert not above
    run = parts.first().run_id
    found = parts.where(parts.run_id == run)
    assert "SelectedBucketsCount: 1 out of 5" in plan(found) or found.rdd.getNumPartitions() == 1
