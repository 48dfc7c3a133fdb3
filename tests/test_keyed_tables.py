"""Tables that are updated in parts, and journals that outlive a stop."""

import os

import pytest
from pyspark.sql import functions as F

from rowscore.operators.run_states import read_run_states, track_run_states, update_run_states
from rowscore.sources.keyed import read_if_present
from rowscore.streaming.delivery import attempt_callbacks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_fed_in_parts_equals_the_batch(spark, data_dir, scratch_dir, folder):
    events = spark.read.parquet(os.path.join(data_dir, folder, "run_transitions.parquet"))
    table, third = os.path.join(scratch_dir, "status"), F.pmod(F.xxhash64("seq"), F.lit(3))
    for n in (0, 1):
        update_run_states(events.where(third == n), table, parts=8)
    assert update_run_states(events.where(third == 0), table) == 0  # a repeated batch changes nothing

    # A job that stops before its commit leaves the table as it was.
    before = {r.run_id: r for r in read_run_states(spark, table).collect()}
    spark.range(5).write.parquet(f"{table}/rows/unfinished/part=1")
    assert {r.run_id: r for r in read_run_states(spark, table).collect()} == before

    update_run_states(events.where(third > 0), table)
    want = {r.run_id: r for r in track_run_states(events).collect()}
    assert {r.run_id: r for r in read_run_states(spark, table).collect()} == want


def test_an_update_rewrites_only_what_it_touches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "status")
    rows = spark.range(200).selectExpr("string(id) run_id", "timestamp'2026-03-01' + make_interval(0,0,0,0,0,0,id) time", "id seq", "'running' new_state")
    assert read_run_states(spark, table).count() == 0
    assert update_run_states(rows, table, parts=16) == 16
    assert update_run_states(rows.where("id = 5").withColumns({"seq": F.lit(900).cast("long"), "new_state": F.lit("failed")}), table) == 1
    got = {r.run_id: r.current_state for r in read_run_states(spark, table).collect()}
    assert len(got) == 200 and {k for k, v in got.items() if v == "failed"} == {"5"}


def refuse(run_id, attempt, url, body):
    """A made-up receiver: refuses as many attempts as the address says, and can't be reached at 'down'."""
    if url == "down":
        raise ConnectionError("no route")
    return 200 if attempt > int(url) else 503


def test_callbacks_are_tried_until_accepted_and_never_again(spark, scratch_dir):
    journal = os.path.join(scratch_dir, "journal")
    ready = spark.createDataFrame([("a", "0", "x"), ("b", "2", "x"), ("c", "1", "x"), ("d", "down", "x")], "run_id string, callback_url string, body string")
    attempt_callbacks(ready, journal, refuse, rounds=1)
    # A stop after an attempt was planned: it is made under its number.
    spark.createDataFrame([("b", 2, "2")], "run_id string, attempt int, callback_url string").write.mode("append").parquet(f"{journal}/planned")
    got = {(r.run_id, r.attempt): (r.status, r.delivered, r.error) for r in attempt_callbacks(ready, journal, refuse, rounds=5).collect()}
    refused, taken, down = (503, False, "HTTP 503"), (200, True, None), (None, False, "ConnectionError('no route')")
    assert {k: v for k, v in got.items() if k[0] != "d"} == {("a", 1): taken, ("b", 1): refused, ("b", 2): refused, ("b", 3): taken, ("c", 1): refused, ("c", 2): taken}
    assert set(v for k, v in got.items() if k[0] == "d") == {down}
    again = attempt_callbacks(ready.where("run_id != 'd'"), journal, refuse).count()
    assert again == len(got)


def test_only_a_missing_table_counts_as_empty(spark, scratch_dir):
    assert read_if_present(spark, os.path.join(scratch_dir, "none"), "a int").count() == 0
    with open(os.path.join(scratch_dir, "broken"), "w") as f:
        f.write("made-up bytes that are no Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, os.path.join(scratch_dir, "broken"), "a int").count()


def test_a_decided_run_never_alerts_again(spark, scratch_dir):
    from rowscore.streaming.delivery import run_stateful_to_sink
    from rowscore.streaming.stateful import run_timeout_alerts

    def arrive(*events):
        rows = [(r, i, s, f"2026-03-{d:02d} 00:00:00") for i, (r, s, d) in enumerate(events)]
        spark.createDataFrame(rows, "run_id string, seq long, new_state string, time string").selectExpr("run_id", "seq", "new_state", "timestamp(time) time").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema("run_id string, seq long, new_state string, time timestamp").parquet(f"{scratch_dir}/in")
        run_stateful_to_sink(run_timeout_alerts(stream), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()

    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        arrive(("a", "created", 1), ("clock", "created", 3))
        arrive(("a", "completed", 6), (None, "created", 12))
        arrive(("a", "failed", 14), (None, "created", 20))
    finally:
        spark.conf.unset(provider)
    assert [r.final_state for r in spark.read.parquet(f"{scratch_dir}/out").where("run_id = 'a'").collect()] == ["timeout"]


def test_one_call_decides_many_runs():
    import pandas as pd
    from rowscore.streaming.stateful import _completion_fn

    class State:
        exists, hasTimedOut, get = False, False, None

        def getCurrentWatermarkMs(self):
            return 400_000

        def update(self, value):
            self.get = value

        def setTimeoutTimestamp(self, at):
            self.at = at

    events = [("a", 0, 1, "created"), ("a", 9, 2, "failed"), ("b", 50, 3, "created"), ("c", 200, 4, "running"), ("old", 0, 5, "failed")]
    frame = pd.DataFrame([(r, t * 1_000_000, s, n, r != "old") for r, t, s, n in events], columns=["run_id", "time_us", "seq", "new_state", "is_new"])
    state = State()
    rows = pd.concat(_completion_fn(300)((7,), iter([frame]), state))
    assert rows.values.tolist() == [["a", 0, "failed", 9_000_000], ["b", 50_000_000, "timeout", 350_000_000]]
    assert "c" in state.get[0] and "old" not in state.get[0] and state.at == 500_000
