"""Per-run stateful stream operators: completion alerts, token segments, record reassembly."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowscore.operators.run_states import TERMINAL_STATES
from rowscore.operators.streams import TokenSegmenter

DAY_MS = 24 * 3600 * 1000

# ---------------------------------------------------------------- run completion

COMPLETION_OUT = "run_id string, first_us long, final_state string, resolved_us long"
# The undecided runs of one group as JSON: first event, and earliest terminal event as time, seq and state.
COMPLETION_STATE = "undecided string"


def _completion_fn(timeout_s: int):
    timeout_us = timeout_s * 1_000_000
    cols = ["run_id", "first_us", "final_state", "resolved_us"]

    def outcome(first_us, end):
        """The final state and its time, after which nothing that comes can change it."""
        deadline = first_us + timeout_us
        return (end[2], end[0]) if end is not None and end[0] <= deadline else ("timeout", deadline)

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        undecided = json.loads(state.get[0]) if state.exists else {}
        known = set(undecided)
        if not state.hasTimedOut:
            for pdf in pdfs:
                known.update(pdf["run_id"][pdf["is_new"]])
                for run_id, t, seq, name in zip(*[pdf[c].tolist() for c in ("run_id", "time_us", "seq", "new_state")]):
                    first_us, end = undecided.get(run_id, (t, None))
                    if name in TERMINAL_STATES and (end is None or (t, seq) < (end[0], end[1])):
                        end = (t, seq, name)
                    undecided[run_id] = (min(first_us, t), end)
        # What comes for a run that was decided before is not in ``known``.
        undecided = {r: v for r, v in undecided.items() if r is not None and r in known}
        wm = state.getCurrentWatermarkMs()
        rows, settle_ms = [], []
        for run_id, (first_us, end) in list(undecided.items()):
            final_state, resolved_us = outcome(first_us, end)
            if resolved_us // 1000 < wm:
                rows.append((run_id, first_us, final_state, resolved_us))
                del undecided[run_id]
            else:
                settle_ms.append(resolved_us // 1000)
        if undecided:
            state.update((json.dumps(undecided),))
            state.setTimeoutTimestamp(max(min(settle_ms), wm + 1))
        elif state.exists:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=cols)

    return fn


def run_timeout_alerts(transitions: DataFrame, timeout_s: int = 300, lateness: str = "6 hours", groups: int = 256) -> DataFrame:
    """Each run's terminal state, or a timeout, emitted once when event time passes its deadline.

    The watermark (``lateness`` behind the latest event time) guarantees
    that every event at or before a run's deadline has arrived before the
    run is decided, so an emitted row is never revised.  Repeated events are
    harmless (minimums).  Spark's deduplication keeps the id of every run for
    good, so that nothing that comes later can re-open a decided one.

    Undecided runs are dealt over ``groups``, each updated by one Python call
    per micro-batch, as a call for every run would take nearly all the time.
    A checkpoint can only be resumed with the same number.
    """
    src = transitions.select("run_id", "time", "seq", "new_state", F.unix_micros("time").alias("time_us")).withWatermark("time", lateness)
    new = src.dropDuplicates(["run_id"]).withColumn("is_new", F.lit(True))
    out = (
        src.withColumn("is_new", F.lit(False)).unionByName(new)
        .withColumn("group", F.pmod(F.hash("run_id"), F.lit(groups)))
        .groupBy("group")
        .applyInPandasWithState(_completion_fn(timeout_s), COMPLETION_OUT, COMPLETION_STATE,
                                "append", GroupStateTimeout.EventTimeTimeout)
    )
    return out.select(
        "run_id",
        F.timestamp_micros("first_us").alias("first_time"),
        "final_state",
        F.timestamp_micros("resolved_us").alias("resolved_at"),
    )


# ---------------------------------------------------------------- first copies

def marked_copies(requests: DataFrame) -> DataFrame:
    """Every copy of a request stream, and a row with ``is_new`` for each run when it first arrives.

    The mark comes in the same micro-batch as the run's first copies and has
    no other values.  Only run ids are kept in state, for good.
    """
    new = requests.select("run_id").dropDuplicates(["run_id"]).withColumn("is_new", F.lit(True))
    return requests.withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_copies(marked: DataFrame) -> DataFrame:
    """The first received copy of each run that is new in a micro-batch of ``marked_copies``.

    Copies that arrive together are chosen from as in a batch; copies of runs
    that came before add nothing.
    """
    order = [c for c in ("received_at", "inputs", "async_run", "callback_url", "target") if c in marked.columns]
    rest = [c for c in marked.columns if c not in (*order, "run_id", "is_new")]
    copy = F.when(~F.col("is_new"), F.struct(*order, *rest))
    runs = marked.groupBy("run_id").agg(F.max("is_new").alias("is_new"), F.min(copy).alias("copy"))
    return runs.where("is_new").select("run_id", "copy.*")


# ---------------------------------------------------------------- ordered per-run buffers

# Longer than any pause within a run: a silence of 30 days means that the stream has ended.
IDLE_MS = 30 * DAY_MS

ORDERED_STATE = "next_seq long, pending string, last_ms long, done boolean, extra string"


def _ordered_fn(start, consume, finish, out_cols, idle_ms: int):
    """Feed each run's items to ``consume`` in seq order, once every lower seq has arrived.

    ``pending`` keeps out-of-order items as JSON; repeats are dropped.  A run
    closes with its last item, or when it has been silent for ``idle_ms`` of
    event time, as at the end of a stream: what is still pending is then
    consumed in seq order, skipping missing numbers.  The mark of a closed run
    stays, so that a late repeat cannot open it again.
    """

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_id = key[0]
        if run_id is None:
            for _ in pdfs:
                pass
            return
        if state.exists:
            next_seq, pending_s, last_ms, done, extra_s = state.get
            pending = {int(k): v for k, v in json.loads(pending_s).items()}
            extra = json.loads(extra_s)
        else:
            next_seq, pending, last_ms, done, extra = 0, {}, 0, False, start()
        rows: list[tuple] = []
        if state.hasTimedOut:
            for s in sorted(pending):
                rows += consume(run_id, extra, s, pending[s])
            rows += finish(run_id, extra)
            state.update((next_seq, "{}", last_ms, True, json.dumps(extra)))
        else:
            for pdf in pdfs:
                if done:
                    continue
                last_ms = max(last_ms, int(pdf["at_ms"].max()))
                for s, item in zip(pdf["seq"], pdf["item"]):
                    s = int(s)
                    if s >= next_seq and s not in pending:
                        pending[s] = item
                while next_seq in pending:
                    rows += consume(run_id, extra, next_seq, pending.pop(next_seq))
                    next_seq += 1
                if extra.get("closed"):
                    rows += finish(run_id, extra)
                    done = True
            state.update((next_seq, json.dumps(pending), last_ms, done, json.dumps(extra)))
            if not done:
                state.setTimeoutTimestamp(max(last_ms, state.getCurrentWatermarkMs()) + idle_ms)
        if rows:
            yield pd.DataFrame(rows, columns=out_cols)

    return fn


def _segment_start():
    return {"buffer": "", "printed": 0}


def _segment_consume(run_id, extra, seq, piece):
    seg = TokenSegmenter(extra["buffer"], extra["printed"])
    out = seg.put(piece)
    extra["buffer"], extra["printed"] = seg.buffer, seg.printed
    return [(run_id, seq, out)]


def segment_tokens_stream(pieces: DataFrame, lateness: str = "1 minute", idle_ms: int = IDLE_MS) -> DataFrame:
    """Streaming ``segment_tokens``: the buffer of each run is kept in state across micro-batches."""
    src = pieces.select("run_id", "seq", F.col("piece").alias("item"), "emitted_at",
                        (F.unix_micros("emitted_at") / 1000).cast("long").alias("at_ms"))
    fn = _ordered_fn(_segment_start, _segment_consume, lambda r, e: [], ["run_id", "seq", "emitted"], idle_ms)
    return (
        src.withWatermark("emitted_at", lateness)
        .groupBy("run_id")
        .applyInPandasWithState(fn, "run_id string, seq long, emitted string", ORDERED_STATE, "append",
                                GroupStateTimeout.EventTimeTimeout)
    )


def _records_start():
    return {"tail": "", "line_no": 0, "last_seq": None}


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _is_json(text: str) -> bool:
    """Standard JSON only: NaN and Infinity are not numbers."""
    try:
        json.loads(text, parse_constant=_reject_constant)
        return True
    except ValueError:
        return False


def _records_consume(run_id, extra, seq, item):
    fragment, is_last = item
    text = extra["tail"] + (fragment or "")
    lines = text.split("\n")
    extra["tail"] = lines[-1]
    rows = []
    for line in lines[:-1]:
        if not line:
            continue
        ok = _is_json(line)
        rows.append((run_id, extra["line_no"], line if ok else None, None if ok else "bad_line"))
        extra["line_no"] += 1
    if is_last:
        extra["last_seq"] = seq
    if extra["last_seq"] is not None and seq >= extra["last_seq"]:
        extra["closed"] = True
    return rows


def _records_finish(run_id, extra):
    if extra.get("finished"):
        return []
    extra["finished"] = True
    if extra["tail"]:
        row = (run_id, extra["line_no"], None, "unfinished")
        extra["line_no"] += 1
        extra["tail"] = ""
        return [row]
    return []


def reassemble_records_stream(fragments: DataFrame, lateness: str = "1 minute", idle_ms: int = IDLE_MS) -> DataFrame:
    """Streaming ``reassemble_records``: each run's unfinished tail is kept in state; records are
    emitted as soon as their line completes, the tail when the last fragment is in."""
    item = F.to_json(F.array(F.col("fragment"), F.col("is_last").cast("string")))
    src = fragments.select("run_id", "seq", item.alias("item"), "received_at",
                           (F.unix_micros("received_at") / 1000).cast("long").alias("at_ms"))

    def consume(run_id, extra, seq, item):
        frag, last = json.loads(item)
        return _records_consume(run_id, extra, seq, (frag, last == "true"))

    fn = _ordered_fn(_records_start, consume, _records_finish, ["run_id", "line_no", "record", "error"], idle_ms)
    return (
        src.withWatermark("received_at", lateness)
        .groupBy("run_id")
        .applyInPandasWithState(fn, "run_id string, line_no int, record string, error string", ORDERED_STATE,
                                "append", GroupStateTimeout.EventTimeTimeout)
    )
