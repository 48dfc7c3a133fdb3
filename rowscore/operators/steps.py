"""Applying user functions and models to rows, with per-row fault isolation.

User code is Python, so it runs in Arrow-batched pandas UDFs: Spark moves
whole column batches to the Python worker, the function is called per row
(or per batch for vectorised models), and results come back as typed
columns.  Models load once per Python worker and are cached by key.
"""

from __future__ import annotations

import hashlib
import traceback as _tb
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type

from rowscore.errors import INPUT_ERROR, STARTUP_ERROR, STEP_ERROR

ERROR_FIELDS = [
    T.StructField("error_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("traceback", T.StringType()),
]


def _struct(returns: list[tuple[str, str]]) -> T.StructType:
    fields = [T.StructField(n, T.StructType.fromDDL(f"x {t}")["x"].dataType) for n, t in returns]
    return T.StructType(fields + ERROR_FIELDS)


def _fits(value: Any, arrow_type: pa.DataType) -> bool:
    if value is None:
        return True
    try:
        pa.scalar(value, type=arrow_type)
        return True
    except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError, TypeError, ValueError):
        return False


def _none(v: Any) -> Any:
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return [_none(x) for x in v.tolist()]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)) else v


def _row_runner(fn: Callable, returns: list[tuple[str, str]], isolate: bool):
    names = [n for n, _ in returns]
    arrow_types = [to_arrow_type(f.dataType) for f in _struct(returns).fields[: len(returns)]]

    def run(args: list[Any]) -> tuple:
        try:
            res = fn(*args)
        except Exception as exc:
            if not isolate:
                raise
            return (None,) * len(names) + (STEP_ERROR, repr(exc), _tb.format_exc())
        vals = res if len(names) > 1 else (res,)
        if len(names) > 1 and (not isinstance(res, tuple) or len(res) != len(names)):
            msg = f"ValueError('expected {len(names)} outputs, got {len(res) if isinstance(res, tuple) else 1}')"
            return (None,) * len(names) + (STEP_ERROR, msg, None)
        for v, at in zip(vals, arrow_types):
            if not _fits(v, at):
                msg = f"OverflowError('output {v!r} does not fit {at}')"
                return (None,) * len(names) + (STEP_ERROR, msg, None)
        return tuple(vals) + (None, None, None)

    return run


def _apply(df: DataFrame, fn: Callable, inputs: list[str], returns: list[tuple[str, str]], isolate: bool,
           keep: list[str] | None) -> DataFrame:
    schema = _struct(returns)
    run = _row_runner(fn, returns, isolate)
    cols = [f.name for f in schema.fields]

    kind = to_arrow_type(schema)

    # Values come straight from Arrow: pandas would turn integers beside a null into floats.
    @F.arrow_udf(schema)
    def call(*columns: pa.Array) -> pa.Array:
        return pa.array([dict(zip(cols, run(list(values)))) for values in zip(*(c.to_pylist() for c in columns))], kind)

    r = call(*[F.col(c) for c in inputs])
    keep = df.columns if keep is None else keep
    out = df.select(*keep, r.alias("_r"))
    return out.select(*keep, *[F.col("_r")[c].alias(c) for c in cols])


def map_rows(df: DataFrame, fn: Callable, inputs: list[str], returns: list[tuple[str, str]],
             keep: list[str] | None = None) -> DataFrame:
    """Apply ``fn`` to each row's ``inputs``; a tuple result spreads over the ``returns`` columns.

    A result of the wrong arity, or one that does not fit its declared type,
    fails that row with ``error_type`` set; an exception fails the job.
    """
    return _apply(df, fn, inputs, returns, isolate=False, keep=keep)


def try_map_rows(df: DataFrame, fn: Callable, inputs: list[str], returns: list[tuple[str, str]],
                 keep: list[str] | None = None) -> DataFrame:
    """``map_rows`` with fault isolation: a raising row gets null outputs and the exception's repr and traceback."""
    return _apply(df, fn, inputs, returns, isolate=True, keep=keep)


def apply_steps(df: DataFrame, steps: list[tuple[str, Callable[[DataFrame], Column]]], outputs: list[str],
                keep: list[str] | None = None) -> DataFrame:
    """Run steps in order; each step may use any earlier result.  Returns ``outputs`` in the requested order.

    Each step is a function of the frame returning a Column, so the whole
    chain stays one Catalyst projection.
    """
    for name, step in steps:
        df = df.withColumn(name, step(df))
    return df.select(*(keep or []), *outputs)


# Steps that leave a worker together: what a stream holds at once, however long it is.
STEPS_AT_ONCE = 10_000


def _advance(outputs: list) -> tuple | None:
    """The next value of every output; null for finished generators, None once all have finished."""
    values, running = [], False
    for output in outputs:
        if not isinstance(output, Iterator):
            values.append(output)
            continue
        try:
            values.append(next(output))
            running = True
        except StopIteration:
            values.append(None)
    return tuple(values) if running else None


def stream_outputs(df: DataFrame, run: Callable, inputs: list[str], returns: list[tuple[str, str]], key: list[str], step: str = "step") -> DataFrame:
    """Run a function with streamed outputs on every row: one row per step of its generators.

    ``run`` returns one value per entry of ``returns``.  Generators among them
    advance together; other values repeat on every step, and a generator that
    ends before the others gives null.  An exception ends the row's output
    with one error row whose step is the number of steps before it; all its
    generators are closed.  Steps leave the worker while the generators run.
    """
    names = [name for name, _ in returns]
    results = _struct(returns).fields[: len(returns)]
    keys = [df.schema[k] for k in key]
    schema = T.StructType([*keys, T.StructField(step, T.IntegerType()), *results, T.StructField("error_type", T.StringType()), T.StructField("message", T.StringType())])
    kinds = [to_arrow_type(f.dataType) for f in results]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(batch: pa.RecordBatch, steps: list[tuple]) -> pa.RecordBatch:
            rows, numbers, values, messages = zip(*steps)
            own = [batch.column(k).take(pa.array(rows, pa.int32())) for k in range(len(keys))]
            outputs = [pa.array(column, kind) for column, kind in zip(zip(*values), kinds)]
            errors = pa.array([None if m is None else STEP_ERROR for m in messages], pa.string())
            return pa.RecordBatch.from_arrays([*own, pa.array(numbers, pa.int32()), *outputs, errors, pa.array(messages, pa.string())], schema.names)

        for batch in batches:
            steps: list[tuple] = []
            for row, arguments in enumerate(zip(*(c.to_pylist() for c in batch.columns[len(keys) :]))):
                outputs, n = [], 0
                try:
                    outputs = list(run(*arguments))
                    while (values := _advance(outputs)) is not None:
                        steps.append((row, n, values, None))
                        n += 1
                        if len(steps) >= STEPS_AT_ONCE:
                            yield flush(batch, steps)
                            steps = []
                except Exception as failure:
                    steps.append((row, n, (None,) * len(names), repr(failure)))
                finally:
                    for output in outputs:
                        if isinstance(output, Iterator) and hasattr(output, "close"):
                            output.close()
            if steps:
                yield flush(batch, steps)

    return df.select(*key, *[F.col(c).alias(f"_input{i}") for i, c in enumerate(inputs)]).mapInArrow(expand, schema)


def generate_rows(df: DataFrame, gen: Callable, inputs: list[str], item_type: str, key: list[str],
                  step: str = "step", item: str = "item") -> DataFrame:
    """Expand each row through generator ``gen``: one row per yielded item.

    An exception ends that row's output with one error row, as in
    ``stream_outputs``; earlier items are kept and the generator is closed.
    """
    return stream_outputs(df, lambda *values: [iter(gen(*values))], inputs, [(item, item_type)], key, step)


# Models loaded in this Python worker, by key.  Loading is idempotent.
_MODELS: dict[str, Any] = {}


def cached_model(key: str, load: Callable[[], Any]) -> Any:
    """Load a model once per Python worker and reuse it for every batch and task."""
    if key not in _MODELS:
        _MODELS[key] = load()
    return _MODELS[key]


def score(df: DataFrame, key: str, load: Callable[[], Any], predict: Callable[[Any, pd.DataFrame], pd.DataFrame],
          inputs: list[str], returns: list[tuple[str, str]], keep: list[str] | None = None,
          per_row_errors: bool = True) -> DataFrame:
    """Score rows with a model loaded once per worker; ``predict`` is vectorised over a pandas batch.

    A load failure gives every row null outputs and ``startup_error`` when
    ``per_row_errors``, else fails the job.  Batches are Arrow batches, so
    results do not depend on partitioning or batch size as long as
    ``predict`` is row-wise.
    """
    schema = _struct(returns)
    cols = [f.name for f in schema.fields]
    names = [n for n, _ in returns]

    @pandas_udf(schema)
    def call(it: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        model, err = None, None
        try:
            model = cached_model(key, load)
        except Exception as exc:
            if not per_row_errors:
                raise
            err = (STARTUP_ERROR, repr(exc), _tb.format_exc())
        for batch in it:
            batch = batch if isinstance(batch, tuple) else (batch,)
            n = len(batch[0])
            if err is not None:
                yield pd.DataFrame({c: [None] * n for c in names} | {
                    "error_type": [err[0]] * n, "message": [err[1]] * n, "traceback": [err[2]] * n})
                continue
            frame = pd.DataFrame({c: s for c, s in zip(inputs, batch)})
            res = predict(model, frame).reset_index(drop=True)
            res = res.astype(object).where(res.notna(), None)
            for c in ("error_type", "message", "traceback"):
                res[c] = None
            yield res[cols]

    r = call(*[F.col(c) for c in inputs])
    keep = df.columns if keep is None else keep
    out = df.select(*keep, r.alias("_r"))
    return out.select(*keep, *[F.col("_r")[c].alias(c) for c in cols])


def score_onnx(df: DataFrame, models: dict[str, bytes], feeds: dict[str, str], outputs: list[str],
               keep: list[str]) -> DataFrame:
    """Run ONNX models (name to file content) on input tensors built from array columns.

    ``feeds`` maps model input names to array columns; each row is one item of
    the batch dimension, and models with a fixed batch size are fed in padded
    chunks.  Gives one row per input row and model, with every requested
    output as a flattened array.  An array that is null, holds nulls or has
    another length than the model's input is an ``input_error``; nothing is
    cut or filled up.
    """
    fields = ["model_file", *outputs, "error_type", "message"]
    kind = T.StructType([T.StructField(f, T.ArrayType(T.DoubleType()) if f in outputs else T.StringType()) for f in fields])
    keys = {name: f"onnx:{name}:{hashlib.sha256(content).hexdigest()}" for name, content in models.items()}

    def load(content: bytes):
        import onnxruntime as ort

        options = ort.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return ort.InferenceSession(content, options, providers=["CPUExecutionProvider"])

    def run(name: str, columns: tuple[pa.Array, ...]) -> pa.StructArray:
        n = len(columns[0])
        results, errors, messages = {o: [None] * n for o in outputs}, [None] * n, [None] * n
        try:
            session = cached_model(keys[name], lambda: load(models[name]))
            shapes = {i.name: i.shape for i in session.get_inputs()}
            sizes = [int(np.prod(shapes[f][1:])) for f in feeds]
        except Exception as exc:
            errors, messages = [STARTUP_ERROR] * n, [repr(exc)] * n
        else:
            good = np.ones(n, dtype=bool)
            for feed, column, size in zip(feeds, columns, sizes):
                for i, values in enumerate(column):
                    if good[i] and (not values.is_valid or len(values.values) != size or values.values.null_count):
                        good[i], errors[i], messages[i] = False, INPUT_ERROR, f"{feed} takes {size} values"
            rows = np.flatnonzero(good)
            tensors = {f: c.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(rows), *shapes[f][1:])
                       for f, c in zip(feeds, columns)}
            fixed = shapes[next(iter(feeds))][0]
            step = fixed if isinstance(fixed, int) else max(len(rows), 1)
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                feed = {f: t[at : at + step] for f, t in tensors.items()}
                if isinstance(fixed, int):
                    feed = {f: np.pad(t, [(0, step - len(part))] + [(0, 0)] * (t.ndim - 1)) for f, t in feed.items()}
                for o, got in zip(outputs, session.run(outputs, feed)):
                    for i, values in zip(part, got):
                        results[o][i] = np.asarray(values, dtype=np.float64).ravel()
        columns_out = [[name] * n, *results.values(), errors, messages]
        return pa.StructArray.from_arrays([pa.array(c, pa.list_(pa.float64()) if f in outputs else pa.string()) for f, c in zip(fields, columns_out)], fields)

    @F.arrow_udf(T.ArrayType(kind))
    def call(*columns: pa.Array) -> pa.Array:
        n, m = len(columns[0]), len(models)
        scored = pa.concat_arrays([run(name, columns) for name in models])
        by_row = np.arange(n * m).reshape(m, n).T.ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * m, pa.int32()), scored.take(pa.array(by_row)))

    scored = df.select(*keep, F.explode(call.asNondeterministic()(*[F.col(c) for c in feeds.values()])).alias("_r"))
    return scored.select(*keep, "_r.*")
