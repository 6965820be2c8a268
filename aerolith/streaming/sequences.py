"""Per-key pattern alerts in event-time order over an out-of-order stream.

Records are buffered per key until the watermark passes their event time;
only then is their order settled. Settled records are released in
``(event_time, line_no)`` order and matched against the pattern, with the
last ``len(pattern) - 1`` released records kept in state so a match can span
micro-batches. What is held of a key is bounded by its records inside the
watermark delay. Records arriving after their neighbours were released are matched in
arrival order, so the delay must cover the expected lateness.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

# Keys share so many states, each with the records of its keys, since the cost
# of a state in Python is the same for one record and for thousands.
STATES = 1024

_STATE = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("times", T.ArrayType(T.LongType())),
    T.StructField("lines", T.ArrayType(T.LongType())),
    T.StructField("values", T.ArrayType(T.IntegerType())),
    T.StructField("released", T.ArrayType(T.BooleanType())),
])


def sequence_alerts(sdf: DataFrame, key: str, time_col: str, line_col: str, value_col: str,
                    pattern: Sequence[int], delay: str, alert_time: str = "alert_time") -> DataFrame:
    """Alert rows ``key, alert_time, line_no`` for each record completing
    ``pattern`` among its key's records in event-time order.

    ``sdf`` must carry ``key`` (string), ``time_col`` (timestamp),
    ``line_col`` (long) and ``value_col`` (int). Rows with a NULL key only
    move the watermark (an end-of-input marker far in the future flushes
    every buffer). Times travel to Python as epoch microseconds, so the
    session time zone plays no part.
    """
    target = np.array([int(p) for p in pattern], dtype=np.int64)
    size = len(target)
    out_schema = T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("_micros", T.LongType()),
        T.StructField(line_col, T.LongType()),
    ])

    def step(_, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        parts = [pd.DataFrame(dict(zip(_STATE.names, state.get)))] if state.exists else []
        for pdf in batches:
            new = pdf[pdf[key].notna()]
            parts.append(pd.DataFrame({"keys": new[key], "times": new["_micros"], "lines": new[line_col], "values": new[value_col], "released": False}))
        parts = [p for p in parts if len(p)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        released = rows["released"].to_numpy(bool)
        times, lines = (rows[c].to_numpy(np.int64) for c in ("times", "lines"))
        settled = released | (times < state.getCurrentWatermarkMs() * 1000)
        codes = pd.factorize(rows["keys"])[0]
        # By key: first what was released before, as it was, then the newly settled records in order.
        order = np.lexsort((np.where(released, np.arange(len(rows)), lines), np.where(released, np.iinfo(np.int64).min, times), codes))
        order = order[settled[order]]
        codes, values = codes[order], rows["values"].to_numpy(np.int64)[order]
        if len(order) >= size:
            hits = np.all(np.lib.stride_tricks.sliding_window_view(values, size) == target, axis=1)
            hits &= (codes[size - 1:] == codes[: len(codes) - size + 1]) & ~released[order[size - 1:]]
            if hits.any():
                found = rows.iloc[order[size - 1:][hits]]
                yield pd.DataFrame({key: found["keys"].to_numpy(), "_micros": found["times"].to_numpy(np.int64), line_col: found["lines"].to_numpy(np.int64)})
        # The last records of each key stay, for matches that later records complete.
        last = np.ones(len(order), bool)
        last[: max(len(order) - size + 1, 0)] = codes[size - 1:] != codes[: max(len(order) - size + 1, 0)]
        kept = order[last] if size > 1 else order[:0]
        held = rows.iloc[np.concatenate([kept, np.flatnonzero(~settled)])].assign(released=np.arange(len(kept) + (~settled).sum()) < len(kept))
        if not len(held):
            state.remove()
            return
        state.update(tuple(held[c].tolist() for c in _STATE.names))
        if not settled.all():
            state.setTimeoutTimestamp(int(times[~settled].min()) // 1000 + 1)

    prepared = sdf.withColumn("_micros", F.unix_micros(F.col(time_col))).withColumn("_state", F.pmod(F.xxhash64(key), F.lit(STATES)))
    found = (prepared.withWatermark(time_col, delay).groupBy("_state")
             .applyInPandasWithState(step, out_schema, _STATE, "append", GroupStateTimeout.EventTimeTimeout))
    return found.select(key, F.timestamp_micros("_micros").alias(alert_time), line_col)
