"""Leave rows out before a join by a bitmap of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 4 MB, whatever the number of ids: 1 % of other rows pass at 340,000 ids, 7 % at 2.5 million.
_SLOTS = 2**25


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_SLOTS))


def possible_members(rows: DataFrame, column: str, ids: DataFrame, then: Callable | None = None, schema: str | None = None) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among ``ids``
    (one column of the same type).

    No member is lost, and some others stay, so an exact join must follow;
    it then need not shuffle the whole table. The more ids there are, the more
    others stay. ``then``, a function for ``mapInArrow`` whose result has
    ``schema``, can go on with the rows in the same Python worker.
    """
    words = ids.select(_slot(ids.columns[0]).alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(_SLOTS // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["_slot"].to_numpy()
            held = bitmap[slots // 64] >> (slots % 64).astype(np.uint64) & np.uint64(1)
            yield batch.filter(pa.array(held.astype(bool))).select(range(batch.num_columns - 1))

    def run_both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return then(run(batches))

    return rows.withColumn("_slot", _slot(column)).mapInArrow(run_both if then else run, schema or rows.schema)
