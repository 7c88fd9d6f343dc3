"""Neighbouring rows as one, so that a shuffle carries what they share only once.

The lines of an order, or of a customer, stand side by side in the stored tables. Packed into
arrays they take a fraction of the space in a shuffle. Rows that lie apart only save less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pack_runs(df: DataFrame, shared: list[str]) -> DataFrame:
    """One row per run of neighbouring rows that agree in ``shared``; other columns become arrays."""
    others = [c for c in df.columns if c not in shared]

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.arange(batch.num_rows) == 0
            for name in shared:
                codes = batch[name].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                starts[1:] |= codes[1:] != codes[:-1]
            first = np.flatnonzero(starts)
            ends = pa.array(np.append(first, batch.num_rows), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[c].take(pa.array(first)) for c in shared]
                + [pa.ListArray.from_arrays(ends, batch[c]) for c in others], [*shared, *others])
    packed = T.StructType([df.schema[c] for c in shared]
                          + [T.StructField(c, T.ArrayType(df.schema[c].dataType)) for c in others])
    return df.select(*shared, *others).mapInArrow(pack, packed)


def unpack_runs(df: DataFrame, packed: list[str]) -> DataFrame:
    """The single rows of :func:`pack_runs`, whose arrays are the columns ``packed``."""
    return df.select(*[c for c in df.columns if c not in packed], F.inline(F.arrays_zip(*packed)))
