"""Many small values travel through a shuffle as one compressed Arrow batch per row."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ZSTD = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))


def pack(**columns) -> bytes:
    """Columns of equal length (numpy or Arrow) as one compressed value."""
    batch = pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=_ZSTD) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(value: bytes | pa.Buffer) -> pa.RecordBatch:
    """What ``pack`` was given."""
    with pa.ipc.open_stream(value) as reader:
        return reader.read_next_batch()


def buckets_for(texts: DataFrame, column: str, bytes_each: int) -> int:
    """How many buckets keep ``bytes_each`` of a text column in each of them, so that their number follows the input."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / bytes_each))
