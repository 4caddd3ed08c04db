"""Helpers for running vectorized code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 128 << 10

Columns = Sequence[Any]
Built = TypeVar("Built")


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns (Arrow arrays, NumPy arrays or lists).

    Sets the session's Arrow batch size to a value suited to long texts, unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_CONF, None) is None:
        conf.set(ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES))
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _to_arrow_array(column: Any, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def extend_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Return a schema with the ``passthrough_cols`` of ``df`` followed by the fields in ``added_ddl``."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def map_texts(
    df: DataFrame,
    compute: Callable[[list[bytes]], Columns],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_ddl``, which ``compute`` derives from a list of UTF-8 texts."""
    passthrough_cols = [name for name in df.columns if name != "text"]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_slice, texts in iter_text_slices(batches, slice_bytes):
            yield [*batch_slice.select(passthrough_cols).columns, *compute(texts)]

    return map_batches(
        df, process_partition, extend_schema(df, passthrough_cols, added_ddl)
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices with their ``text`` values as bytes. A slice exceeds ``slice_bytes`` by at most one text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for start, end in chunk_by_size(
            pc.binary_length(texts).to_numpy() + 1, slice_bytes
        ):
            yield batch[start:end], texts[start:end].to_pylist()


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into ``[start, end)`` ranges whose total size, excluding the last item, is below ``limit``."""
    starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[
        1
    ].tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def map_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups. ``key`` must be an integer column with bounded group sizes.

    Unlike a grouped map, this incurs Python overhead roughly once per ``batch_bytes`` instead of once per group.
    """
    return flat_map_groups(df, key, lambda batch: [compute(batch)], schema, batch_bytes)


def flat_map_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
    batch_bytes: int,
) -> DataFrame:
    """Like ``map_groups``, but ``compute`` yields each batch's result in chunks, so it need not fit in memory."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        buffer_bytes, last_key = 0, None
        for batch in batches:
            keys, starts = (
                values.tolist()
                for values in np.unique(batch[key].to_numpy(), return_index=True)
            )
            for group_key, start, end in zip(keys, starts, [*starts[1:], len(batch)]):
                if buffer_bytes >= batch_bytes and group_key != last_key:
                    yield from compute(pa.concat_batches(buffer))
                    buffer, buffer_bytes = [], 0
                buffer.append(batch[start:end])
                buffer_bytes = buffer_bytes + buffer[-1].nbytes
                last_key = group_key
        if buffer:
            yield from compute(pa.concat_batches(buffer))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def to_list_array(values: Any, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` contains ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Build a struct array from the named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` and caches the result per Python worker.

    The arguments are broadcast, so the caller must ensure that they are small.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
