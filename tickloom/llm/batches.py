"""Apply vectorised functions to a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``chunk_bytes`` of text in the last column.

    An oversized text gets its own chunk, so worst-case task memory scales with the longest text.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())
        start = 0
        while start < batch.num_rows:
            n_within_limit = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(n_within_limit, 1, CHUNK_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], output_schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` on large rows while limiting JVM and Python worker memory.

    Both processes hold a few off-heap copies of each batch. If the session has no Arrow batch byte
    limit configured, this sets it to ``BATCH_BYTES``, a sixteenth of Spark's default.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    carry: Sequence[str | Column] = ("doc_id",),
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to a text column, passing the ``carry`` columns through ahead of the results.

    ``func`` receives a chunk of non-null texts and returns one array per column in ``result_ddl``.
    """
    input_df = df.select(*carry, text_or_empty(column).alias("_text"))
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    names = output_schema.names
    dtypes = [to_arrow_type(field.dataType) for field in result_schema]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            *passthrough, texts = chunk.columns
            results = (
                pa.array(values, dtype) for values, dtype in zip(func(texts), dtypes)
            )
            yield pa.record_batch([*passthrough, *results], names=names)

    return map_batches(input_df, process_partition, output_schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment between ``offsets`` along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def preaggregate_counts(
    tables: Iterable[pa.Table], most_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Sum counts by the first column within a task, as a map-side combine before a shuffle.

    Partial sums are flushed when they exceed ``most_rows`` rows, so a key may appear repeatedly.
    """

    def sum_by_key(partials: list[pa.Table]) -> pa.Table:
        key, *count_cols = partials[0].column_names
        groups = pa.concat_tables(partials).group_by(key, use_threads=False)
        return groups.aggregate([(name, "sum") for name in count_cols]).rename_columns(
            [key, *count_cols]
        )

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > 2 * most_rows:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > most_rows:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from sum_by_key(buffer).to_batches(1 << 16)
