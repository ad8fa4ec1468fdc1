"""Next-bit predictors based on corpus-wide counts of hashed contexts.

Text is normalised by lowercasing ASCII letters, joining words with single spaces and appending a
line feed as the end-of-text marker. Each byte is encoded as a sequence of binary decisions. The
order-``k`` predictor models each decision given the preceding ``k`` bytes.

Spark computes exact byte n-gram counts and aggregates them into outcome counts per hash slot. Only
the resulting fixed-size table is broadcast to the scoring tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from tickloom.llm.batches import (
    chunks,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    ranges,
    preaggregate_counts,
    text_or_empty,
)
from tickloom.llm.words import split_on_whitespace
from tickloom.sources.scratch import materialize

ORDERS = (1, 2, 3, 4, 5)
# Quantisation step for the int8 logit in each slot. Zero is reserved for unseen contexts.
LOGIT_UNIT = 1 / 12

_END_OF_TEXT = "\n"
_BLOCK_BITS = 16
_PSEUDO_COUNT = 0.4
_GRAM_BATCH_SIZE = 1 << 16


class ByteStream:
    """Normalised text bytes, exposed as n-grams packed into integers.

    The low byte holds the target and the higher bytes hold its context. The most recent context
    byte is the most significant, so sorting groups n-grams by context at every order.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalised = pc.binary_join(
            to_list_array(*split_on_whitespace(pc.ascii_lower(texts))), " "
        )
        padded = pc.binary_join_element_wise(
            _END_OF_TEXT * 7, normalised, _END_OF_TEXT, ""
        )
        self.lengths = pc.binary_length(normalised).to_numpy().astype(np.int64) + 1
        *self.starts, total_bytes = lengths_to_offsets(self.lengths + 7)
        self.starts = np.array(self.starts)
        self._windows = np.ndarray(
            total_bytes - 7, "<u8", padded.buffers()[2], strides=(1,)
        )

    def grams(self, positions: slice = slice(None)) -> np.ndarray:
        """Return the n-grams at ``positions``. Each text begins at its offset in ``starts``."""
        windows = self._windows[positions].copy()
        unused_bits = 64 - 8 * max(ORDERS)
        return (windows << 8 >> unused_bits << 8 | windows >> 56).view(np.int64)


class ByteCode:
    """A Huffman code for bytes, needing about half the binary decisions of an 8-bit encoding.

    The decisions for byte ``b`` begin at offset ``starts[b]`` in ``nodes`` and ``bits``. The root
    is node 0.
    """

    def __init__(self, frequencies: np.ndarray) -> None:
        smoothing = frequencies.sum() // 4096 + 1
        heap = [
            (int(count + smoothing), [byte]) for byte, count in enumerate(frequencies)
        ]
        paths: list[list[tuple[int, int]]] = [[] for _ in heap]
        heapq.heapify(heap)
        while len(heap) > 1:
            children = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, symbols) in enumerate(children):
                for byte in symbols:
                    paths[byte].insert(0, (len(heap), bit))
            heapq.heappush(heap, tuple(left + right for left, right in zip(*children)))
        self.lengths = np.array([len(path) for path in paths])
        self.starts = lengths_to_offsets(self.lengths)
        self.nodes, self.bits = np.concatenate(paths).T.copy()

    def decisions(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram index, tree node and bit of each decision encoding the target bytes."""
        symbols = grams & 0xFF
        lengths = self.lengths.take(symbols)
        gram_idx = np.repeat(np.arange(len(grams)), lengths)
        code_idx = (self.starts.take(symbols) - lengths_to_offsets(lengths)[:-1]).take(
            gram_idx
        )
        code_idx += np.arange(len(gram_idx))
        return gram_idx, self.nodes.take(code_idx), self.bits.take(code_idx)


def context_slots(grams: np.ndarray, slot_bits: int) -> np.ndarray:
    """Hash each n-gram's context to a base slot, one row per order. Node ``n`` uses ``base + n``."""
    slots = np.empty((len(ORDERS), len(grams)), np.uint64)
    for row, order in zip(slots, ORDERS):
        context = grams.view(np.uint64) >> 8 * (max(ORDERS) + 1 - order) | order << 56
        np.right_shift(context * np.uint64(0x9E3779B97F4A7C15), 64 - slot_bits, out=row)
    return slots.view(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """Materialize the count ``n`` of each ``gram`` in the corpus, clustered by context."""

    def count_per_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in chunks(batches, 1 << 21):
            stream = ByteStream(chunk[0])
            grams = stream.grams().take(ranges(stream.starts, stream.lengths))
            yield pa.table(list(np.unique(grams, return_counts=True)), ["gram", "n"])

    partial_counts = map_batches(
        docs.select(text_or_empty()),
        lambda batches: preaggregate_counts(count_per_chunk(batches)),
        "gram long, n long",
    )
    partitioned = partial_counts.withColumn(
        "near_context", shiftright("gram", 16)
    ).repartition("near_context")
    totals = partitioned.groupBy("near_context", "gram").agg(F.sum("n").alias("n"))
    return materialize(
        totals.select("gram", "n").sortWithinPartitions("gram"), "byte-grams"
    )


def iter_gram_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams and their counts in batches of at most ``_GRAM_BATCH_SIZE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, _GRAM_BATCH_SIZE):
            chunk = batch.slice(start, _GRAM_BATCH_SIZE)
            yield chunk["gram"].to_numpy(), chunk["n"].to_numpy()


def _logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    logits = np.log(
        (np.maximum(ones, 0) + _PSEUDO_COUNT) / (np.maximum(zeros, 0) + _PSEUDO_COUNT)
    )
    logits = np.clip(np.rint(logits / LOGIT_UNIT), -127, 127)
    return np.where(zeros + ones > 0, np.where(logits == 0, 1, logits), 0)


def _finalize_block(key: tuple, slot_counts: pa.Table) -> pa.Table:
    offsets = slot_counts["slot"].to_numpy() & ((1 << _BLOCK_BITS) - 1)
    zeros = slot_counts["zeros"].to_numpy()
    ones = slot_counts["ones"].to_numpy()
    block = np.zeros((3, 1 << _BLOCK_BITS), np.int8)
    block[:, offsets] = (
        _logits(zeros - 1, ones),
        _logits(zeros, ones - 1),
        _logits(zeros, ones),
    )
    return pa.table({"block": [key[0].as_py()], "logits": [block.tobytes()]})


@dataclass(frozen=True)
class BitPredictors:
    """A fitted Huffman code and per-slot logits.

    ``left_out`` holds leave-one-out logits: row ``b`` excludes one observation of bit ``b``.
    """

    code: ByteCode
    slot_bits: int
    logits: np.ndarray
    left_out: np.ndarray


def fit_predictors(gram_counts: DataFrame, slot_bits: int) -> BitPredictors:
    """Fit bit predictors by counting decision outcomes in about ``2 ** slot_bits`` hash slots."""
    frequencies = np.zeros(256, np.int64)
    for byte, count in gram_counts.groupBy(expr("gram & 255")).sum("n").collect():
        frequencies[byte] = count
    code = ByteCode(frequencies)

    def count_outcomes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for gram_batch, counts in iter_gram_batches(batches):
            gram_idx, nodes, bits = code.decisions(gram_batch)
            zeros = counts[gram_idx] * (1 - bits)
            ones = counts[gram_idx] * bits
            for slots in context_slots(gram_batch, slot_bits):
                yield pa.table(
                    {"slot": slots[gram_idx] + nodes, "zeros": zeros, "ones": ones}
                )

    blocks = (
        gram_counts.mapInArrow(
            lambda batches: preaggregate_counts(count_outcomes(batches), 1 << 18),
            "slot long, zeros long, ones long",
        )
        .groupBy("slot")
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
        .groupBy(shiftright("slot", _BLOCK_BITS))
        .applyInArrow(_finalize_block, "block long, logits binary")
    )
    tables = np.zeros(
        (3, (1 << slot_bits >> _BLOCK_BITS) + 1, 1 << _BLOCK_BITS), np.int8
    )
    for block, logits in blocks.collect():
        tables[:, block] = np.frombuffer(logits, np.int8).reshape(3, -1)
    return BitPredictors(code, slot_bits, tables[2].ravel(), tables[:2].reshape(2, -1))
