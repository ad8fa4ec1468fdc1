"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
)
from tickloom.llm.words import split_on_whitespace

ID_BYTES = 4
_REMEMBERED_WORDS = 1_500_000
_ENCODE_BATCH_SIZE = 256
_PROBE_TEXT = " It's  a\tTest,\r\n 12 34 . . NAÏVE!?\v\fÞing;: end.#$%&* "
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[.,;:!?#$%&*]*)$"
_SEPARATOR = "\x01"
_PIECES_SCHEMA = (
    "pieces array<struct<start: long, length: long, ids: binary, doc_tokens: long>>"
)


def _binary_column(data: pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


class _Encoder:
    """Encodes each text as little-endian 32-bit token ids.

    If the tokenizer ignores whitespace and case, and splits punctuation from letters, a text's ids
    are the concatenated ids of its words and punctuation. These are then encoded once and cached,
    which is several times faster. A probe text determines whether this fast path applies.
    """

    def __init__(self, definition: str) -> None:
        # Each task has one core, so extra threads would only consume memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        probe = pa.array([_PROBE_TEXT])
        self.is_wordwise = self._word_by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return self._word_by_word(texts) if self.is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.BinaryArray:
        ids, counts = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            counts.extend(map(len, id_lists))
        offsets = ID_BYTES * lengths_to_offsets(np.array(counts, np.int64))
        return _binary_column(pa.py_buffer(np.concatenate(ids)), offsets)

    def _in_bulk(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words in separator-joined groups, or individually if the split is ambiguous."""
        groups = to_list_array(
            words, np.append(np.arange(0, len(words), 64), len(words))
        )
        joined = self._whole(pc.binary_join(groups, f" {_SEPARATOR} "))
        (separator_bytes,) = self._whole(pa.array([_SEPARATOR])).to_pylist()
        if len(separator_bytes) == ID_BYTES:
            parts = pc.split_pattern(joined, separator_bytes).flatten()
            if (
                len(parts) == len(words)
                and not (pc.binary_length(parts).to_numpy() % ID_BYTES).any()
            ):
                return parts
        return self._whole(words)

    def _remembered(self, words: pa.Array) -> pa.BinaryArray:
        words = words.dictionary_encode()
        matches = pc.index_in(self.known["word"], words.dictionary)
        hit_indices = matches.drop_null().to_numpy()
        positions = np.full(len(words.dictionary), -1, np.int32)
        positions[hit_indices] = np.arange(len(hit_indices))

        new_words = words.dictionary.filter(positions < 0)
        positions[positions < 0] = len(hit_indices) + np.arange(len(new_words))
        new_entries = pa.table(
            [new_words, self._in_bulk(new_words)], schema=self.known.schema
        )
        id_chunks = (
            self.known["ids"].filter(matches.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        # Frequent words appear early, so keep the first entries and stop caching once full.
        if len(self.known) < _REMEMBERED_WORDS:
            self.known = pa.concat_tables([self.known, new_entries])
        return pa.concat_arrays(id_chunks).take(positions[words.indices.to_numpy()])

    def _word_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words, offsets = split_on_whitespace(texts)
        words = words.dictionary_encode()
        letters, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        normalized = pc.coalesce(pc.utf8_lower(letters), words.dictionary)
        encoded = self._remembered(
            pa.concat_arrays([normalized, punctuation.fill_null("")])
        )
        ids = pc.binary_join_element_wise(
            encoded[: len(normalized)], encoded[len(normalized) :], b""
        )
        return pc.binary_join(to_list_array(ids.take(words.indices), offsets), b"")


def _split_into_pieces(encoded_docs: pa.BinaryArray, max_length: int) -> pa.ListArray:
    token_counts = (
        pc.binary_length(encoded_docs).to_numpy().astype(np.int64) // ID_BYTES
    )
    n_pieces = -(-token_counts // max_length)
    starts = max_length * ranges(np.zeros_like(token_counts), n_pieces)
    doc_tokens = np.repeat(token_counts, n_pieces)
    lengths = np.minimum(doc_tokens - starts, max_length)
    ids = _binary_column(
        encoded_docs.buffers()[2], ID_BYTES * lengths_to_offsets(lengths)
    )
    pieces = pa.StructArray.from_arrays(
        [starts, lengths, ids, doc_tokens], ["start", "length", "ids", "doc_tokens"]
    )
    return to_list_array(pieces, lengths_to_offsets(n_pieces))


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` ids.

    Each piece has ``doc_id``, its ``start`` and ``length`` in tokens, the ``ids`` as little-endian
    32-bit integers, and ``doc_tokens``, its document's token count. A null or empty text yields
    only the EOS token. The tokenizer file is read only on the driver.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        # Workers reuse their copy of a broadcast across tasks, which preserves the word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        encoded = broadcast_state.value["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        return [
            _split_into_pieces(
                pc.binary_join_element_wise(encoded, eos_bytes, b""), max_length
            )
        ]

    tokenized = map_texts(docs, tokenize_batch, _PIECES_SCHEMA, chunk_bytes=BATCH_BYTES)
    return tokenized.select("doc_id", inline("pieces"))
