"""Turning documents into pieces of token ids that each fit one training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    binary_array,
    get_binary_buffers,
    counts_to_offsets,
    counts_to_parent_indices,
    split_by_weight,
    ranges,
)
from tillwise.llm.batches import arrow_schema, text_slices, sanitize_text
from tillwise.llm.words import byte_class, in_class

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)

# Texts are cut into chunks of about a word, and each distinct chunk in this much text is encoded once.
_SHARING_BYTES = 32 << 20
_BYTES_PER_CALL = 16 << 10

_LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z]")
_OTHER_ASCII = byte_class(rb"[^0-9A-Za-z\x80-\xFF]")
# The UTF-8 form of every white-space character begins with one of the bytes that are left out here.
_NON_SPACE_LEAD_BYTE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Encode `docs` (doc_id, text), end each with `end_id`, and cut those longer than `capacity`.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and token_ids, which holds
    little-endian unsigned 32-bit integers. Only a document's first piece may be shorter than `capacity`.

    `tokenizer_file` is a byte-level BPE of the `tokenizers` library, by default `TOKENIZER_FILE` in the folder
    named by the environment variable TOKENIZER_DIR. Executors receive it with the job. The names of special
    tokens are ordinary text. A null text is empty, so it is one token long. Every input row is encoded, also a
    repeated one or one without id. Other columns are ignored.
    """
    definition = _load_byte_level_definition(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    schema = arrow_schema(_CHUNK_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for group in _group_batch_slices(batches):
            encoder = encoder or _ChunkEncoder(definition)
            for rows, (ids, offsets) in zip(
                group, encoder.encode([rows["text"] for rows in group])
            ):
                ended = np.insert(ids, offsets[1:], end_id)
                yield _split_token_sequences(
                    rows["doc_id"], ended, np.diff(offsets) + 1, capacity
                ).cast(schema)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(encode, _CHUNK_SCHEMA)


def _group_batch_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Slices with about `_SHARING_BYTES` together. Each list is emptied before the next is gathered."""
    group, size = [], 0
    for rows in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        group.append(rows)
        if (size := size + rows.nbytes) >= _SHARING_BYTES:
            yield group
            group.clear()
            size = 0
    if group:
        yield group


def _load_byte_level_definition(file: str | Path) -> str:
    definition = Path(file).read_text(encoding="utf-8")
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    if (
        not plain
        or parts["normalizer"]
        or not all(token["special"] for token in parts["added_tokens"])
    ):
        raise ValueError(f"{file} is not a plain byte-level tokenizer")
    return definition


def _split_token_sequences(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    owner = counts_to_parent_indices(counts)
    piece = ranges(0, counts)
    ends = sizes[owner] - (counts[owner] - 1 - piece) * capacity
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(owner),
        "piece": piece,
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch(
        {**columns, "token_ids": binary_array(ids, counts_to_offsets(lengths))}
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of the texts, and each text's offset among them.

    They end where byte-level tokenizers always split: before the space that leads a word, and after a word.
    """
    data, text_offsets = get_binary_buffers(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == ord(" ")) & in_class(data[1:], _NON_SPACE_LEAD_BYTE)
    cut[text_offsets - 1] = False
    cut[1:-1] |= in_class(data[:-1], _LETTER_OR_DIGIT) & in_class(
        data[1:], _OTHER_ASCII
    )
    cut[text_offsets] = True
    cuts = np.flatnonzero(cut)
    return binary_array(data, cuts).cast(pa.binary()), np.searchsorted(
        cuts, text_offsets
    )


class _ChunkEncoder:
    """Gives the same ids as encoding each text whole, for a fraction of the tokenizer's work."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spellings = map(
            self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
        )
        self.token_bytes = np.array([len(spelling) for spelling in spellings], np.int32)

    def encode(self, slices: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one slice of texts after another: their ids, and each text's offset among the ids."""
        chunks, chunk_offsets = zip(*map(_split_into_chunks, slices))
        chunks = pa.chunked_array(chunks).dictionary_encode()
        # Arrow would otherwise keep the memory of its hash table while the tokenizer works.
        pa.default_memory_pool().release_unused()
        ids, id_offsets = self._encode_distinct(chunks[:1].combine_chunks().dictionary)
        for offsets in chunk_offsets:
            used = chunks[: offsets[-1]].combine_chunks().indices.to_numpy()
            chunks = chunks[offsets[-1] :]
            counts = id_offsets[used + 1] - id_offsets[used]
            yield ids[ranges(id_offsets[used], counts)], counts_to_offsets(counts)[
                offsets
            ]

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, byte_offsets = get_binary_buffers(chunks)
        parts = [np.zeros(0, "<u4")]
        for rows in split_by_weight(np.diff(byte_offsets), _BYTES_PER_CALL):
            words = (
                chunks[rows]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoded,) = self.tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            parts.append(np.array(encoded.ids, "<u4"))
        ids = np.concatenate(parts)
        return ids, np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), byte_offsets
        )
