"""Substring deduplication: keep only the first occurrence of each long word sequence.

1. Recompression assigns each word window an anchor, shared by identical windows and usually by adjacent ones.
   Only anchors are shuffled at first. Windows whose anchor is unique in the corpus cannot be duplicates.
2. The remaining candidates are shuffled by a hash of the full window to separate duplicates from first occurrences.
3. Duplicate positions are shuffled back to their documents, where the covered words are removed.

Positions are shuffled as packed records, one row per source and destination shard. Each source resolves its local
duplicates first and sends one record per key, so even a passage found in a third of all documents causes no skew.
Task output depends on a shard's content and not on its row order, so failed tasks can be retried safely.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

from tillwise.llm.arrays import (
    binary_array,
    get_binary_buffers,
    combine_hashes,
    span_coverage_mask,
    list_array,
    mix64,
    counts_to_offsets,
    ranges,
    run_start_mask,
    find_runs,
    struct_array,
)
from tillwise.llm.batches import arrow_schema, text_slices, sanitize_text
from tillwise.llm.recompression import find_anchors
from tillwise.llm.words import NON_SPACE, Words, phrase_hashes

WINDOW_WORDS = 20
SHARD_BYTES = 8 << 20

# A span of `count` windows from word `start` of a document. `settled` marks matches already confirmed on the map side.
_RECORD_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("settled", "?"),
        ("rank", "<i8"),
        ("checksum", "<u4"),
    ]
)
_PACKED_SCHEMA = "shard int, records binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"
_BYTES_PER_ROW = 64
# Each task processes one shard, or several sequentially if the shard count exceeds this limit.
_MAX_TASKS = 100_000
# One step of the MINSTD generator distributes ids across shards and gives identical results in Spark and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48_271

RecordPredicate = Callable[[np.ndarray], np.ndarray]


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every window of `window_words` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by doc_id, then by start
    position, and are matched against the original text, before any removal. Returns one row per input row with
    doc_id, n_words, n_removed, the `removed` spans (start, end) as zero-based word offsets, and the remaining words
    as `text`, joined by single spaces.

    Null text has no words. Duplicate rows count as one document and each gets the same result. Different texts
    sharing an id are ordered by checksum, and null ids sort last. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    input_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    row_bytes = zeroifnull(octet_length("text")) + _BYTES_PER_ROW
    total_bytes, ids_are_unique = docs.agg(
        F.sum(row_bytes), count_distinct("doc_id") == count("*")
    ).first()
    search = _Search(
        window_words,
        math.ceil((total_bytes or 1) / shard_bytes),
        arrow_schema(_RESULT_SCHEMA),
    )
    # The checksum only distinguishes texts that share an id. If ids are unique, use a constant, which compresses well.
    checksum = lit(0).cast("long") if ids_are_unique else crc32("text")
    input_df = input_df.withColumns(
        {"rank": coalesce("doc_id", lit(2**63 - 1)), "checksum": checksum}
    )
    partition_hash = (
        pmod(col("rank").bitwiseXOR(col("checksum")), _MODULUS) * _MULTIPLIER % _MODULUS
    )
    sharded_df = input_df.withColumn(
        "shard", (partition_hash % search.shards).cast("int")
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(search.shards, _MAX_TASKS), "shard").groupBy(
            "shard"
        )

    def cogroup_with_matches(records_df: DataFrame, predicate: RecordPredicate):
        """Cogroup each document shard with its spans that match `predicate`. All calls reuse one text shuffle."""
        matches_df = group_by_shard(records_df).applyInArrow(
            lambda packed: search.reply(packed, predicate), _PACKED_SCHEMA
        )
        return group_by_shard(sharded_df).cogroup(group_by_shard(matches_df))

    candidates = cogroup_with_matches(
        group_by_shard(sharded_df).applyInArrow(
            lambda shard: search.send_anchors(shard), _PACKED_SCHEMA
        ),
        _has_duplicate_key,
    )
    windows_df = candidates.applyInArrow(
        lambda shard, spans: search.send_windows(shard, spans), _PACKED_SCHEMA
    )
    return cogroup_with_matches(windows_df, _has_earlier_occurrence).applyInArrow(
        lambda shard, spans: search.remove(shard, spans), _RESULT_SCHEMA
    )


def _has_duplicate_key(records: np.ndarray) -> np.ndarray:
    """Return a mask of records whose key occurs more than once. `records` must be sorted by key."""
    _, counts = find_runs(records["key"])
    return np.repeat(counts > 1, counts)


def _has_earlier_occurrence(records: np.ndarray) -> np.ndarray:
    """Return a mask of records whose key also occurs earlier in the corpus. `records` must be sorted by key."""
    run_starts, counts = find_runs(records["key"])
    is_later = np.zeros(len(records), bool)
    for field in ("rank", "checksum", "start"):
        values = np.where(is_later, np.iinfo(records[field].dtype).max, records[field])
        is_later |= values > np.repeat(np.minimum.reduceat(values, run_starts), counts)
    return is_later


def _document_keys(ranks: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return combine_hashes(ranks.astype(np.uint64), checksums)


def _merge_adjacent_windows(records: np.ndarray) -> np.ndarray:
    """Merge adjacent windows into spans sorted by document key, with `key` cleared and `settled` set."""
    doc_keys = _document_keys(records["rank"], records["checksum"])
    order = np.lexsort((records["start"], doc_keys))
    records = records.take(order)
    is_span_start = run_start_mask(doc_keys[order])
    is_span_start[1:] |= (
        records["start"][1:] != (records["start"] + records["count"])[:-1]
    )
    merged = records[is_span_start]
    merged["count"] = np.add.reduceat(records["count"], np.flatnonzero(is_span_start))
    merged["key"], merged["settled"] = 0, True
    return merged


def _pack_records(records: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    order = np.argsort(shard_ids, kind="stable")
    run_starts, counts = find_runs(shard_ids[order])
    packed = binary_array(records.take(order), counts_to_offsets(counts)).cast(
        pa.binary()
    )
    return pa.table(
        {"shard": shard_ids[order[run_starts]].astype(np.int32), "records": packed}
    )


def _unpack_records(packed: pa.Table) -> np.ndarray:
    return get_binary_buffers(packed["records"].combine_chunks())[0].view(_RECORD_DTYPE)


class _DocumentSlice:
    """A batch of tokenized documents."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.words = Words.of(rows["text"], NON_SPACE)
        self.ranks = rows["rank"].to_numpy()
        self.checksums = rows["checksum"].to_numpy()

    def records(
        self, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        doc_indices = self.words.owners()[starts]
        records = np.zeros(len(keys), _RECORD_DTYPE)
        records["key"], records["start"], records["count"] = (
            keys,
            starts - self.words.offsets[doc_indices],
            counts,
        )
        records["rank"], records["checksum"] = (
            self.ranks[doc_indices],
            self.checksums[doc_indices],
        )
        return records


def _iter_slices(shard: pa.Table) -> Iterator[_DocumentSlice]:
    return (
        _DocumentSlice(batch[rows])
        for batch in shard.to_batches()
        for rows in text_slices(batch["text"])
    )


def _iter_slices_with_spans(
    shard: pa.Table, packed: pa.Table
) -> Iterator[tuple[_DocumentSlice, np.ndarray, np.ndarray]]:
    """Yield each slice of a shard with the starting word indices and window counts of its spans in `packed`."""
    spans = _merge_adjacent_windows(_unpack_records(packed))
    span_doc_keys = _document_keys(spans["rank"], spans["checksum"])
    for doc_slice in _iter_slices(shard):
        slice_doc_keys = _document_keys(doc_slice.ranks, doc_slice.checksums)
        starts = np.searchsorted(span_doc_keys, slice_doc_keys)
        ends = np.searchsorted(span_doc_keys, slice_doc_keys, "right")
        slice_spans = spans.take(ranges(starts, ends - starts))
        yield doc_slice, np.repeat(
            doc_slice.words.offsets[:-1], ends - starts
        ) + slice_spans["start"], slice_spans["count"]


@dataclass(frozen=True)
class _Search:
    """Executor-side deduplication steps. Documents, anchors and windows are hash-partitioned into `shards` shards."""

    width: int
    shards: int
    result_schema: pa.Schema

    def send_anchors(self, shard: pa.Table) -> pa.Table:
        records = np.concatenate(
            [
                doc_slice.records(
                    *find_anchors(
                        doc_slice.words.hashes(),
                        doc_slice.words.window_starts(self.width),
                        self.width,
                    )
                )
                for doc_slice in _iter_slices(shard)
            ]
        )
        return self._send(records, records["key"], _has_duplicate_key)

    def send_windows(self, shard: pa.Table, candidates: pa.Table) -> pa.Table:
        """Partition candidate windows by a second, independent hash, so keys need only be unique within a shard."""
        records, partition_hashes = [], []
        for doc_slice, span_starts, counts in _iter_slices_with_spans(
            shard, candidates
        ):
            starts = ranges(span_starts, counts)
            hashes = doc_slice.words.hashes()
            records.append(
                doc_slice.records(phrase_hashes(hashes, starts, self.width), starts, 1)
            )
            partition_hashes.append(phrase_hashes(mix64(hashes), starts, self.width))
        return self._send(
            np.concatenate(records),
            np.concatenate(partition_hashes),
            _has_earlier_occurrence,
        )

    def _send(
        self,
        records: np.ndarray,
        partition_hashes: np.ndarray,
        predicate: RecordPredicate,
    ) -> pa.Table:
        """Route each key's earliest record to the key's shard, and known duplicates to their document's shard."""
        order = np.argsort(records["key"])
        sorted_records = records.take(order)
        records["settled"][order] = predicate(sorted_records)
        earliest = np.flatnonzero(~_has_earlier_occurrence(sorted_records))
        is_representative = np.zeros(len(records), bool)
        is_representative[
            order[earliest[run_start_mask(sorted_records["key"][earliest])]]
        ] = True
        local_duplicates = _merge_adjacent_windows(
            records[records["settled"] & ~is_representative]
        )
        shard_ids = np.append(
            (partition_hashes[is_representative] % self.shards).astype(np.int64),
            self._home(local_duplicates),
        )
        return _pack_records(
            np.append(records[is_representative], local_duplicates), shard_ids
        )

    def _home(self, records: np.ndarray) -> np.ndarray:
        """Return the shard id of each record's document."""
        return (
            (records["rank"] ^ records["checksum"])
            % _MODULUS
            * _MULTIPLIER
            % _MODULUS
            % self.shards
        )

    def reply(self, packed: pa.Table, predicate: RecordPredicate) -> pa.Table:
        records = _unpack_records(packed)
        records = records.take(np.argsort(records["key"]))
        matches = _merge_adjacent_windows(
            records[records["settled"] | predicate(records)]
        )
        return _pack_records(matches, self._home(matches))

    def remove(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        results = []
        for doc_slice, span_starts, counts in _iter_slices_with_spans(
            shard, duplicates
        ):
            words = doc_slice.words
            doc_indices = doc_slice.words.owners()
            n_docs = len(doc_slice.rows)
            is_removed = span_coverage_mask(
                span_starts, span_starts + counts - 1 + self.width, len(words)
            )
            starts, lengths = find_runs(doc_indices, is_removed)
            starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
            relative_starts = starts - words.offsets[doc_indices[starts]]
            spans = list_array(
                struct_array(start=relative_starts, end=relative_starts + lengths),
                doc_indices[starts],
                n_docs,
            )
            n_removed = np.bincount(doc_indices[is_removed], minlength=n_docs)
            columns = [
                doc_slice.rows["doc_id"],
                words.counts,
                n_removed,
                spans,
                words.joined(~is_removed),
            ]
            results.append(
                pa.record_batch(columns, names=self.result_schema.names).cast(
                    self.result_schema
                )
            )
        return pa.Table.from_batches(results, self.result_schema)
