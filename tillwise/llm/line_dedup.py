"""Remove lines that occur in many documents, using a sharded minimal perfect hash index.

Lines are normalized by stripping surrounding ASCII whitespace and lowercasing A-Z. Only the 128-bit hashes of the
normalized lines are shuffled to compute document frequencies. Each shard stores a fingerprint array and a count
array indexed by its perfect hash, about 12.4 bytes per line. Probing these arrays avoids joining on line text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillwise.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    run_start_mask,
    find_runs,
    struct_array,
)
from tillwise.llm.batches import apply_text_udf, text_slices, sanitize_text
from tillwise.llm.perfect_hash import PerfectHash
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.workspace import materialize

MIN_DOCUMENTS = 10
SHARD_LINES = 1 << 18
MAX_BROADCAST_LINES = 1 << 22
PROBES_PER_TASK = 1 << 20

_SHARD_SCHEMA = (
    "shard bigint, level_words binary, bits binary, fingerprints binary, counts binary"
)
_RESULT_SCHEMA = "struct<n_lines: bigint, n_dropped: bigint, text: string>"


class _LineBatch:
    """A batch of texts split into a flat list of lines."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.counts = np.array([text.count(b"\n") + 1 for text in encoded])
        self.owners, self.offsets = counts_to_parent_indices(
            self.counts
        ), counts_to_offsets(self.counts)
        self.lines = b"\n".join(encoded).split(b"\n")

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of non-blank lines and their 128-bit hashes as pairs of uint64 values."""
        digests = b"".join(
            [xxh3_128_digest(line.strip().lower()) for line in self.lines]
        )
        keys = np.frombuffer(digests, "<u8").reshape(-1, 2)
        non_blank_indices = np.flatnonzero(
            (keys != np.frombuffer(xxh3_128_digest(b""), "<u8")).any(axis=1)
        )
        return non_blank_indices, keys[non_blank_indices]

    def without(self, dropped: np.ndarray) -> pa.StructArray:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[dropped] = False
        keep_flags = keep_mask.tolist()
        bounds = pairwise(self.offsets.tolist())
        texts = [
            b"\n".join(compress(self.lines[start:end], keep_flags[start:end]))
            for start, end in bounds
        ]
        n_dropped = np.bincount(self.owners[dropped], minlength=len(texts))
        return struct_array(
            n_lines=self.counts, n_dropped=n_dropped, text=pa.array(texts, pa.binary())
        )


def _key_columns(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"high": keys[:, 0].astype(np.int64), "low": keys[:, 1].astype(np.int64)}


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


class _IndexShard:
    """An index shard, stored as one row. A hash's high half selects the shard and its low half is the fingerprint."""

    def __init__(self, row: dict):
        self.hash = PerfectHash(
            np.frombuffer(row["level_words"], "<i8"), np.frombuffer(row["bits"], "<u8")
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4")

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        keys = _extract_keys(lines)
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        arrays = {
            "level_words": perfect_hash.level_words,
            "bits": perfect_hash.bits,
            "fingerprints": keys[slot_order, 1].astype("<u8"),
            "counts": np.minimum(
                lines["documents"].to_numpy()[slot_order], np.iinfo(np.uint32).max
            ).astype("<u4"),
        }
        return pa.table(
            {
                "shard": lines["shard"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """Return the document frequency of each key, or 0 if it is not in the index."""
        slots = self.hash.slots(keys)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == keys[:, 1]),
            self.counts[slots],
            0,
        )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per line hash for each slice of texts."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], 4 << 20):
            lines = _LineBatch(batch["text"][row_slice])
            line_indices, keys = lines.keys()
            order = np.lexsort(keys.T)
            keys = keys[order][
                run_start_mask(*keys[order].T, lines.owners[line_indices][order])
            ]
            run_starts, doc_counts = find_runs(*keys.T)
            yield pa.record_batch(
                {**_key_columns(keys[run_starts]), "documents": doc_counts}
            )


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the `n_lines` lines found in at least `min_documents` documents, one row per shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_documents: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        shard_lines: int = SHARD_LINES,
    ) -> "LineIndex":
        """Build an index from all rows of `docs` (text), reusable on any table at the same or a higher threshold."""
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(
            _count_documents, "high bigint, low bigint, documents bigint"
        )
        doc_counts = partial_counts.groupBy("high", "low").agg(
            F.sum("documents").alias("documents")
        )
        frequent_lines = materialize(
            doc_counts.filter(col("documents") >= min_documents)
        )
        n_lines = frequent_lines.count()
        n_shards = max(1, math.ceil(n_lines / shard_lines))
        by_shard = frequent_lines.withColumn("shard", pmod("high", n_shards)).groupBy(
            "shard"
        )
        return cls(
            materialize(by_shard.applyInArrow(_IndexShard.build, _SHARD_SCHEMA)),
            n_shards,
            n_lines,
            min_documents,
        )


def deduplicate_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int | None = None,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove frequent lines from `docs` (doc_id, text) and return doc_id, n_lines, n_dropped and the cleaned text.

    Texts are split on line feeds. Every occurrence of a line is removed if its document frequency in `index` is at
    least `min_documents`, which defaults to the index's threshold. Blank lines are always kept, and a null or empty
    text counts as one blank line. Each row is treated as a separate document, including duplicate rows and rows
    with a null id. Other columns are ignored.

    An index of up to `max_broadcast_lines` lines is broadcast. For a larger index, probes are shuffled to its shards.
    """
    rows, cleaned = _prepare_deduplication(
        docs, index, min_documents, max_broadcast_lines
    )
    return rows.select("doc.doc_id", cleaned.alias("cleaned")).select(
        "doc_id", "cleaned.*"
    )


def drop_duplicate_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int | None = None,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Clean `text` as in `deduplicate_lines`, preserving all rows and columns of `docs`. Null texts stay null."""
    rows, cleaned = _prepare_deduplication(
        docs, index, min_documents, max_broadcast_lines
    )
    cleaned_text = when(col("text").isNotNull(), cleaned["text"])
    return rows.select(col("doc").withField("text", cleaned_text).alias("doc")).select(
        "doc.*"
    )


def _prepare_deduplication(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int | None,
    max_broadcast_lines: int,
) -> tuple[DataFrame, Column]:
    """Return the input rows wrapped in a `doc` struct, and a column expression that removes their frequent lines."""
    threshold = index.min_documents if min_documents is None else min_documents
    if threshold < max(index.min_documents, 1):
        raise ValueError(
            f"the index holds only lines of at least {max(index.min_documents, 1)} documents"
        )
    rows = docs.select(struct("*").alias("doc"), "text")
    probe_index = (
        _probe_broadcast_index
        if index.n_lines <= max_broadcast_lines
        else _probe_sharded_index
    )
    return probe_index(rows, index, threshold)


def _probe_broadcast_index(
    rows: DataFrame, index: LineIndex, threshold: int
) -> tuple[DataFrame, Column]:
    shards = {
        row["shard"]: _IndexShard(row) for row in index.shards.toArrow().to_pylist()
    }
    n_shards = index.n_shards

    def clean_texts(texts: pa.Array) -> pa.StructArray:
        lines = _LineBatch(texts)
        line_indices, keys = lines.keys()
        shard_ids = keys[:, 0].astype(np.int64) % n_shards
        doc_counts = np.zeros(len(keys), np.int64)
        for shard_id, shard in shards.items():
            doc_counts[shard_ids == shard_id] = shard.documents(
                keys[shard_ids == shard_id]
            )
        return lines.without(line_indices[doc_counts >= threshold])

    return rows, apply_text_udf(clean_texts, _RESULT_SCHEMA)


def _probe_sharded_index(
    rows: DataFrame, index: LineIndex, threshold: int
) -> tuple[DataFrame, Column]:
    def build_probes(texts: pa.Array) -> pa.ListArray:
        lines = _LineBatch(texts)
        line_idx, keys = lines.keys()
        doc_idx = lines.owners[line_idx]
        return list_array(
            struct_array(line=line_idx - lines.offsets[doc_idx], **_key_columns(keys)),
            doc_idx,
            len(texts),
        )

    def find_frequent_lines(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard_probes) or not len(shard):
            return shard_probes.select(["sender", "line"]).slice(0, 0)
        doc_counts = _IndexShard(shard.to_pylist()[0]).documents(
            _extract_keys(shard_probes)
        )
        return shard_probes.select(["sender", "line"]).filter(doc_counts >= threshold)

    def clean_texts(texts: pa.Array, dropped: pa.ListArray) -> pa.StructArray:
        lines = _LineBatch(texts)
        doc_offsets = np.repeat(
            lines.offsets[:-1], dropped.value_lengths().fill_null(0).to_numpy()
        )
        return lines.without(doc_offsets + dropped.flatten().to_numpy())

    rows = rows.withColumn(
        "sender", unhex(md5(concat_ws(" ", "doc.doc_id", md5(sanitize_text()))))
    )
    probes_col = apply_text_udf(
        build_probes, "array<struct<line: int, high: bigint, low: bigint>>"
    ).alias("probes")
    probes = materialize(rows.select("sender", probes_col)).select(
        "sender", inline("probes")
    )
    probes = probes.withColumn("shard", pmod("high", index.n_shards))

    # Very common lines cause skew, so salt the probes and replicate each shard across as many tasks as its load needs.
    salt_counts = broadcast_if_small(
        probes.groupBy("shard").agg(ceil(count("*") / PROBES_PER_TASK).alias("parts"))
    )
    salted = probes.join(salt_counts, "shard").withColumn(
        "part", pmod(xxhash64("sender", "line"), col("parts"))
    )
    replicas = index.shards.join(salt_counts.toDF("shard", "copies"), "shard")
    replicas = replicas.withColumn(
        "part", explode(sequence(lit(0).cast("long"), col("copies") - 1))
    )
    cogrouped = salted.groupBy("shard", "part").cogroup(
        replicas.groupBy("shard", "part")
    )
    frequent_lines = cogrouped.applyInArrow(
        find_frequent_lines, "sender binary, line int"
    )
    lines_to_drop = frequent_lines.groupBy("sender").agg(
        collect_set("line").alias("dropped")
    )
    return rows.join(lines_to_drop, "sender", "left"), apply_text_udf(
        clean_texts, _RESULT_SCHEMA, "dropped"
    )
