"""Pack documents into fixed-length training sequences without splitting any document that fits in one sequence.

Chunk lengths are hash-partitioned into shards of bounded size, and each shard is packed by bin completion.
Underfilled sequences are then repartitioned by sequence id, so those from different shards can be repacked
together. The token data stays in a checkpoint and is shuffled only once, when it is joined to the final placements.
"""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tillwise.llm.arrays import counts_to_offsets, counts_to_parent_indices
from tillwise.llm.bin_completion import Bin, solve_bin_completion
from tillwise.llm.tokens import MAX_SEQUENCE_LENGTH
from tillwise.sources.workspace import materialize

CHUNKS_PER_SHARD = 4096
STEPS_PER_SHARD = 300_000
NUM_PASSES = 3

_PLACEMENT_SCHEMA = (
    "serial bigint, length bigint, sequence_id bigint, offset bigint, filled bigint"
)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_pieces: int = CHUNKS_PER_SHARD,
    steps_per_shard: int = STEPS_PER_SHARD,
    n_passes: int = NUM_PASSES,
) -> DataFrame:
    """Pack `chunks` contiguously by `length`, assigning each row a `sequence_id` and an `offset` in that sequence.

    Every row, including duplicates, is placed once and keeps its columns; existing `sequence_id` and `offset`
    columns are replaced. Raises ValueError if a length is null or outside 1 to `capacity`. `steps_per_shard` and
    `n_passes` only limit the search for fewer sequences: no shard is packed worse than by best-fit decreasing.
    """
    indexed = chunks.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    indexed = materialize(indexed.withColumn("serial", monotonically_increasing_id()))
    length = col("piece.length").cast("long").alias("length")
    null_id = lit(None).cast("long").alias("sequence_id")
    pending = indexed.select("serial", length, null_id)
    n_chunks, n_valid = pending.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces are not 1 to {capacity} tokens long"
        )

    finalized = []
    for pass_idx in range(n_passes):
        n_shards = max(1, math.ceil(n_chunks / shard_pieces))
        shard = (
            pmod(xxhash64("sequence_id" if pass_idx else "serial"), n_shards)
            .cast("int")
            .alias("shard")
        )
        sharded = pending.select(
            "serial", "length", "sequence_id", shard
        ).repartitionById(n_shards, "shard")
        placements = materialize(
            sharded.groupBy("shard").applyInArrow(
                lambda rows: _pack_shard(
                    rows, capacity, steps_per_shard, pass_idx, n_passes, n_shards
                ),
                _PLACEMENT_SCHEMA,
            )
        )
        if n_shards == 1 or pass_idx == n_passes - 1:
            finalized.append(placements)
            break
        finalized.append(placements.filter(col("filled") == capacity))
        pending = placements.filter(col("filled") < capacity)
        n_chunks = pending.count()
    return indexed.join(reduce(DataFrame.union, finalized), "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed chunks from `tokenize_documents` into sequences, without padding.

    Returns sequence_id, token_ids (little-endian unsigned 32-bit integers) and the ordered `segments`. Each segment
    has offset, length, doc_id and piece, from which attention masks can be derived.
    """
    fields = ("offset", "length", "doc_id", "piece")
    grouped = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct(*fields, "token_ids"))).alias("all")
    )
    return grouped.select(
        "sequence_id",
        aggregate(
            "all", lit(b""), lambda acc, chunk: concat(acc, chunk["token_ids"])
        ).alias("token_ids"),
        transform("all", lambda chunk: chunk.dropFields("token_ids")).alias("segments"),
    )


def _pack_shard(
    rows: pa.Table,
    capacity: int,
    max_steps: int,
    pass_idx: int,
    n_passes: int,
    n_shards: int,
) -> pa.Table:
    """Pack the rows of one shard. Sequence ids are interleaved across passes and shards to keep them unique."""
    rows = rows.sort_by([("length", "ascending"), ("serial", "ascending")])
    lengths = rows["length"].to_numpy()
    bins = solve_bin_completion(
        lengths.tolist(), capacity, max_steps, _current_bins(rows, lengths)
    )
    counts = np.array([len(contents) for contents in bins])
    slot_lengths = np.concatenate(bins)
    bin_idx = counts_to_parent_indices(counts)
    bounds = counts_to_offsets(counts)
    token_offsets = counts_to_offsets(slot_lengths)
    # Rows of equal length are interchangeable, so assign the n-th shortest row to the n-th shortest slot.
    row_idx = np.argsort(np.argsort(slot_lengths, kind="stable"))
    return pa.table(
        {
            "serial": rows["serial"].take(row_idx),
            "length": slot_lengths,
            "sequence_id": (bin_idx * n_shards + rows["shard"][0].as_py()) * n_passes
            + pass_idx,
            "offset": token_offsets[:-1] - token_offsets[bounds[bin_idx]],
            "filled": np.diff(token_offsets[bounds])[bin_idx],
        }
    )


def _current_bins(rows: pa.Table, lengths: np.ndarray) -> list[Bin] | None:
    """Return the bins from the previous pass, or None if the rows have not been packed yet."""
    if rows["sequence_id"].null_count:
        return None
    bins = defaultdict(list)
    for sequence_id, length in zip(rows["sequence_id"].to_pylist(), lengths.tolist()):
        bins[sequence_id].append(length)
    return sorted(tuple(sorted(contents, reverse=True)) for contents in bins.values())
