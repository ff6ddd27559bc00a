"""Detect benchmark contamination in training documents using suffix arrays, and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it for every
benchmark suffix. The corpus is never shuffled: the benchmark is sent to it in size-bounded blocks, one scan each.
Only the first block is shipped in the task closure; the rest stay in Spark, and a task loads one at a time.
Words are compared exactly, not by hash. A word is a run of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    md5,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import (
    span_coverage_mask,
    list_array,
    counts_to_parent_indices,
    split_by_weight,
    ranges,
    run_start_mask,
    struct_array,
)
from tillwise.llm.batches import (
    arrow_schema,
    apply_text_udf,
    text_slices,
    sanitize_text,
)
from tillwise.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from tillwise.llm.words import ALPHANUMERIC, Words
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.workspace import materialize

MIN_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_OCCURRENCES_PER_BATCH = 1 << 19
_MATCH_RESULT_SCHEMA = """struct<
    n_words: bigint, hit_words: array<int>,
    matches: array<struct<item_id: string, item_start: int, start: int, length: int>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the passages of `benchmark` (item_id, text) that occur in each row of `docs` (doc_id, text).

    A match is at least `min_words` consecutive words of an item, or all words of a shorter item. Returns, for
    every input row, including duplicates and rows with a null id:

    - `doc_id` and `n_words`;
    - `hit_words`: the zero-based positions of all words covered by a match;
    - `matches`: the longest match per matched item (earliest on ties) as `item_id` cast to string,
      `item_start`, `start` in the document and `length`. Offsets and lengths are in words.

    Null texts and texts with no words never match. Items are deduplicated, and an item with a null
    id is matched normally. Other columns are ignored.
    """
    first_block_result, remaining_blocks = _build_benchmark_blocks(
        benchmark, min_words, block_bytes
    )
    if remaining_blocks is None:
        return _scan_documents(docs, first_block_result).drop("digest")
    array_cols = ("hit_words", "matches")
    extra_matches = _find_block_matches(docs, remaining_blocks, min_words).groupBy(
        "digest"
    )
    extra_matches = extra_matches.agg(
        *[collect_set(name).alias(f"more_{name}") for name in array_cols]
    )
    merged_cols = [
        array_union(name, coalesce(flatten(f"more_{name}"), name))
        for name in array_cols
    ]
    return (
        _scan_documents(docs, first_block_result)
        .join(extra_matches, "digest", "left")
        .select(
            "doc_id",
            "n_words",
            *[
                array_sort(column).alias(name)
                for name, column in zip(array_cols, merged_cols)
            ],
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, preserving all columns."""
    first_block_result, remaining_blocks = _build_benchmark_blocks(
        benchmark, min_words, block_bytes
    )
    filtered_docs = docs.filter(size(first_block_result["matches"]) == 0)
    if remaining_blocks is None:
        return filtered_docs
    contaminated = broadcast_if_small(
        _find_block_matches(docs, remaining_blocks, min_words)
        .select("digest")
        .distinct()
    )
    return filtered_docs.join(
        contaminated, md5(sanitize_text()) == contaminated["digest"], "left_anti"
    )


def _scan_documents(docs: DataFrame, result_col: Column) -> DataFrame:
    """Return each document's search result, with a text digest as the join key across searches."""
    results = docs.select(
        "doc_id", md5(sanitize_text()).alias("digest"), result_col.alias("found")
    )
    return results.select("doc_id", "digest", "found.*")


def _find_block_matches(
    docs: DataFrame, blocks: DataFrame, min_words: int
) -> DataFrame:
    """Return the text digest and search result for each (text, block) pair that has a match."""
    shard_ddl = "shard array<struct<digest: string, text: string>>"
    output_ddl = f"digest string, found {_MATCH_RESULT_SCHEMA}"
    shard_schema = arrow_schema(shard_ddl)
    output_schema = arrow_schema(output_ddl)

    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SHARD_BYTES):
                shard = batch[row_slice].to_struct_array()
                yield pa.record_batch(
                    {"shard": pa.ListArray.from_arrays([0, len(shard)], shard)}
                ).cast(shard_schema)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_block_id = suffix_index = None
        for batch in batches:
            for shard, block_id, items in zip(
                batch["shard"], batch["block"].to_pylist(), batch["items"]
            ):
                if block_id != cached_block_id:
                    cached_block_id = block_id
                    suffix_index = _BenchmarkSuffixIndex(
                        pa.Table.from_struct_array(items.values), min_words
                    )
                digests, texts = shard.values.flatten()
                results = suffix_index.search(texts)
                has_match = pc.greater(results.field("matches").value_lengths(), 0)
                yield pa.record_batch({"digest": digests, "found": results}).cast(
                    output_schema
                ).filter(has_match)

    texts = docs.select(
        md5(sanitize_text()).alias("digest"), sanitize_text().alias("text")
    )
    # The hint forces a Cartesian product of existing partitions; a broadcast would collect all blocks in one process.
    pairs = texts.mapInArrow(split_into_shards, shard_ddl).crossJoin(
        blocks.hint("shuffle_replicate_nl")
    )
    return pairs.mapInArrow(search_shards, output_ddl).select("digest", "found.*")


def _build_benchmark_blocks(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> tuple[Column, DataFrame | None]:
    """Return a column matching `text` against the first block, and any other blocks (one row and partition each)."""
    if min_words < 1:
        raise ValueError("a match needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), num_blocks).cast("int")
    search_fn = _BenchmarkSuffixIndex(
        items.filter(block_id == 0).toArrow(), min_words
    ).search
    first_block_result = apply_text_udf(
        search_fn, _MATCH_RESULT_SCHEMA, max_bytes=SHARD_BYTES
    )
    if num_blocks == 1:
        return first_block_result, None
    remaining_blocks = items.filter(block_id > 0).groupBy(block_id.alias("block"))
    remaining_blocks = remaining_blocks.agg(
        collect_list(struct("item_id", "text")).alias("items")
    )
    return first_block_result, materialize(
        remaining_blocks.repartitionById(num_blocks - 1, col("block") - 1)
    )


class _TokenizedTexts:
    """A flat array of token ids, with a separator token after each text and for each out-of-vocabulary word."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        self.counts = words.counts
        self.starts = words.offsets[:-1] + np.arange(len(self.counts))
        self.owners = counts_to_parent_indices(self.counts + 1)
        self.values = np.full(len(self.owners), SEPARATOR_TOKEN, np.int32)
        vocab_indices = pc.index_in(words.spellings(), value_set=vocabulary).fill_null(
            SEPARATOR_TOKEN - 1
        )
        self.values[ranges(self.starts, self.counts)] = vocab_indices.to_numpy() + 1

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.starts[self.owners[positions]]


class _BenchmarkSuffixIndex:
    """Index of the suffixes in one benchmark block that are long enough to start a match."""

    def __init__(self, items: pa.Table, min_words: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.spellings().unique()
        self.items = _TokenizedTexts(words, self.vocabulary)
        min_lengths = np.minimum(words.counts, min_words)
        suffix_counts = np.where(min_lengths > 0, words.counts - min_lengths + 1, 0)
        self.starts = ranges(self.items.starts, suffix_counts)
        self.needed = np.repeat(min_lengths, suffix_counts)

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Find benchmark matches in one shard of training texts."""
        shard = _TokenizedTexts(
            Words.of(pc.ascii_lower(texts), ALPHANUMERIC), self.vocabulary
        )
        suffix_array = SuffixArray(shard.values)
        low, high = suffix_array.find(self.items.values, self.starts, self.needed)
        occurrences = high - low
        hit_mask = np.zeros(len(shard.values), bool)
        longest_matches = np.zeros((3, 0), np.int64)
        for chunk in split_by_weight(occurrences, _OCCURRENCES_PER_BATCH):
            item_pos = np.repeat(self.starts[chunk], occurrences[chunk])
            matches = self._whole_matches(
                shard,
                suffix_array.order[ranges(low[chunk], occurrences[chunk])],
                item_pos,
            )
            hit_mask |= span_coverage_mask(
                matches[0], matches[0] + matches[2], len(hit_mask)
            )
            longest_matches = self._longest_per_item(
                shard, np.hstack([longest_matches, matches])
            )

        shard_pos, item_pos, lengths = longest_matches
        matches = struct_array(
            item_id=self.item_ids.take(self.items.owners[item_pos]),
            item_start=self.items.within_text(item_pos),
            start=shard.within_text(shard_pos),
            length=lengths,
        )
        hit_positions = np.flatnonzero(hit_mask)
        return struct_array(
            n_words=shard.counts,
            hit_words=list_array(
                shard.within_text(hit_positions),
                shard.owners[hit_positions],
                len(texts),
            ),
            matches=list_array(matches, shard.owners[shard_pos], len(texts)),
        )

    def _whole_matches(
        self, shard: _TokenizedTexts, shard_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Return the maximal matches starting at these occurrences as (shard position, item position, length) rows."""

        def tokens_match(shard_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
            tokens = self.items.values[item_idx]
            return (tokens == shard.values[shard_idx]) & (tokens != SEPARATOR_TOKEN)

        is_match_start = ~tokens_match(shard_pos - 1, item_pos - 1)
        shard_pos = shard_pos[is_match_start]
        item_pos = item_pos[is_match_start]
        lengths = np.zeros(len(shard_pos), np.int64)
        active = np.arange(len(shard_pos))
        while len(active):
            lengths[active] += 1
            active = active[
                tokens_match(
                    shard_pos[active] + lengths[active],
                    item_pos[active] + lengths[active],
                )
            ]
        return np.stack([shard_pos, item_pos, lengths])

    def _longest_per_item(
        self, shard: _TokenizedTexts, matches: np.ndarray
    ) -> np.ndarray:
        shard_pos, item_pos, lengths = matches
        text_idx = shard.owners[shard_pos]
        item_idx = self.items.owners[item_pos]
        order = np.lexsort((item_pos, shard_pos, -lengths, item_idx, text_idx))
        return matches[:, order[run_start_mask(text_idx[order], item_idx[order])]]
