"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import sizes_to_bounds, bounds_to_row_indices
from tallyhouse.llm.tasks import columns_except, store

_PLACEMENT_SCHEMA = StructType().add("sequence_id", "long").add("offset", "long")


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 4096, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing the pieces contiguously into few sequences.

    Every piece must have a `length` from 1 to `max_tokens`; otherwise a ValueError is raised. Input columns are
    preserved unless the two new ones overwrite them. Duplicate rows are all packed; empty input gives empty output.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, regardless of source or length, and each
    shard is packed in its own task. The overhead is one partially filled sequence per shard, out of thousands.
    """
    piece = F.struct(*columns_except(pieces, _PLACEMENT_SCHEMA.names)).alias("piece")
    # Materialise the generated ids so that a retried task packs its shard identically.
    indexed_df = store(
        pieces.select(F.monotonically_increasing_id().alias("number"), "length", piece)
    )
    total, n_valid = indexed_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, max_tokens))
    ).first()
    if n_valid < total:
        raise ValueError(
            f"{total - n_valid} pieces have no length from 1 to {max_tokens}"
        )
    n_shards = max(1, math.ceil(total / shard_pieces))

    def pack_shard(table: pa.Table) -> pa.Table:
        bin_ids, offsets = assign_bins(
            table["length"].to_numpy(), table["number"].to_numpy(), max_tokens
        )
        sequence_ids = bin_ids * n_shards + table["shard"][0].as_py()
        return pa.table(
            {"piece": table["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shard_id = F.pmod(F.xxhash64("number"), F.lit(n_shards)).cast("int")
    sharded_df = indexed_df.withColumn("shard", shard_id).repartitionById(
        n_shards, "shard"
    )
    schema = StructType([indexed_df.schema["piece"], *_PLACEMENT_SCHEMA])
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("piece.*", *_PLACEMENT_SCHEMA.names)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: its token `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def assign_bins(
    lengths: np.ndarray, tie_breakers: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin."""
    bins = list(best_two_fit(lengths, capacity))
    slot_lengths = np.concatenate(bins)
    bounds = sizes_to_bounds(np.array([len(items) for items in bins]))
    bin_ids = bounds_to_row_indices(bounds)
    offsets = sizes_to_bounds(slot_lengths)
    # Items of equal length are interchangeable, so assign the n-th one to the n-th slot of that length.
    item_slots = np.empty(len(lengths), np.int64)
    item_slots[np.lexsort((tie_breakers, lengths))] = np.argsort(
        slot_lengths, kind="stable"
    )
    return bin_ids[item_slots], (offsets[:-1] - offsets[bounds[bin_ids]])[item_slots]


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield the item lengths in each bin.

    Each bin is filled greedily with the longest item that fits. Then, while capacity remains, its shortest item
    is swapped for the best-fitting pair of unpacked items, provided that this reduces the unused capacity.
    """
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked:
        items, remaining = [], capacity
        while length := unpacked.longest(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        while remaining and sum(
            pair := unpacked.best_pair(remaining + min(items))
        ) > min(items):
            shortest = min(items)
            items.remove(shortest)
            items += map(unpacked.take, pair)
            unpacked.put(shortest)
            remaining = capacity - sum(items)
        yield items


class _UnpackedItems:
    """A multiset of the lengths of items not yet packed."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def longest(self, capacity: int) -> int:
        """Return the largest length that fits in `capacity`, or 0 if none does."""
        index = bisect_right(self._lengths, capacity)
        return self._lengths[index - 1] if index else 0

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits, or `()`. On ties, save short items for later."""
        lengths = np.flatnonzero(self._counts[:capacity])
        shorter = lengths[: np.searchsorted(lengths, capacity // 2, "right")][::-1]
        longer = lengths[np.searchsorted(lengths, capacity - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        return (
            (int(shorter[sums.argmax()]), int(longer[sums.argmax()]))
            if sums.any()
            else ()
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return length

    def put(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1
