"""The DC3 difference-cover suffix sort (Kärkkäinen and Sanders, 2003), implemented as recursive Spark stages.

Each level sorts the triples at positions 1 and 2 modulo 3, assigns them lexicographic names, recurses on the strings of
names, and merges in the remaining suffixes. Both sorts in a level cover all text blocks and take two shuffles: entries
are range-partitioned by sampled bounds, then their names or ranks are shuffled back to the blocks. Entries are packed
into one binary value per block and range. Each message also records how many of its block's entries went to earlier
ranges, so a range can compute its starting rank without a separate counting pass.

Each block's names form an independent string, so no level needs symbols from a neighbouring block. There are as many
ranges as blocks, and they stay balanced even when triples are skewed. The driver collects ``SAMPLES_PER_BLOCK`` entries
per block.

Every triple is named, but only the suffixes required by the parent level are ranked. The recursion stops once the
prefix to compare is short enough that sorting by it directly is cheaper than another level.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import arrays, suffix_order
from loadwright.llm.suffix_order import sample_positions

SAMPLES_PER_BLOCK = 32
MAX_PREFIX_SYMBOLS = 8

_MESSAGE_SCHEMA = "block bigint, entries binary"
_STRING_BLOCK_SCHEMA = "block bigint, symbols binary, wanted binary, sample binary"


class BlockLayout(NamedTuple):
    """Maps index ``i`` of block ``b`` to the global position ``b * stride + i``. The stride is a multiple of 3."""

    blocks: int
    stride: int

    @property
    def word(self) -> type:
        return np.uint32 if self.blocks * self.stride < 2**32 else np.int64

    def pack(
        self,
        entries: suffix_order.Columns,
        offsets: np.ndarray,
        order: np.ndarray | None = None,
    ) -> pa.Array:
        """Serialize the entries in the given ``order``, as one binary value per pair of consecutive offsets."""
        rows = np.stack(entries, axis=1, dtype=self.word, casting="unsafe")
        return arrays.to_binary_array(
            (rows if order is None else rows.take(order, axis=0)).ravel(),
            offsets * len(entries),
        )

    def unpack(
        self, packed: pa.ChunkedArray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.concat_bytes(packed.combine_chunks())
        entries = data.view(self.word).reshape(-1, width).T
        return entries, offsets // (width * np.dtype(self.word).itemsize)

    def words(self, packed: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(packed.as_buffer(), self.word)


class _SortSpec(NamedTuple):
    """A sort's entry width and its functions to build a block's entries, assign them to ranges and rank each range."""

    width: int
    entries: Callable[..., list[np.ndarray]]
    ranges: suffix_order.RangePartitioner
    ranks: Callable[[np.ndarray], np.ndarray]


def adjacent_suffixes(
    blocks: DataFrame, layout: BlockLayout, length: int, store: storage.Materializer
) -> DataFrame:
    """Sort the suffixes with ``length`` bytes left in their text, and pair adjacent ones that may share those bytes.

    ``blocks`` is a materialized table of ``block``, its binary ``texts``, and a ``twice`` flag per duplicated text.
    Both copies of a text share ranks and positions, so the second is added only in the final merge. The result has
    packed ``entries`` of two positions, smaller first, keyed by the ``block`` of the smaller one. Checksums are used
    only to prune pairs that definitely differ.
    """
    blocks = blocks.select("block", "texts", "twice")
    depth = math.ceil(length / 3)
    window_sort = _SUFFIX_SORT._replace(
        width=6, entries=partial(_window_entries, length)
    )
    with storage.scratch_space(blocks.sparkSession) as scratch_store:
        names = scratch_store(
            blocks.mapInArrow(
                partial(
                    _name_byte_triples, layout, length, _prefix_sort_spec(depth, 2)
                ),
                _STRING_BLOCK_SCHEMA,
            )
        )
        ranked = store(
            _with_ranks(
                blocks,
                rank_suffixes(names, layout, depth, scratch_store, 2),
                layout,
                window_sort,
            )
        )
    ranges, bounds = _deal(ranked, layout, window_sort)
    return ranges.applyInArrow(
        lambda messages: _pair_adjacent_suffixes(layout, bounds, messages),
        _MESSAGE_SCHEMA,
    )


def rank_suffixes(
    strings: DataFrame,
    layout: BlockLayout,
    depth: int,
    store: storage.Materializer,
    laps: int = 1,
) -> DataFrame:
    """Rank the suffixes of the materialized, positive ``symbols`` by at least their first ``depth`` symbols.

    The result has packed (position, rank) ``entries`` keyed by ``block``. Ranks are distinct and start at 1.
    ``strings`` may include a ``wanted`` bitmask of the suffixes to rank and a precomputed ``sample`` for the first
    sort. ``laps`` is the number of passes each string makes over its block's text, and doubles at every level.
    """
    rank_messages = _rank(strings, layout, _prefix_sort_spec(depth, laps))
    if depth <= MAX_PREFIX_SYMBOLS:
        return rank_messages
    strings, depth, laps = strings.drop("sample"), math.ceil(depth / 3), 2 * laps
    sizes = strings.withColumn("bytes", F.length("symbols")).drop("symbols")

    def reduce_block(block: pa.Table, names: np.ndarray) -> pa.Table:
        (row,) = block.to_struct_array()
        needs_rank = _unpack_wanted_mask(row, row["bytes"].as_py() // names.itemsize)
        return _build_reduced_block(
            layout, _prefix_sort_spec(depth, laps), row, names, needs_rank
        )

    with storage.scratch_space(strings.sparkSession) as scratch_store:
        reduced = scratch_store(
            _apply_replies(
                sizes, rank_messages, layout, reduce_block, _STRING_BLOCK_SCHEMA
            )
        )
        ranked = store(
            _with_ranks(
                strings,
                rank_suffixes(reduced, layout, depth, scratch_store, laps),
                layout,
                _SUFFIX_SORT,
            )
        )
    return _rank(ranked, layout, _SUFFIX_SORT)


def _prefix_sort_spec(depth: int, laps: int) -> _SortSpec:
    if depth > MAX_PREFIX_SYMBOLS:
        return _TRIPLE_SORT
    symbols = max(depth, 3)
    return _SortSpec(
        symbols + 2,
        partial(_prefix_entries, symbols, laps),
        suffix_order.prefix_ranges,
        suffix_order.prefix_ranks,
    )


def _rank(strings: DataFrame, layout: BlockLayout, sort: _SortSpec) -> DataFrame:
    ranges, _ = _deal(strings, layout, sort)
    return ranges.applyInArrow(
        lambda messages: _rank_range(layout, sort, messages), _MESSAGE_SCHEMA
    )


def _deal(
    strings: DataFrame, layout: BlockLayout, sort: _SortSpec
) -> tuple[GroupedData, np.ndarray]:
    """Range-partition the entries of all blocks. Return the entries grouped by range, and the range bounds."""
    sampled = strings
    if "sample" not in strings.columns:
        sampled = strings.mapInArrow(
            partial(_sample_batches, layout, sort), "sample binary"
        )
    sample, _ = layout.unpack(sampled.select("sample").toArrow()["sample"], sort.width)
    bounds = sample[
        :, np.argsort(sort.ranks(sample))[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
    ].astype(np.int64)
    schema = f"{_MESSAGE_SCHEMA}, range bigint, before bigint"
    return (
        strings.drop("sample")
        .mapInArrow(partial(_partition_by_range, layout, sort, bounds), schema)
        .groupBy("range"),
        bounds,
    )


def _apply_replies(
    strings: DataFrame,
    rank_messages: DataFrame,
    layout: BlockLayout,
    func: Callable,
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each block and the names or ranks computed for it, ordered by index within the block."""

    def apply_to_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        (positions, values), _ = layout.unpack(messages["entries"], 2)
        indices = positions.astype(np.int64) - block["block"][0].as_py() * layout.stride
        ordered_values = np.zeros(indices.max() + 1, layout.word)
        ordered_values[indices] = values
        return func(block, ordered_values)

    return (
        strings.groupBy("block")
        .cogroup(rank_messages.groupBy("block"))
        .applyInArrow(apply_to_block, columns)
    )


def _with_ranks(
    strings: DataFrame, rank_messages: DataFrame, layout: BlockLayout, sort: _SortSpec
) -> DataFrame:
    """Add the ``ranks`` of each block's sampled suffixes, and its ``sample`` for the sort that merges in the others."""

    def add_ranks(block: pa.Table, ranks: np.ndarray) -> pa.Table:
        return _with_sample(
            layout, sort, block.append_column("ranks", _to_binary_value(ranks))
        )

    return _apply_replies(
        strings,
        rank_messages,
        layout,
        add_ranks,
        f"{strings.schema.toDDL()}, ranks binary, sample binary",
    )


def _build_reduced_block(
    layout: BlockLayout,
    sort: _SortSpec,
    block: pa.StructScalar,
    names: np.ndarray,
    needs_rank: np.ndarray,
) -> pa.Table:
    """Build a block's reduced string for the next recursion level.

    Merging a suffix requires the ranks of suffixes up to two symbols ahead, so the mask is widened to include them.
    """
    padded = np.pad(needs_rank, (2, 1))
    bitmask = np.packbits(
        (padded[:-2] | padded[1:-1] | padded[2:])[sample_positions(len(needs_rank))]
    )
    columns = {
        "block": [block["block"].as_py()],
        "symbols": _to_binary_value(names),
        "wanted": _to_binary_value(bitmask),
    }
    return _with_sample(layout, sort, pa.table(columns))


def _unpack_wanted_mask(block: pa.StructScalar, size: int) -> np.ndarray:
    if (bitmask := block.get("wanted")) is None:
        return np.ones(size, bool)
    return np.unpackbits(np.frombuffer(bitmask.as_buffer(), np.uint8), count=size).view(
        bool
    )


def _to_binary_value(values: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(values, np.array([0, len(values)]))


def _with_sample(layout: BlockLayout, sort: _SortSpec, block: pa.Table) -> pa.Table:
    """Add the ``sample`` column while the block is in memory, to avoid an extra scan of all blocks."""
    return block.append_column(
        "sample", _sample_block(layout, sort, block.to_struct_array()[0])
    )


def _sample_batches(
    layout: BlockLayout, sort: _SortSpec, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches):
        yield pa.record_batch({"sample": _sample_block(layout, sort, block)})


def _sample_block(
    layout: BlockLayout, sort: _SortSpec, block: pa.StructScalar
) -> pa.Array:
    sampler = partial(
        np.random.default_rng(block["block"].as_py()).choice, size=SAMPLES_PER_BLOCK
    )
    return layout.pack(
        sort.entries(layout, block, sampler), np.array([0, SAMPLES_PER_BLOCK])
    )


def _partition_by_range(
    layout: BlockLayout, sort: _SortSpec, bounds: np.ndarray, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches):
        entries = sort.entries(layout, block, np.asarray)
        order, offsets, rank_offsets = suffix_order.split(bounds, entries, sort.ranges)
        packed = layout.pack(entries, offsets, order)
        block_ids = np.full(len(packed), block["block"].as_py())
        range_ids = np.arange(len(packed))
        yield pa.record_batch(
            {
                "block": block_ids,
                "entries": packed,
                "range": range_ids,
                "before": rank_offsets,
            }
        )


def _rank_range(layout: BlockLayout, sort: _SortSpec, messages: pa.Table) -> pa.Table:
    entries, offsets = layout.unpack(messages["entries"], sort.width)
    ranks = sort.ranks(entries) + messages["before"].to_numpy().sum() + 1
    return pa.table(
        {
            "block": messages["block"],
            "entries": layout.pack([entries[0], ranks], offsets),
        }
    )


def _pair_adjacent_suffixes(
    layout: BlockLayout, bounds: np.ndarray, messages: pa.Table
) -> pa.Table:
    # Equal suffixes in different ranges are separated by a bound equal to both, so add the bounds to every range.
    other_bounds = bounds[
        :, suffix_order.suffix_ranges(bounds, bounds)[0] != messages["range"][0].as_py()
    ]
    _, unique_idx = np.unique(other_bounds[0], return_index=True)
    entries, _ = layout.unpack(messages["entries"], len(bounds))
    suffixes = np.concatenate(
        [entries.T, other_bounds.T[unique_idx].astype(layout.word)]
    ).T
    order = suffix_order.merged_order(suffixes)
    order = np.repeat(order, 1 + (suffixes[-1][order] & 1))
    positions = suffixes[0][order]
    checksums = suffixes[-1][order] >> 1
    match_idx = np.flatnonzero(checksums[:-1] == checksums[1:])
    pairs = [
        ufunc(positions[match_idx], positions[match_idx + 1])
        for ufunc in (np.minimum, np.maximum)
    ]
    packed, offsets = _pack_by_destination(
        layout, pairs, pairs[0] // layout.stride, layout.blocks
    )
    return pa.table({"block": np.arange(layout.blocks), "entries": packed}).filter(
        np.diff(offsets) > 0
    )


def _pack_by_destination(
    layout: BlockLayout, entries: suffix_order.Columns, to: np.ndarray, count: int
) -> tuple[pa.Array, np.ndarray]:
    offsets = arrays.lengths_to_offsets(np.bincount(to, minlength=count))
    return (
        layout.pack(
            entries,
            offsets,
            np.argsort(to.astype(np.min_scalar_type(count)), kind="stable"),
        ),
        offsets,
    )


def _rows(batches: arrays.Batches) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _encode_byte_triples(data: np.ndarray) -> np.ndarray:
    """Encode the three bytes at each position as one positive integer, which names the triple without a sort."""
    padded = np.pad(data.astype(np.int32) + 1, (0, 2))
    return (padded[:-2] * 257 + padded[1:-1]) * 257 + padded[2:]


def _window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions with ``length`` bytes left in their text. Every text must be at least that long."""
    run_lengths = np.column_stack(
        [np.diff(offsets) - length + 1, np.full(len(offsets) - 1, length - 1)]
    )
    return np.repeat(np.tile([True, False], len(run_lengths)), run_lengths.ravel())


def _name_byte_triples(
    layout: BlockLayout, length: int, sort: _SortSpec, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches):
        data, offsets = arrays.concat_bytes(block["texts"].values)
        names = (
            np.pad(_encode_byte_triples(data), (0, 1))[
                sample_positions(len(data))
            ].astype(layout.word)
            + 1
        )
        yield from _build_reduced_block(
            layout, sort, block, names, _window_start_mask(offsets, length)
        ).to_batches()


def _triple_entries(
    layout: BlockLayout, block: pa.StructScalar, pick: Callable
) -> list[np.ndarray]:
    """Build entries for the sampled triples, each with the position of its name in the reduced string."""
    padded = np.pad(layout.words(block["symbols"]), (0, 3))
    starts = sample_positions(len(padded) - 3)
    indices = pick(np.arange(len(starts)))
    starts = starts[indices]
    return [
        indices + block["block"].as_py() * layout.stride,
        *(padded[shift:][starts] for shift in range(3)),
    ]


def _prefix_entries(
    symbols: int, laps: int, layout: BlockLayout, block: pa.StructScalar, pick: Callable
) -> list[np.ndarray]:
    """Build entries from the leading symbols of the suffixes that need a rank.

    Ties are broken by offset within the pass, and therefore within the text. This keeps copies of a passage in the same
    order at consecutive positions, so their pairs can be compared in runs.
    """
    padded = np.pad(layout.words(block["symbols"]), (0, symbols))
    base = block["block"].as_py() * layout.stride
    size = len(padded) - symbols
    indices = pick(np.flatnonzero(_unpack_wanted_mask(block, size)))
    # Passes differ slightly in length. The margin stops the start of one from counting as the end of the previous one.
    tiebreaker = (indices + 3) * laps % size
    return [
        base + indices,
        *(padded[shift:][indices] for shift in range(symbols)),
        base + tiebreaker,
    ]


def _suffix_entries(
    layout: BlockLayout, block: pa.StructScalar, pick: Callable
) -> list[np.ndarray]:
    symbols = layout.words(block["symbols"])
    return _suffix_entries_at(
        layout,
        block,
        symbols,
        pick(np.flatnonzero(_unpack_wanted_mask(block, len(symbols)))),
    )


def _window_entries(
    length: int, layout: BlockLayout, block: pa.StructScalar, pick: Callable
) -> list[np.ndarray]:
    """Build entries for the suffixes with ``length`` bytes left in their text.

    Each entry ends with a checksum of those bytes, whose lowest bit stores the ``twice`` flag.
    """
    data, offsets = arrays.concat_bytes(block["texts"].values)
    indices = pick(np.flatnonzero(_window_start_mask(offsets, length)))
    is_duplicate = np.repeat(
        block["twice"].values.to_numpy(zero_copy_only=False), np.diff(offsets)
    )[indices]
    checksums = (arrays.rolling_hashes(data, length)[indices] >> 33).view(np.int64)
    return [
        *_suffix_entries_at(layout, block, _encode_byte_triples(data), indices),
        checksums << 1 | is_duplicate,
    ]


def _suffix_entries_at(
    layout: BlockLayout, block: pa.StructScalar, symbols: np.ndarray, places: np.ndarray
) -> list[np.ndarray]:
    padded = np.pad(symbols, (0, 1))
    ranks = layout.words(block["ranks"])
    ranks = np.pad(ranks, (0, (len(symbols) + 2) // 3 + len(symbols) // 3 - len(ranks)))
    # Past the end of the string, every rank is 0.
    mod1_ranks = np.pad(ranks[: (len(symbols) + 1) // 3], (0, 1))
    mod2_ranks = np.pad(ranks[(len(symbols) + 2) // 3 :], (0, 1))
    positions = places + block["block"].as_py() * layout.stride
    return [
        positions,
        padded[places],
        padded[1:][places],
        mod1_ranks[(places + 1) // 3],
        mod2_ranks[places // 3],
    ]


_TRIPLE_SORT = _SortSpec(
    4, _triple_entries, suffix_order.triple_ranges, suffix_order.triple_names
)
_SUFFIX_SORT = _SortSpec(
    5, _suffix_entries, suffix_order.suffix_ranges, suffix_order.suffix_ranks
)
