"""Small NumPy and Arrow steps for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# The text that a task works on at once. Its arrays take a few dozen times as much.
SLICE_BYTES = 2 * 2**20

_HASH_BASE = 0x9E3779B97F4A7C15


def slice_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with about ``limit`` bytes of ``text``. A longer text is not cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` to about ``rows`` each, never inside a group.

    Groups must be bounded.
    """
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        groups = np.flatnonzero(changes(*(held[key].to_numpy() for key in keys)))
        cuts = groups[changes(groups // rows)]
        for start, stop in pairwise(cuts):
            yield held.slice(start, stop - start)
        held = held.slice(cuts[-1]) if len(cuts) else None
    if held is not None:
        yield held


def changes(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each that differs from the row before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of stretches with these lengths: the index of its stretch, and its position there."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and their offsets in it. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``values`` as one binary value between each two offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Stretches of bytes, which may overlap."""
    whole = data.tobytes()
    return pa.array(
        [
            whole[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """The stretches of each text between ASCII white space. Null has none."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    filled = pc.binary_length(parts.values).to_numpy() > 0
    offsets = lengths_to_offsets(filled)[parts.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), parts.values.filter(filled)
    )


def join_words(words: pa.ListArray) -> pa.Array:
    """Each list as one text, with single spaces."""
    return pc.binary_join(words, pa.scalar(" ", words.type.value_type))


def extract_phrases(
    words: pa.ListArray, owner: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """The words from ``start`` up to ``end`` of the texts ``owner``, joined by single spaces."""
    data, bounds = concat_bytes(
        pc.binary_join_element_wise(words.values.cast(pa.binary()), b"", b" ")
    )
    first = words.offsets.to_numpy()[owner]
    return extract_byte_ranges(
        data, bounds[first + start], bounds[first + end] - 1
    ).view(pa.string())


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    """The unsigned XXH64 of each string or binary value."""
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, raw, repeat(seed)), np.uint64, len(raw)
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive values. It only proposes matches and never decides one."""
    count = max(len(values) - width + 1, 0)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)), out=sums[1:]
    )
    unshift = np.cumprod(np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64))
    return (sums[width:] - sums[:count]) * unshift * np.uint64(_HASH_BASE)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def integer_table(names: Sequence[str], rows: Sequence[tuple]) -> pa.Table:
    """A table of 64-bit integers, also if there are no rows."""
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=list(names)
    )
