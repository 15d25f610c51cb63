"""Task-local sorting and range partitioning of the entries shuffled by the difference-cover sort.

Entries are the columns of an integer matrix. A *triple* is a position and three symbols. A *suffix* is a position, two
symbols, and the ranks of the next sampled suffixes at 1 and 2 modulo 3. Any two suffixes both reach sampled positions
after a shift of at most two symbols, so these five integers are enough to order them without their texts. A *prefix*
is a position, the first few symbols of its suffix, and a tiebreaker.
"""

from collections.abc import Callable, Sequence

import numpy as np

from loadwright.llm.arrays import changes, lengths_to_offsets, expand_lengths

Columns = Sequence[np.ndarray]
RangePartitioner = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# The shift that moves two suffixes to sampled positions, indexed by their positions modulo 3.
_SHIFTS = ((1, 1, 2), (1, 0, 0), (2, 0, 0))


def sample_positions(size: int) -> np.ndarray:
    """Return the positions at 1 and then 2 modulo 3. The first class ends in a padded triple that separates the two."""
    return np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])


def triple_names(triples: np.ndarray) -> np.ndarray:
    """Return each triple's lexicographic name: the number of smaller triples."""
    digits = _radix_digits(triples[1:])
    return _count_smaller(digits, _radix_argsort(digits))


def prefix_ranks(prefixes: np.ndarray) -> np.ndarray:
    """Return each prefix's rank in sorted order."""
    return _invert_permutation(order_by(prefixes[1:]))


def suffix_ranks(suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's rank in ``merged_order``."""
    return _invert_permutation(merged_order(suffixes))


def merged_order(suffixes: np.ndarray) -> np.ndarray:
    """Sort the sampled suffixes by rank and the others by (symbol, rank), then merge the two lists."""
    positions = np.ascontiguousarray(suffixes[0])
    residues = positions - positions // 3 * 3
    mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))
    by_rank = order_by([np.concatenate([suffixes[3][mod1], suffixes[4][mod2]])])
    sample = np.concatenate([mod1, mod2])[by_rank]
    is_mod1 = by_rank < len(mod1)
    mod0 = mod0[order_by(_key(suffixes, mod0, 0, 0))]
    num_smaller = np.zeros(len(mod0), np.int64)
    for other_residue, has_residue in ((1, is_mod1), (2, ~is_mod1)):
        sample_keys = _key(suffixes, sample.compress(has_residue), other_residue, 0)
        keys = _composite_sort_key(
            [
                np.concatenate(pair)
                for pair in zip(
                    _key(suffixes, mod0, 0, other_residue), sample_keys, strict=True
                )
            ]
        )
        # Both lists are already sorted, so a stable sort only has to merge them.
        merged = np.argsort(keys, kind="stable")
        mod0_ranks = np.flatnonzero(merged < len(mod0))
        num_smaller[merged[mod0_ranks]] += mod0_ranks - np.arange(len(mod0))
    return np.insert(sample, num_smaller, mod0)


def split(
    bounds: np.ndarray, entries: Columns, partitioner: RangePartitioner
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the order that groups entries by range, each range's offset in it, and the offsets where its ranks start.

    The leading bits of two symbols determine the range of most entries. Only ties with a bound go to ``partitioner``.
    """
    index_bits = len(entries[0]).bit_length()
    high_bits, low_bits = (
        int(max(entries[row].max(initial=0), bounds[row].max(initial=0))).bit_length()
        for row in (1, 2)
    )
    excess_bits = max(high_bits + low_bits + index_bits - 62, 0)

    def pack_leading_bits(columns: Columns) -> np.ndarray:
        keys = np.left_shift(
            columns[1] >> max(excess_bits - low_bits, 0),
            max(low_bits - excess_bits, 0),
            dtype=np.int64,
        )
        keys |= columns[2] >> min(excess_bits, low_bits)
        return keys

    keys = _sort_with_indices(pack_leading_bits(entries))
    bound_keys = pack_leading_bits(bounds)
    order, (starts, ends) = keys & (2**index_bits - 1), np.searchsorted(
        keys, [bound_keys << index_bits, (bound_keys + 1) << index_bits]
    )
    bound_idx, tie_offset = expand_lengths((ends - starts) * changes(bound_keys))
    tied = starts[bound_idx] + tie_offset
    indices = order[tied]
    ranges, base_ranges = partitioner(
        bounds, np.array([column[indices] for column in entries], np.int64)
    )
    order[tied] = indices[order_by([ranges])]
    untied_offsets = np.r_[
        0, starts - np.searchsorted(tied, starts), len(order) - len(tied)
    ]
    offsets = untied_offsets + lengths_to_offsets(
        np.bincount(ranges, minlength=len(base_ranges))
    )
    return order, offsets, offsets[base_ranges]


def triple_ranges(
    bounds: np.ndarray, triples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each triple's range given sorted ``bounds``, and for each range the base range where its names start.

    To handle skew, a triple that equals several bounds is spread across the ranges between them, which share one name.
    """
    ranges, tied = _search_bounds(bounds[1:], triples[1:])
    bound_names = triple_names(bounds)
    extra_ranges = np.bincount(bound_names, minlength=1)[ranges[tied]] - 1
    skewed = tied[extra_ranges > 0]
    extra_ranges = extra_ranges[extra_ranges > 0]
    ranges[skewed] += 1 + np.arange(len(skewed)) % extra_ranges
    return ranges, np.append(
        np.minimum(np.arange(len(bound_names)), bound_names + 1), len(bound_names)
    )


def suffix_ranges(
    bounds: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign suffixes to ranges like ``triple_ranges``. Positions break ties, so no skew handling is needed."""
    ranges, tied = _search_bounds(bounds[1:3], suffixes[1:3])
    ranges[tied] = 0
    for residue in range(3):
        indices = tied[suffixes[0][tied] % 3 == residue]
        for other_residue in range(3):
            bound_idx = np.flatnonzero(bounds[0] % 3 == other_residue)
            bound_keys = [
                *_key(bounds, bound_idx, other_residue, residue),
                bounds[0][bound_idx],
            ]
            ranges[indices] += _search_bounds(
                bound_keys,
                [
                    *_key(suffixes, indices, residue, other_residue),
                    suffixes[0][indices],
                ],
            )[0]
    return ranges, np.arange(bounds.shape[1] + 1)


def prefix_ranges(
    bounds: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign prefixes to ranges like ``suffix_ranges``."""
    return _search_bounds(bounds[1:], prefixes[1:])[0], np.arange(bounds.shape[1] + 1)


def order_by(columns: Columns) -> np.ndarray:
    """Return the indices of a stable lexicographic sort, with the first column as the primary sort key."""
    return _radix_argsort(_radix_digits(columns))


def _radix_digits(columns: Columns) -> list[np.ndarray]:
    """Pack the columns into radix digits, least significant first, reserving bits in each for a row index."""
    num_rows = len(columns[0])
    digits = [np.zeros(num_rows, np.int64)]
    used_bits = 0
    digit_bits = 63 - num_rows.bit_length()
    for column in columns[::-1] if num_rows else ():
        values = column.astype(np.int64)
        values -= values.min()
        value_bits = int(values.max()).bit_length()
        while value_bits > (free_bits := digit_bits - used_bits):
            digits[-1] |= (values & (2**free_bits - 1)) << used_bits
            digits.append(np.zeros(num_rows, np.int64))
            values >>= free_bits
            value_bits, used_bits = value_bits - free_bits, 0
        values <<= used_bits
        digits[-1] |= values
        used_bits += value_bits
    return digits


def _radix_argsort(digits: Columns) -> np.ndarray:
    mask = 2 ** len(digits[0]).bit_length() - 1
    order = _sort_with_indices(digits[0].copy()) & mask
    for digit in digits[1:]:
        order = order[_sort_with_indices(digit[order]) & mask]
    return order


def _sort_with_indices(keys: np.ndarray) -> np.ndarray:
    """Pack each key's index into its low bits and sort in place. This is several times faster than ``argsort``."""
    keys <<= len(keys).bit_length()
    keys |= np.arange(len(keys))
    keys.sort()
    return keys


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def _composite_sort_key(columns: Columns) -> np.ndarray:
    """Combine the columns into one order-preserving 64-bit key. This is cheap when the rows form a few sorted runs."""
    key = columns[0].astype(np.int64)
    if not len(key):
        return key
    key -= key.min()
    for column in columns[1:]:
        base = int(column.max()) + 1
        if (int(key.max()) + 1) * base >= 2**63:
            key = _count_smaller([key], np.argsort(key, kind="stable"))
        key *= base
        key += column
    return key


def _key(
    suffixes: np.ndarray, indices: np.ndarray, residue: int, other_residue: int
) -> list[np.ndarray]:
    """Return sort keys for comparing the selected suffixes at ``residue`` modulo 3 with those at ``other_residue``."""
    shift = _SHIFTS[residue][other_residue]
    return [
        suffixes[row][indices]
        for row in (*range(1, 1 + shift), 2 + (residue + shift) % 3)
    ]


def _count_smaller(keys: Columns, order: np.ndarray) -> np.ndarray:
    num_smaller = np.empty(len(order), np.int64)
    num_smaller[order] = np.maximum.accumulate(
        np.arange(len(order)) * changes(*(key[order] for key in keys))
    )
    return num_smaller


def _search_bounds(bounds: Columns, columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of smaller bounds per row, and the rows equal to a bound. Only ties read later columns."""
    order = np.lexsort(bounds[::-1])
    bound_keys = bounds[0][order]
    num_smaller = np.searchsorted(bound_keys, columns[0])
    tied = np.flatnonzero(np.append(bound_keys, -1)[num_smaller] == columns[0])
    for bound, column in zip(bounds[1:], columns[1:], strict=True):
        values = column[tied]
        base = max(bound.max(initial=0), values.max(initial=0)) + 1
        bound_keys = np.searchsorted(bound_keys, bound_keys) * base + bound[order]
        keys = num_smaller[tied] * base + values
        num_smaller[tied] = insertion_points = np.searchsorted(bound_keys, keys)
        tied = tied[np.append(bound_keys, -1)[insertion_points] == keys]
    return num_smaller, tied
