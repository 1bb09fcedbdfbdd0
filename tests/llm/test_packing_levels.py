"""Test best-fit packing and multilevel merging of underfull bins against a linear search over all open bins."""

import math
import struct
from itertools import accumulate, chain, count

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm.packing import best_fit_decreasing, pack_pieces
from kinetrace.operators.frames import local_table


def fill(pieces):
    """Return the token count of a bin, given as a list of (row number, length) pairs."""
    return sum(length for _, length in pieces)


def reference_best_fit(items, capacity):
    """Pack items, which are themselves bins, by trying every bin. Bins are ordered most recently updated first."""
    bins = []
    for item in sorted(items, key=fill, reverse=True):
        best_bin = max(
            (bin_ for bin_ in bins if fill(bin_) + fill(item) <= capacity),
            key=fill,
            default=[],
        )
        bins = [best_bin + item, *(bin_ for bin_ in bins if bin_ is not best_bin)]
    return bins


def get_hash_group(pieces, level, num_groups):
    """Compute Spark's ``pmod(xxhash64(row, level), num_groups)`` for the first row in a bin."""
    seed = xxhash.xxh64_intdigest(struct.pack("<q", pieces[0][0]), 42)
    return (
        int.from_bytes(xxhash.xxh64_digest(struct.pack("<i", level), seed), signed=True)
        % num_groups
    )


def reference_multilevel_packing(lengths, capacity, min_fill_ratio, group_rows):
    """Return the final bins and the number of packing levels used."""
    final = [[piece] for piece in enumerate(lengths) if piece[1] == capacity]
    underfull = [[piece] for piece in enumerate(lengths) if piece[1] < capacity]
    for level in count(1):
        num_groups, num_input_bins = math.ceil(
            sum(map(len, underfull)) / group_rows
        ), len(underfull)
        groups = (
            sorted(
                bin_
                for bin_ in underfull
                if get_hash_group(bin_, level, num_groups) == group_id
            )
            for group_id in range(num_groups)
        )
        merged = list(
            chain.from_iterable(reference_best_fit(items, capacity) for items in groups)
        )
        final += [bin_ for bin_ in merged if fill(bin_) >= min_fill_ratio * capacity]
        underfull = [bin_ for bin_ in merged if fill(bin_) < min_fill_ratio * capacity]
        if num_groups == 1 or len(merged) == num_input_bins or len(underfull) < 2:
            return final + underfull, level


def places(bins):
    """Return (first row of its bin, offset in the bin) for each row, in row order."""
    placements = {}
    for pieces in bins:
        rows, lengths = zip(*pieces)
        placements |= {
            row: (rows[0], offset)
            for row, offset in zip(rows, accumulate(lengths, initial=0))
        }
    return [placements[row] for row in range(len(placements))]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_best_fit_matches_reference(sizes):
    bin_ids, offsets = best_fit_decreasing(np.array(sizes, np.int64), 12)
    assert list(zip(bin_ids, offsets)) == places(
        reference_best_fit([[piece] for piece in enumerate(sizes)], 12)
    )


@pytest.mark.parametrize(("group_rows", "least_levels"), [(1000, 1), (40, 3)])
def test_multilevel_packing_matches_reference(spark, group_rows, least_levels):
    lengths = np.clip(
        np.random.default_rng(4).lognormal(3, 1, 400).astype(int), 1, 100
    ).tolist()
    pieces = local_table(
        spark, enumerate(lengths), "place int, length bigint"
    ).coalesce(1)
    rows = sorted(
        pack_pieces(
            pieces, 100, full_share=0.97, group_rows=group_rows, min_gain=0
        ).collect()
    )
    bins, levels = reference_multilevel_packing(lengths, 100, 0.97, group_rows)
    assert levels >= least_levels
    assert [(row.sequence_id, row.offset) for row in rows] == places(bins)
