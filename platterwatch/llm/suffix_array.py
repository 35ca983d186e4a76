"""Suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase groups suffixes by their longest Lyndon prefix. The second sorts each group by the suffixes that
follow that prefix, which belong to lower groups. The algorithm needs neither alphabet renaming nor recursion.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from platterwatch.llm.arrays import run_offsets

# Vectorized operations become faster than a Python loop at about this many suffixes.
_VECTORIZE_THRESHOLD = 48

# Suffixes to split off from a group, as ((incoming pointer count, group start index), suffixes).
_Moves = Iterable[tuple[tuple[int, int], Sequence[int]]]


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array ``data``, in lexicographic order."""
    return (
        _sort_suffix_groups(*_SuffixGroups(data).run())
        if len(data)
        else np.zeros(0, np.int64)
    )


class _SuffixGroups:
    """Groups of suffixes with a common prefix. Each is a range of the suffix array, identified by its start index."""

    def __init__(self, data: np.ndarray) -> None:
        order = np.argsort(data, kind="stable").astype(np.int32)
        # The extra last entry is a sentinel for position -1 that sorts before every suffix.
        self.group = np.full(len(data) + 1, -1, np.int32)
        self.smaller = np.empty(len(data), np.int32)
        self.prefix = np.ones(len(data), np.int32)
        self.stop = np.empty(len(data), np.int32)
        self.ending_at: dict[int, tuple[int, Sequence[int]]] = {}
        for start, stop in pairwise(run_offsets(data[order]).tolist()):
            self.group[order[start:stop]], self.stop[start] = start, stop
            self.ending_at[stop] = start, memoryview(order)[start:stop]
        self._group, self._smaller = memoryview(self.group), memoryview(self.smaller)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Process groups in descending order and return each suffix's final group and prefix length.

        A group's prefix is appended to the prefix of each member's previous smaller suffix, once per incoming pointer.
        Those suffixes move to new groups at the end of their old group, with higher pointer counts sorting last.
        """
        group = self._group
        prefix_lengths = memoryview(self.prefix)
        stops = memoryview(self.stop)
        ending_at = self.ending_at
        group_start = len(prefix_lengths)
        while group_start:
            group_start, members = ending_at.pop(group_start)
            visit = (
                self._visit_few
                if len(members) < _VECTORIZE_THRESHOLD
                else self._visit_many
            )
            for (count, old_start), moved in visit(group_start, members):
                stop = stops[old_start]
                new_start = stop - len(moved)
                if new_start > old_start:
                    ending_at[new_start], ending_at[stop] = ending_at[stop], (
                        new_start,
                        moved,
                    )
                    stops[old_start], stops[new_start] = new_start, stop
                    if len(moved) < _VECTORIZE_THRESHOLD:
                        for suffix in moved:
                            group[suffix] = new_start
                    else:
                        self.group[moved] = new_start
                prefix_lengths[new_start] = (
                    prefix_lengths[old_start] + count * prefix_lengths[group_start]
                )
        return self.group[:-1], self.prefix[self.group[:-1]]

    def _visit_few(self, group_start: int, members: Sequence[int]) -> _Moves:
        """Set the members' previous-smaller pointers and return their targets, keyed by pointer count and group."""
        group, prev_smaller = self._group, self._smaller
        pointer_counts: dict[int, int] = {}
        for suffix in members:
            if group[suffix] == group_start:
                target = suffix - 1
                while group[target] >= group_start:
                    target = prev_smaller[target]
                prev_smaller[suffix] = target
                pointer_counts[target] = pointer_counts.get(target, 0) + 1
        targets: dict[tuple[int, int], list[int]] = {}
        for target, count in pointer_counts.items():
            if target >= 0:
                targets.setdefault((count, group[target]), []).append(target)
        return (
            sorted(targets.items(), reverse=True)
            if len(targets) > 1
            else targets.items()
        )

    def _visit_many(self, group_start: int, members: Sequence[int]) -> _Moves:
        """Vectorized equivalent of ``_visit_few`` for large groups."""
        members = np.asarray(members, np.int32)
        members = members[self.group[members] == group_start]
        targets = members - 1
        unresolved = np.flatnonzero(self.group[targets] > group_start)
        while len(unresolved):
            targets[unresolved] = self.smaller[targets[unresolved]]
            unresolved = unresolved[self.group[targets[unresolved]] > group_start]
        # A member whose pointer chain reaches the previous member shares that member's target.
        chain_starts = np.flatnonzero(self.group[targets] < group_start)
        targets, counts = (
            targets[chain_starts],
            np.append(chain_starts[1:], len(members)) - chain_starts,
        )
        self.smaller[members] = np.repeat(targets, counts)
        targets, counts = targets[targets >= 0], counts[targets >= 0]
        sort_keys = counts << 32 | self.group[targets]
        order = np.argsort(-sort_keys, kind="stable")
        sort_keys, runs, targets = (
            sort_keys[order],
            run_offsets(sort_keys[order]),
            memoryview(targets[order]),
        )
        return (
            (divmod(sort_key, 2**32), targets[start:stop])
            for sort_key, (start, stop) in zip(
                sort_keys[runs[:-1]].tolist(), pairwise(runs.tolist())
            )
        )


def _sort_suffix_groups(
    group_ids: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Sort within each group, lowest group first, by prefix repeat count and then by the suffix after the repeats."""
    size = len(group_ids)
    indices = np.arange(size)
    order = np.sort(group_ids.astype(np.int64) << 32 | indices) & 0xFFFFFFFF
    sorted_groups = group_ids[order]
    next_suffixes = order + prefix_lengths[order]
    chain_ends = np.flatnonzero(
        np.append(
            (next_suffixes[:-1] != order[1:])
            | (sorted_groups[:-1] != sorted_groups[1:]),
            True,
        )
    )
    end_indices = np.repeat(chain_ends, np.diff(chain_ends, prepend=-1))
    repeat_keys = (end_indices - indices) * (size + 1)
    next_suffixes = next_suffixes[end_indices]

    rank = np.append(group_ids, -1)
    runs = run_offsets(sorted_groups)
    tied_runs = np.flatnonzero(np.diff(runs) > 1)
    for group_slice in map(
        slice, runs[tied_runs].tolist(), runs[tied_runs + 1].tolist()
    ):
        rank[
            order[group_slice][
                (repeat_keys[group_slice] + rank[next_suffixes[group_slice]]).argsort()
            ]
        ] = indices[group_slice]
    order[rank[:-1]] = indices
    return order
