"""Sort suffixes in linear time by grouping them on their Lyndon prefixes, without recursion.

The method is from U. Baier, "Linear-time suffix sorting: a new approach for suffix array
construction", CPM 2016.
"""

from collections import defaultdict
from itertools import groupby

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic order."""
    group_ids, prev_smaller = _group_by_lyndon_prefix(
        np.append(symbols.astype(np.int64), -1)
    )
    return np.array(_emit_groups(group_ids, prev_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and a pointer to the nearest earlier suffix in a smaller group, or -1.

    A group's ID is its start index in the suffix array. Suffixes are initially grouped by first
    symbol, and groups are processed in descending order. The current group's prefix extends the
    prefixes of the suffixes its members point to, so those suffixes move to a new group at the upper
    end of their old one. Suffixes with more incoming pointers move to higher groups.
    """
    order = np.argsort(symbols, kind="stable")
    group_starts = np.flatnonzero(np.diff(symbols[order], prepend=-2))
    initial_sizes = np.zeros(len(symbols), np.int64)
    initial_sizes[group_starts] = np.diff(group_starts, append=len(symbols))
    initial_groups = np.empty(len(symbols), np.int64)
    initial_groups[order] = np.repeat(group_starts, initial_sizes[group_starts])

    group_ids = initial_groups.tolist()
    group_sizes = initial_sizes.tolist()
    by_symbol = order.tolist()
    members = {
        group: by_symbol[group : group + group_sizes[group]]
        for group in group_starts.tolist()
    }
    prev_smaller = [-1] * len(symbols)

    def split_group(suffixes: list[int], old_group: int) -> None:
        group_sizes[old_group] -= len(suffixes)
        new_group = old_group + group_sizes[old_group]
        group_sizes[new_group], members[new_group] = len(suffixes), suffixes
        for suffix in suffixes:
            group_ids[suffix] = new_group

    for group in range(len(symbols) - 1, 0, -1):
        if group not in members:
            continue
        targets = []
        for suffix in members.pop(group):
            if group_ids[suffix] == group:
                prev_suffix = suffix - 1
                while (
                    group_ids[prev_suffix] >= group
                ):  # Index -1 is the sentinel, whose group is 0.
                    prev_suffix = prev_smaller[prev_suffix]
                if prev_suffix >= 0:
                    prev_smaller[suffix] = prev_suffix
                    targets.append(prev_suffix)
        if len(targets) == 1:
            split_group(targets, group_ids[targets[0]])
            continue
        subgroups = defaultdict(list)
        for target, pointers in groupby(targets):
            subgroups[len(list(pointers)), group_ids[target]].append(target)
        for key in sorted(subgroups, reverse=True):
            split_group(subgroups[key], key[1])
    return group_ids, prev_smaller


def _emit_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort each group's members by the suffix following their common prefix, which is always placed earlier."""
    order = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    is_pending = [True] * (len(group_ids) - 1) + [False]
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while is_pending[suffix]:
            is_pending[suffix] = False
            group = group_ids[suffix]
            order[next_slot[group]] = suffix
            next_slot[group] += 1
            suffix = prev_smaller[suffix]
    return order
