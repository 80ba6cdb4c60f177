"""Non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
The algorithm processes a text's groups sequentially, so it cannot be vectorised within one text. It is
vectorised across texts instead: each step processes the current group of every text.

Every text is prefixed with a sentinel that sorts before all bytes. A group covers a range of suffix array
slots and uses the first slot as its id, so comparing ids gives the order of the groups.
"""

import numpy as np

from citylens.llm.arrays import (
    find_equal_runs,
    starts_to_lengths,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)

_POSITION_BITS = 31


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort using a single vectorised sort. Keys must be below 2**32."""
    return np.sort(keys << _POSITION_BITS | np.arange(len(keys))) & (
        (1 << _POSITION_BITS) - 1
    )


class _SuffixGroups:
    """An ordered partition of the suffixes, refined by splitting new groups off the upper end of existing ones.

    Each group's initial members are appended to a log in text order; stale entries are skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.of = np.empty(size, np.int64)
        self.ending_at = np.empty(size + 1, np.int64)
        self._end = np.empty(size, np.int32)
        self._log = np.empty(2 * size, np.int32)
        self._log_start = np.empty(size, np.int32)
        self._log_length = np.empty(size, np.int32)
        self._logged = 0
        order = _stable_argsort(keys)
        starts, sizes = find_equal_runs(keys[order])
        self._found(starts, order, starts, sizes)

    def _found(
        self,
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        ends = group_ids + sizes
        self.of[members] = group_ids.repeat(sizes)
        self.ending_at[ends] = group_ids
        self._end[group_ids] = ends
        self._log_start[group_ids] = self._logged + starts
        self._log_length[group_ids] = sizes
        self._log[self._logged : self._logged + len(members)] = members
        self._logged += len(members)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current members of the given groups, in text order, and each member's group id."""
        lengths = self._log_length[group_ids]
        initial_members = self._log[
            concat_ranges(self._log_start[group_ids], lengths)
        ].astype(np.int64)
        current_groups = self.of[initial_members]
        valid_indices = (current_groups == group_ids.repeat(lengths)).nonzero()[0]
        return initial_members[valid_indices], current_groups[valid_indices]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move ``suffixes`` into new groups directly after their old ones, one group per rank, in ascending order."""
        keys = self.of[suffixes] << _POSITION_BITS | ranks
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        run_starts, n_moved = find_equal_runs(keys >> _POSITION_BITS)
        old_groups = keys[run_starts] >> _POSITION_BITS
        ends = self._end[old_groups] - n_moved
        self._end[old_groups] = ends
        non_empty = (ends > old_groups).nonzero()[0]
        self.ending_at[ends[non_empty]] = old_groups[non_empty]
        starts, sizes = find_equal_runs(keys)
        self._found(concat_ranges(ends, n_moved)[starts], suffixes, starts, sizes)


def _group_by_lyndon_prefix(groups: _SuffixGroups, bounds: np.ndarray) -> np.ndarray:
    """Refine ``groups`` until each group's suffixes share their longest Lyndon prefix; return the prefix end offsets.

    Groups are processed in descending order. Each processed suffix appends its prefix to that of its previous
    smaller suffix, which then sorts after the members of its old group that had fewer or no copies appended.
    """
    previous_smaller = np.empty(bounds[-1], np.int32)
    prefix_end = np.arange(1, bounds[-1] + 1, dtype=np.int32)
    sentinels = bounds[:-1]
    current_groups = groups.ending_at[bounds[1:]]
    while len(active := (current_groups > sentinels).nonzero()[0]):
        sentinels = sentinels[active]
        current_groups = current_groups[active]
        members, member_groups = groups.members(current_groups)
        candidates = members - 1
        in_higher_group = (groups.of[candidates] > member_groups).nonzero()[0]
        while len(in_higher_group):
            candidates[in_higher_group] = jump_targets = previous_smaller[
                candidates[in_higher_group]
            ]
            in_higher_group = in_higher_group[
                groups.of[jump_targets] > member_groups[in_higher_group]
            ]
        # A member whose search stops in its own group directly follows the previous member and shares its pointer.
        first_children = (groups.of[candidates] < member_groups).nonzero()[0]
        parents = candidates[first_children]
        n_children = starts_to_lengths(first_children, len(members))
        previous_smaller[members] = parents.repeat(n_children)
        prefix_end[parents] = prefix_end[members[first_children + n_children - 1]]
        groups.promote(parents, n_children)
        current_groups = groups.ending_at[current_groups]
    return prefix_end.astype(np.int64)


def _order_within_groups(
    group_ids: np.ndarray, prefix_end: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Fill the slots left to right by induced sorting: each suffix induces those whose Lyndon prefix ends just before it."""
    slots, ends = bounds[:-1], bounds[1:]
    # No suffix starts at 0, so the sentinels are never induced. Their slots hold the empty suffixes.
    prefix_end[slots] = 0
    by_prefix_end = _stable_argsort(prefix_end)
    bucket_sizes = np.bincount(prefix_end, minlength=bounds[-1] + 1)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    next_free = np.arange(bounds[-1])
    order = np.empty(bounds[-1], np.int64)
    order[slots] = ends
    while len(slots):
        current_suffixes = order[slots]
        induced = by_prefix_end[
            concat_ranges(
                bucket_offsets[current_suffixes], bucket_sizes[current_suffixes]
            )
        ]
        groups = group_ids[induced]
        free_slots = next_free[groups]
        order[free_slots] = induced
        next_free[groups] = free_slots + 1
        active = slots + 1 < ends
        slots, ends = slots[active] + 1, ends[active]
    return order


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[offsets[t]:offsets[t + 1]]``.

    Each suffix array occupies the same range in the result as its text and holds positions in ``data``.
    ``data`` must contain fewer than 2**30 bytes and fewer than 2**23 texts.
    """
    bounds = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int16) + 1, offsets[:-1], 0)
    groups = _SuffixGroups(sequence_indices(bounds) << 9 | symbols)
    prefix_end = _group_by_lyndon_prefix(groups, bounds)
    order = _order_within_groups(groups.of, prefix_end, bounds)
    return np.delete(order, bounds[:-1]) - sequence_indices(offsets) - 1
