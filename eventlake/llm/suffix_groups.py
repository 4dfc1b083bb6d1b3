"""Suffix arrays in linear time, by grouping suffixes instead of renaming and recursing."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``symbols`` in lexicographic order.

    First, suffixes are grouped by their Lyndon prefix, the part up to the
    next smaller suffix.  Groups start out by first symbol and are handled
    from the largest to the smallest: each of a group's suffixes points to
    the nearest one before it in a smaller group, and what is pointed to
    moves to a new group just above its own, the higher the more often it
    is pointed to.  Then one pass in ascending order puts every suffix at
    the front of what is left of its group, right when the smaller suffix
    after its Lyndon prefix comes up.
    """
    size = len(symbols)
    order = sorted(range(size), key=symbols.__getitem__)
    place = [0] * size
    for at, suffix in enumerate(order):
        place[suffix] = at
    # A group is named by the place of its first suffix; ends holds where it stops.
    group, ends = [0] * size, [0] * size
    first = 0
    for at, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[first]]:
            ends[first] = at
            first = at
        group[suffix] = first
    if size:
        ends[first] = size
    before = [-1] * size
    top = size
    while top > 0:
        suffix = order[top - 1]
        own = group[suffix]
        if top - own == 1:
            # Most groups hold one suffix, and so move one at most.
            top = own
            at = suffix - 1
            while at >= 0 and group[at] >= own:
                at = before[at]
            before[suffix] = at
            if at >= 0 and (end := ends[old := group[at]] - 1) > old:
                slot, last = place[at], order[end]
                order[slot], order[end] = last, at
                place[last], place[at] = slot, end
                ends[old], ends[end], group[at] = end, end + 1, end
            continue
        members = sorted(order[own:top])
        counts: dict[int, int] = {}
        for suffix in members:
            at = suffix - 1
            while at >= 0 and group[at] >= own:
                at = before[at]
            before[suffix] = at
            if at >= 0:
                counts[at] = counts.get(at, 0) + 1
        top = own
        if not counts:
            continue
        if len(counts) == 1:
            levels = [list(counts)]
        else:
            by_count: dict[int, list[int]] = {}
            for suffix, count in counts.items():
                by_count.setdefault(count, []).append(suffix)
            levels = [by_count[count] for count in sorted(by_count, reverse=True)]
        for level in levels:
            # Each suffix swaps places with the last one that stays in its group.
            touched = {}
            for suffix in level:
                old = group[suffix]
                end = ends[old] - 1
                ends[old] = end
                at, last = place[suffix], order[end]
                order[at], order[end] = last, suffix
                place[last], place[suffix] = at, end
                touched.setdefault(old, end + 1)
            for old, stop in touched.items():
                new = ends[old]
                if new == old:
                    # The whole group moved, so it keeps its name.
                    ends[old] = stop
                    continue
                ends[new] = stop
                for suffix in order[new:stop]:
                    group[suffix] = new
    return _in_order(group, before, size)


def _in_order(group: list[int], before: list[int], size: int) -> list[int]:
    """Sort within the groups: suffixes follow the order of what comes after their Lyndon prefixes."""
    result, free, placed = [-1] * size, list(range(size)), bytearray(size)
    following = size
    for at in range(-1, size):
        if at >= 0:
            following = result[at]
        suffix = following - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            slot = free[own]
            free[own] = slot + 1
            result[slot] = suffix
            placed[suffix] = 1
            suffix = before[suffix]
    return result
