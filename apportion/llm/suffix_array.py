"""Suffix array of a sequence by linear grouping, and the longest earlier occurrence of each suffix."""

from __future__ import annotations

from collections import defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` (non-negative numbers) in ascending order.

    First, suffixes are grouped by their Lyndon prefixes, the longest prefix that is smaller than all its
    own suffixes. Groups are taken in descending order; each suffix gets a pointer to the nearest one before
    it in a smaller group, and that one's prefix grows by the group's. Then the suffixes are put in order
    within their groups, smallest first: once a suffix has its place, those whose Lyndon prefix ends where it
    starts are next in their groups.
    """
    text = symbols + [-1]
    order = sorted(range(len(text)), key=text.__getitem__)
    place, group, size = [0] * len(text), [0] * len(text), [0] * len(text)
    first = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[first]]:
            first = at
        place[suffix], group[suffix] = at, first
        size[first] += 1
    smaller = [-1] * len(text)
    end = len(text)
    while end > 1:
        first = group[order[end - 1]]
        times: dict[int, int] = defaultdict(int)
        for suffix in sorted(order[first:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= first:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                times[before] += 1
        by_times = defaultdict(list)
        for suffix, n in times.items():
            by_times[n].append(suffix)
        # Whoever is followed by this group most often becomes the largest of its old group.
        for n in sorted(by_times, reverse=True):
            split = defaultdict(list)
            for suffix in by_times[n]:
                old = group[suffix]
                size[old] -= 1
                last, at = old + size[old], place[suffix]
                order[at], order[last] = order[last], suffix
                place[order[at]], place[suffix] = at, last
                split[old].append(suffix)
            for old, members in split.items():
                new = old + size[old]
                size[new] = len(members)
                for suffix in members:
                    group[suffix] = new
        end = first
    result, free, done = [len(symbols)] * len(text), list(range(len(text))), [False] * len(text)
    for at in range(len(text)):
        suffix = result[at] - 1
        while suffix >= 0 and not done[suffix]:
            result[free[group[suffix]]] = suffix
            free[group[suffix]] += 1
            done[suffix] = True
            suffix = smaller[suffix]
    return result[1:]


def earlier_matches(symbols: list[int]) -> list[int]:
    """For each suffix, how many symbols it shares at most with one that starts earlier."""
    order, count = suffix_array(symbols), len(symbols)
    rank = [0] * count
    for at, suffix in enumerate(order):
        rank[suffix] = at
    common, length = [0] * (count + 1), 0  # with the suffix before it in order
    for suffix in range(count):
        if rank[suffix]:
            other = order[rank[suffix] - 1]
            while max(suffix, other) + length < count and symbols[suffix + length] == symbols[other + length]:
                length += 1
            common[rank[suffix]] = length
            length = max(length - 1, 0)
        else:
            length = 0
    # Suffixes are taken out from the last one on, so that a suffix only has earlier neighbours.
    before, after = list(range(-1, count)), list(range(1, count + 2))
    result = [0] * count
    for suffix in range(count - 1, -1, -1):
        at = rank[suffix]
        left, right = common[at], common[after[at]]
        result[suffix] = max(left, right)
        common[after[at]] = min(left, right)
        before[after[at]] = before[at]
        if before[at] >= 0:
            after[before[at]] = after[at]
    return result
