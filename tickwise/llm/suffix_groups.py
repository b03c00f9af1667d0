"""Suffix arrays by linear grouping.

A suffix's Lyndon prefix reaches up to the next smaller suffix.  Groups of
suffixes are processed in descending order: each member lengthens the prefix
of the nearest smaller suffix before it, which moves to a higher group.  In
the end a group holds the suffixes with one Lyndon prefix, and walking the
array once from the smallest suffix on fills every group in order.  No text is
ever renamed and sorted again.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` (numbers from 0 on) in ascending order."""
    n = len(text)
    if not n:
        return []
    top = max(text) + 1
    members: list[list[int]] = [[] for _ in range(top)]
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    group = text[:]  # of each suffix
    lower, higher = [*range(-1, top - 1)], [*range(1, top + 1)]  # neighbours of each group
    higher[-1] = -1
    done = bytearray(top)
    smaller, end = [-1] * n, [*range(1, n + 1)]  # previous smaller suffix; end of the Lyndon prefix so far

    now = top - 1
    while now >= 0:
        done[now] = 1
        mine = members[now] = [i for i in members[now] if group[i] == now]
        moved: dict[int, dict[int, list[int]]] = {}  # by old group, then by the number of repeats
        last, times = -1, 0
        for i in mine:
            j = i - 1
            while j >= 0 and done[group[j]]:
                j = smaller[j]
            smaller[i] = j
            if j != last:
                if last >= 0:
                    moved.setdefault(group[last], {}).setdefault(times, []).append(last)
                last, times = j, 0
            times += 1
            if j >= 0:
                end[j] = end[i]
        if last >= 0:
            moved.setdefault(group[last], {}).setdefault(times, []).append(last)
        for old, by_times in moved.items():
            at = old
            for times in sorted(by_times):
                new = len(members)
                members.append(by_times[times])
                for j in by_times[times]:
                    group[j] = new
                done.append(0)
                after = higher[at]
                lower.append(at)
                higher.append(after)
                higher[at] = new
                if after >= 0:
                    lower[after] = new
                at = new
        now = lower[now]

    free, at, order = [0] * len(members), 0, 0
    while order >= 0:  # first free place of each group, in ascending order
        free[order] = at
        at += len(members[order])
        order = higher[order]
    out = [-1] * n
    for k in range(-1, n):
        follower = n if k < 0 else out[k]
        j = follower - 1
        while j >= 0 and end[j] == follower:
            place = free[group[j]]
            out[place] = j
            free[group[j]] = place + 1
            j = smaller[j]
    return out
