"""Suffix arrays by linear grouping of suffixes along their Lyndon prefixes.

A suffix's group is the longest prefix of it that is smaller than all of its own proper
suffixes.  Groups are worked through from the largest down.  Each member points to the last
earlier suffix of a smaller group; the suffixes pointed at grow by the member's prefix and so
move up within their group, those with most pointers highest.  When all groups are final, one
sweep in ascending order places every suffix, and no rank is ever renamed.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order."""
    n = len(text)
    if not n:
        return []
    # A group is named by the place that its first suffix will have among all.
    by_byte: dict[int, list[int]] = {}
    for i, byte in enumerate(text):
        by_byte.setdefault(byte, []).append(i)
    group, size, members = [0] * n, [0] * n, {}
    place = 0
    for byte in sorted(by_byte):
        found = by_byte[byte]
        for i in found:
            group[i] = place
        members[place], size[place] = found, len(found)
        place += len(found)

    smaller = [-1] * n
    for g in range(n - 1, -1, -1):
        if not size[g]:
            continue
        pointed = []
        for i in sorted(members.pop(g)) if size[g] > 1 else members.pop(g):
            if group[i] != g:
                continue  # has moved up since
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed.append(j)
        if not pointed:
            continue
        if len(pointed) == 1:
            moves = ((1, pointed),)
        else:
            by_count: dict[int, list[int]] = {}
            for j, times in Counter(pointed).items():
                by_count.setdefault(times, []).append(j)
            moves = sorted(by_count.items(), reverse=True)
        for _, risen in moves:
            together: dict[int, list[int]] = {}
            for j in risen:
                together.setdefault(group[j], []).append(j)
            for old, rows in together.items():
                if len(rows) < size[old]:
                    size[old] -= len(rows)
                    new = old + size[old]
                    size[new], members[new] = len(rows), rows
                    for j in rows:
                        group[j] = new

    # The end of the text comes before everything; each placed suffix places those before it.
    order, front = [-1] * n, list(range(n))
    placed = [False] * n
    for k in range(-1, n):
        j = (order[k] if k >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[front[g]] = j
            front[g] += 1
            placed[j] = True
            j = smaller[j]
    return order
