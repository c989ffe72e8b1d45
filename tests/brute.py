"""Plain-Python versions of the graph jobs, for small inputs in the tests."""

from __future__ import annotations


def keyword_sets(tags_list):
    out = []
    for tags in tags_list:
        if tags is None:
            continue
        out.append(sorted(set(tags.replace('"', "").split("|"))))
    return out


def components(tags_list):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ks in keyword_sets(tags_list):
        for k in ks:
            parent.setdefault(k, k)
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    return {k: min(members) for members in groups.values() for k in members}


def pagerank(tags_list, damping=0.85, iterations=300):
    sets = keyword_sets(tags_list)
    nodes = sorted({k for s in sets for k in s})
    idx = {k: i for i, k in enumerate(nodes)}
    n = len(nodes)
    w = {}
    for s in sets:
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                w[(a, b)] = w.get((a, b), 0) + 1
                w[(b, a)] = w.get((b, a), 0) + 1
    total = [0.0] * n
    for (a, _), c in w.items():
        total[idx[a]] += c
    r = [1.0 / n] * n
    for _ in range(iterations):
        dangling = sum(r[i] for i in range(n) if total[i] == 0)
        new = [(1 - damping) / n + damping * dangling / n] * n
        for (b, a), c in w.items():
            new[idx[a]] += damping * r[idx[b]] * c / total[idx[b]]
        r = new
    return dict(zip(nodes, r))


def similar_channels(rows, k=3):
    """rows: (channel_title, tags); top-k other channels by keyword Jaccard."""
    sets = {}
    for channel, tags in rows:
        if channel is None or tags is None:
            continue
        for t in tags.replace('"', "").split("|"):
            if t != "":
                sets.setdefault(channel, set()).add(t)
    out = []
    names = sorted(sets)
    for a in names:
        scored = []
        for b in names:
            if a == b:
                continue
            i = len(sets[a] & sets[b])
            if i:
                scored.append((-(i / len(sets[a] | sets[b])), b))
        for n, (neg, b) in enumerate(sorted(scored)[:k], start=1):
            out.append((a, n, b, -neg))
    return out
