"""Groups of similar documents by comparing every pair."""


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent=80):
    """The smallest linked id for each ``(doc_id, text)``."""
    sets = {}
    for doc_id, text in rows:
        sets.setdefault(frozenset(shingles(text, size)), []).append(doc_id)
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        a, b = sorted((root(a), root(b)))
        parent[b] = a

    kinds = [(s, ids) for s, ids in sets.items() if s]
    for i, (s, ids) in enumerate(kinds):
        for other in ids[1:]:
            link(ids[0], other)
        for t, others in kinds[:i]:
            if 100 * min(len(s), len(t)) >= percent * max(len(s), len(t)) and 100 * len(s & t) >= percent * len(s | t):
                link(ids[0], others[0])
    return {doc_id: root(doc_id) for doc_id, _ in rows}
