import hashlib

import numpy as np

from tallyflow.llm.prefix_trie import MessageQueue, conversation_trie


def brute_trie(paths):
    """Rows of the trie for ``{conv_id: [(role, text), ...]}`` by looking at all nodes."""
    nodes = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(tuple(path[:depth]), []).append(conv_id)
    rows = []
    for node, members in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        children = lambda top: [other for other in below if len(other) == len(top) + 1 and other[:len(top)] == top]
        ends = ",".join(map(str, sorted(c for c in members if len(paths[c]) == len(node))))
        rows.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children(node)), sum(not children(other) for other in below),
                     sum((len(nodes[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_that_of_all_nodes(spark):
    rng = np.random.default_rng(4)
    said = ["", "hi", "naïve 𝒳", "what is it", "go on"]  # made up for the test
    paths = {0: [], 1: [("u", "hi"), ("a", "")], 2: [("u", ""), ("", "u")], 3: [("u", "hi"), ("a", "")], 5: [("u", "go on")] * 60, 6: [("u", "go on")] * 40}
    for conv_id in range(10, 260):
        paths[conv_id] = [("ua"[i % 2], said[int(rng.integers(0, len(said)))]) for i in range(int(rng.integers(0, 6)))]
    for conv_id in range(300, 420):  # the same conversation over and over
        paths[conv_id] = [("u", "hi"), ("a", "hi"), ("u", "go on")]
    rows = [(c, i or None, r or None, t or None, "x") for c, path in paths.items() for i, (r, t) in enumerate(path)] + [(None, 1, "u", "lost", "x")]
    schema = "conv_id int, turn int, role string, text string, shard string"
    turns = spark.createDataFrame(rows, schema).repartition(5)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in paths], "conv_id int"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_trie(paths)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_queue_returns_all_in_order():
    rng = np.random.default_rng(2)
    queue, waiting = MessageQueue(most=20), []
    for _ in range(1500):
        if waiting and rng.random() < 0.3:
            assert queue.first() == min(waiting)
            waiting.remove(queue.pop())
        else:
            message = tuple(rng.integers(0, 9, 3).tolist())
            waiting.append(message)
            queue.push(message)
    assert [queue.pop() for _ in sorted(waiting)] == sorted(waiting)
    assert queue.first() is None
