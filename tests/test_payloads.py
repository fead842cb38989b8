from tallyflow.operators.payloads import parse_payloads


def test_json_payload_fields(spark):
    texts = [
        '{"user": "u1", "action": "View", "n": 12, "tags": ["a", "b"]}',
        '{"user": "u2", "action": "view", "n": "12", "tags": [1, "a"]}',
        '{"user": 5, "n": 12.5, "tags": []}',
        '{"action": "like", "n": null, "meta": {"k": 1}}',
        '{"user": "u3", "action": "vi',
        "[1, 2]",
        "null",
        "plain text",
        '{"a": 1} trailing',
        '{"n": -3, "tags": ["x", null]}',
    ]
    records = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)], "partition int, offset int, ts timestamp, text string")
    df = parse_payloads(records)
    got = {r.offset: (r.valid, r.user, r.action, r.n, r.tags) for r in df.collect()}
    assert got[0] == (True, "u1", "View", 12, ["a", "b"])
    assert got[1] == (True, "u2", "view", None, None)
    assert got[2] == (True, None, None, None, [])
    assert got[3] == (True, None, "like", None, None)
    for i in (4, 5, 6, 7, 8):
        assert got[i] == (False, None, None, None, None)
    assert got[9] == (True, None, None, -3, None)
