"""The conversation trie, compared with a plain-Python version. All turns are made up."""

import random
from hashlib import sha256

import pytest

from audience_tags.llm import prefix_trie
from audience_tags.llm.prefix_trie import MessageQueue, conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, run string"


def plain_trie(turns, ids):
    """``(smallest member, depth)`` of each node to its other columns."""
    talks = {c: [] for c in ids}
    for c, turn, role, text in turns:
        talks[c].append(((turn is not None, turn), role or "", text or ""))
    members = {}
    for c in sorted(talks):
        said = tuple((r, t) for _, r, t in sorted(talks[c], key=lambda x: x[0]))
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append((c, d == len(said)))
    out = {}
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        longer = {n[:-1] for n in members if n}
        up = members[node[:-1]][0][0] if node else None
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c, end in held if end)
        children = sum(len(n) == len(node) + 1 for n in below)
        out[held[0][0], len(node)] = (up, len(held), children, sum(n not in longer for n in below), saved, sha256(ends.encode()).hexdigest())
    return out


def check(spark, turns, ids):
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(3)
    found = conversation_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(turns, ids)
    assert len(found) == len(plain_trie(turns, ids))


@pytest.mark.parametrize("shard, slice_", [(512, 1024), (3, 2)])
def test_all_nodes(spark, monkeypatch, shard, slice_):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "SLICE", slice_)
    r = random.Random(4)
    turns = [(c, k, r.choice("ua"), r.choice(["é", "bc", None])) for c in range(40) for k in range(r.randrange(1, 7))]
    turns += [(c, k, "u", "same") for c in (50, 51, 52) for k in range(9)] + [(60, None, None, ""), (60, 3, "a", "é"), (61, 0, "", None)]
    check(spark, turns, {t[0] for t in turns} | {7000, 7001})


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    check(spark, [], [5])


def test_a_full_queue_goes_on_from_disk():
    r = random.Random(6)
    queue, sent = MessageQueue(limit=50), [(r.randrange(40), k) for k in range(3000)]
    for message in sent:
        queue.push(message)
    assert len(queue.held) <= 50 and queue.runs
    for key in range(40):
        assert sorted(queue.pop((key,))) == sorted(m for m in sent if m[0] == key)
    assert not queue.held and not queue.runs
