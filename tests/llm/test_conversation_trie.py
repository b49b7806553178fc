import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from adlens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(rows):
    """All openings of the rebuilt conversations, built as lists of turns."""
    own = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 6
        turns = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [other for other in below if max(n for _, n in members[other]) == len(other)]
        ends = ",".join(str(c) for c, n in sorted(convs) if n == len(node))
        found.append((
            min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs), sum(len(other) == len(node) + 1 for other in below),
            len(leaves), sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=lambda r: r[:2])


def trie(spark, rows):
    head = (F.crc32(F.col("conv_id").cast("string")) % 6).cast("int")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), F.col("conv_id") - F.col("conv_id") % 100, head)
    return sorted((tuple(r)[:8] for r in found.collect()), key=lambda r: r[:2])


# The conversations are made up for the test.
def conversations(seed):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(450), 120) + [100, 300]:
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, turn if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None, "c" * 70]), "own"))
    return rows + rows[:30]


@pytest.mark.parametrize("ids_at_once", [2, 1000])
def test_every_node_equals_a_trie_of_rebuilt_turns(spark, monkeypatch, ids_at_once):
    monkeypatch.setattr("adlens.llm.conversation_trie.IDS_AT_ONCE", ids_at_once)
    rows = conversations(1) + [(None, 1, "user", "left out", "")]
    assert trie(spark, rows) == by_hand(rows)


def test_copies_and_one_very_long_conversation(spark):
    copies = [(c, t, "user", f"turn {t}", "") for c in range(500, 900) for t in range(3)]
    rows = copies + [(7, t, "user", f"turn {t}", "") for t in range(400)]
    assert trie(spark, rows) == by_hand(rows)


def test_no_conversations(spark):
    assert trie(spark, []) == []
