"""The conversation trie against a plain Python one. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from crosswave.llm import digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, turns string, depth int"


def conversations(seed: int) -> list[tuple]:
    """Conversations with shared openings, equal ones, nulls, repeated rows and a very long text."""
    dice = random.Random(seed)
    rows = []
    for conv in range(200):
        length = 0 if conv == 3 else dice.choice([1, 1, 2, 3, 5, 12])
        for turn in range(length):
            text = dice.choice(["hi", "hello ä", "", None]) if conv % 3 else "same"
            rows.append((conv, turn if turn else None, dice.choice(["user", None]) if conv % 3 else "user", text, "in", 0))
    rows += [(500, 0, "user", "long " * 20_000, None, None), (501, 0, "user", "long " * 20_000, None, None)]
    return rows + [(None, 0, "user", "no conversation", None, None)]


def plain_trie(rows: list[tuple]) -> dict[tuple[int, int], tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(turns):
        path = tuple(t[1:] for t in sorted(turns[conv], key=lambda t: t[0]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])

    def below(path):
        found = [below(c) for c in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found)

    return {(m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), len(children[p]), *below(p), ends[p]) for p, m in list(members.items())}


@pytest.mark.parametrize("range_turns", [1 << 17, 40, 3])
def test_equals_a_plain_trie_for_every_number_of_ranges(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    rows = conversations(range_turns)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.conversation_turns(table))
    listed = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r["ids"][0]):
        listed[r["conv_id"], r["depth"]] += r["ids"]
    found = nodes.collect()
    got = {(r["conv_id"], r["depth"]): (*r[2:], listed[r["conv_id"], r["depth"]]) for r in found}
    assert len(got) == len(found)
    assert got == plain_trie(rows)
    hashed = {(r[0], r[1]): r[2] for r in digests.digest_of_lists(ends, ["conv_id", "depth"], "ids", "sha").collect()}
    assert hashed == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in listed.items() if v}


def test_turnless_conversations_and_an_empty_table(spark):
    convs = spark.createDataFrame([(7, []), (4, None)], "conv_id long, turns array<binary>")
    nodes, ends = prefix_trie.prefix_trie(convs)
    assert [tuple(r) for r in nodes.collect()] == [(4, 0, None, 2, 0, 1, 0)]
    assert [r["ids"] for r in ends.collect()] == [[4, 7]]
    nodes, ends = prefix_trie.prefix_trie(convs.limit(0))
    assert nodes.count() == ends.count() == 0
