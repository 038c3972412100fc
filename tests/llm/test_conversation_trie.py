"""The conversation trie against one that is built turn by turn."""

import hashlib
import random
from collections import Counter

import pytest

from termsift.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, path string"


def _expected(rows, extra=()):
    held = {c: [] for c in extra}
    for c, turn, role, text in rows:
        if c is not None:
            held.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    held = {c: tuple((role, text) for _, _, role, text in sorted(turns)) for c, turns in held.items()}
    nodes = {}
    for c, turns in held.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    inside = {node: [other for other in nodes if other[:len(node)] == node] for node in nodes}
    children = Counter(node[:-1] for node in nodes if node)
    found = Counter()
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(c for c in members if held[c] == node))
        found[(min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node],
               sum(not children[other] for other in inside[node]),
               sum((len(nodes[other]) - 1) * len(other[-1][1]) for other in inside[node] if other),
               hashlib.sha256(ends.encode()).hexdigest())] += 1
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: common first turns, copies, one long chat, null turns, roles, texts and ids, repeated rows."""
    rng = random.Random(4)
    found = []
    for c in range(120):
        for turn in range(rng.randint(1, 5)):
            found.append((c * 50, turn if turn or c % 9 else None, rng.choice(["user", "user", None]), rng.choice(["hé", "ho", "", None])))
    found += [(7001, turn, "user", f"turn {turn}") for turn in range(60)] + [(7002, turn, "user", f"turn {turn}") for turn in range(3)]
    return [*found, found[0], found[5], (None, 1, "user", "of no chat")]


def test_nodes_match_a_trie_built_turn_by_turn(spark, rows):
    turns = spark.createDataFrame([(*row, 1, "p") for row in rows], SCHEMA).repartition(3)
    assert Counter(map(tuple, conversation_trie(turns).collect())) == _expected(rows)
    ids = spark.createDataFrame([(c,) for c in (0, 3, 9999, None)], "conv_id long")
    assert Counter(map(tuple, conversation_trie(turns, ids).collect())) == _expected(rows, (3, 9999))


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
