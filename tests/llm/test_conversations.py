"""The tree of shared beginnings equals one built turn by turn in memory."""

import hashlib
import random
import zlib

from transitlake.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def _rows():
    """Conversations made up for the test: shared starts, copies, nulls, ties and a long one."""
    rng = random.Random(3)
    said = ["", "hi", "olá você", "why?", "🙂 ok", None]
    rows = []
    for conv in [*range(0, 40), *range(100, 130), 205, 300, -7]:
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(said)))
    rows += [(50, t, "user", said[t % 5]) for t in range(600)]
    rows += [(51, 1, "user", "b"), (51, 1, "user", "a"), (51, None, "user", "c"), (51, None, "user", "c")]
    rows += [(None, 1, "user", "nobody's"), (60, None, None, None)]
    return [(*r, "x", "y") for r in rows]


def _expected(rows):
    own = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 6
        family = conv - (conv % 100 if conv >= 0 else -(-conv % 100))
        whole = tuple(own.get(family, [])[:h] + turns[h:])
        for depth in range(len(whole) + 1):
            members.setdefault(whole[:depth], []).append((conv, len(whole) == depth))
    inner = {node[:-1] for node in members if node}
    out = {}
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c, last in convs if last))
        parent = min(members[node[:-1]])[0] if node else None
        out[min(convs)[0], len(node)] = (
            parent, len(convs), sum(len(n) == len(node) + 1 for n in under),
            sum(n not in inner for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def _tree(lists):
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in C.prefix_tree(lists).collect()}


def test_tree_equals_one_built_in_memory(spark):
    rows = _rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert _tree(C.with_family_start(C.turn_lists(frame))) == _expected(rows)


def test_turnless_and_absent_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert _tree(C.turn_lists(empty)) == {}
    lists = spark.createDataFrame([(4, []), (2, [])], f"conv_id long, turns {C._TURNS}")
    ends = hashlib.sha256(b"2,4").hexdigest()
    assert _tree(lists) == {(2, 0): (None, 2, 0, 1, 0, ends)}


def test_ids_beyond_one_chunk_are_joined_in_order(spark):
    ids = list(range(-5000, 9000))
    lists = spark.range(-5000, 9000).selectExpr("id AS conv_id", f"CAST(array() AS {C._TURNS}) AS turns")
    joined = ",".join(map(str, ids)).encode()
    assert _tree(lists)[-5000, 0][-1] == hashlib.sha256(joined).hexdigest()
