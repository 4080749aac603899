"""The operators on conversations against brute force.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newsreel.llm import conversation_repair as repair
from newsreel.llm.conversation_trie import prefix_trie
from newsreel.llm.radix_tree import build

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, audit string, node string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "own", "own") for r in rows], TURNS).repartition(7)


def by_turn(rows) -> dict[int, list]:
    """Each conversation's turns in order: null numbers first, ties by role and text."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [x[2:] for x in sorted(turns)] for conv_id, turns in found.items()}


# ------------------------------------------------------------------ trie

def shared_beginnings() -> list[tuple]:
    draw = random.Random(3)
    rows = []
    for conv_id in range(300):
        length = draw.choice((0, 1, 2, 3, 5, 8)) if conv_id % 3 else 4
        for turn in range(length):
            said = "hello" if turn == 0 else f"é{draw.randint(0, 2) if conv_id % 3 else 0}"
            rows.append((conv_id, turn, ("user", "assistant")[turn % 2], said * (turn + 1)))
    rows += [(900, t, "user", f"turn {t}") for t in range(700)]                    # a very long one
    rows += [(901, t, "user", f"turn {t}") for t in range(500)]                    # and its beginning
    rows += [(902, None, None, None), (902, None, "user", None), (902, 1, None, "x"), (902, 1, None, "x")]
    return rows + [(None, 0, "user", "no conversation")]


def trie_by_hand(rows, extra) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    told = by_turn(rows) | {c: [] for c in extra}
    names = {}
    for conv_id, turns in sorted(told.items()):
        path = 0
        members[0, None].append(conv_id)
        at = (0, None)
        for depth, turn in enumerate(turns, 1):
            path = names.setdefault((path, turn), len(names) + 1)
            at = (depth, path)
            members[at].append(conv_id)
        ends[at].append(conv_id)
    parent = {path: above for (above, _), path in names.items()}
    said = {path: turn for (_, turn), path in names.items()}
    key = lambda path, depth: (depth, path or None)
    below = defaultdict(list)
    for depth, path in members:
        if depth:
            below[key(parent[path], depth - 1)].append((depth, path))
    out, sums = [], {}
    for at in sorted(members, key=lambda x: -x[0]):
        depth, path = at
        own = (len(members[at]) - 1) * len(said[path][1]) if depth else 0
        leaves = sum(sums[b][0] for b in below[at]) if below[at] else 1
        saved = own + sum(sums[b][1] for b in below[at])
        sums[at] = leaves, saved
        above = min(members[key(parent[path], depth - 1)]) if depth else None
        out.append((min(members[at]), depth, above, len(members[at]), len(below[at]), leaves, saved,
                    sha(",".join(map(str, sorted(ends[at]))))))
    return sorted(out, key=repr)


def test_trie_equals_brute_force(spark):
    rows = shared_beginnings()
    found = prefix_trie(table(spark, rows), spark.range(1000).select(F.col("id").alias("conv_id")).where("id < 310 OR id > 899"))
    extra = [c for c in (*range(310), *range(900, 1000)) if c not in by_turn(rows)]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == trie_by_hand(rows, extra)


def test_trie_without_conversations_is_empty(spark):
    assert prefix_trie(table(spark, [])).count() == 0


def test_radix_tree_grows_through_all_layouts():
    draw = random.Random(5)
    keys = sorted({bytes(draw.choices(range(256), k=draw.randint(0, 3))) for _ in range(5000)} | {b"a" * 500})
    root = build(keys)
    layouts, found, stack = set(), {}, [(root, b"")]
    while stack:
        node, path = stack.pop()
        path += node.prefix
        layouts.add(type(node.children).__name__)
        if node.value is not None:
            found[path] = node.value
        stack += [(below, path + bytes([b])) for b in range(256) if (below := node.children.get(b))]
    assert found == {k: i for i, k in enumerate(keys)} and layouts == {"Sorted", "Indexed", "Direct"}


# ---------------------------------------------------------------- repair

def cheapest_by_hand(roles: bytes, marks: bytes) -> tuple[int, str]:
    """Dijkstra over whole edit strings: the least cost, then the first in ASCII."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", i, due))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if marks[i:i + 1] not in (b"b", b"d"):
                extra = 3 * (marks[i:i + 1] == b"t")
                role = chr(roles[i])
                if role == due or role == "s" and not last:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role))
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, due))


def test_search_finds_the_first_of_the_cheapest_edits():
    draw = random.Random(11)
    for _ in range(3000):
        n = draw.randint(0, 14)
        roles = bytes(draw.choices(b"suua-a", k=n))
        marks = bytes(draw.choices(b"   bdt", k=n))
        assert repair.search(roles, marks) == cheapest_by_hand(roles, marks), (roles, marks)


def test_search_of_a_very_long_conversation():
    draw = random.Random(12)
    roles, marks = bytes(draw.choices(b"suuaa-", k=60_000)), bytes(draw.choices(b"     bdt", k=60_000))
    cost, edits = repair.search(roles, marks)
    assert len(edits) - edits.count("I") == 60_000 and cost > 60_000


def damaged_turns() -> list[tuple]:
    draw = random.Random(13)
    texts = ["Fine.", "Good!", "Really?", "cut off", "", " \n", None, "  end. \t", "Fine.", "é.", "." + " " * 2000 + "x"]
    rows = [(conv_id, draw.choice((None, *range(12))), draw.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None)),
             draw.choice(texts)) for conv_id in range(150) for _ in range(draw.randint(1, 9))]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(0, 5000)]
    return rows + rows[:40] + [(None, 1, "user", "No conversation.")]


def report_by_hand(turns) -> tuple:
    """turns: (number, role, text) in order."""
    seen, marks = set(), b""
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        marks += b"b" if not body else b"d" if (role, text) in seen else b" " if body[-1] in ".!?" else b"t"
        seen.add((role, text))
    roles = "".join(role[0] if role[:1] in ("s", "u", "a") and role else "-" for _, role, _ in turns).encode()
    numbers = {t for t, *_ in turns if t is not None}
    cost, edits = cheapest_by_hand(roles, marks)
    out, rest, last = [], iter(turns), ""
    for edit in edits:
        due = "a" if last == "u" else "u"
        _, role, text = next(rest) if edit != "I" else (0, "", "")
        if edit == "D":
            continue
        role = role if edit == "K" else {"u": "user", "a": "assistant"}[due]
        last = role[0]
        out.append(f"{role}:{text}")
    illegal = sum(roles[i:i + 2] not in (b"su", b"ua", b"au") for i in range(len(roles) - 1))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, marks.count(b"b"), marks.count(b"d"),
            marks.count(b"t"), illegal, cost, edits, sha("\n".join(out)))


@pytest.fixture(scope="module")
def damaged(spark):
    rows = damaged_turns()
    order = lambda r: (r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3])
    told = defaultdict(list)
    for r in sorted((r for r in rows if r[0] is not None), key=order):
        told[r[0]].append((r[1], *order(r)[2:]))
    return table(spark, rows).cache(), told


def test_repairs_equal_brute_force(spark, damaged):
    turns, told = damaged
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(turns, spark.range(-2, 501).withColumnRenamed("id", "conv_id")).collect()}
    assert found == {c: report_by_hand(told.get(c, [])) for c in range(-2, 501)}


def test_repaired_turns_are_sound(damaged):
    turns, told = damaged
    found = defaultdict(list)
    for r in repair.repaired_turns(turns, repair.plan_repairs(turns)).collect():
        found[r.conv_id].append((r.position, r.role, r.text))
    for conv_id, own in found.items():
        own.sort()
        roles = [role[0] for _, role, _ in own]
        assert [p for p, *_ in own] == list(range(1, len(own) + 1))
        assert "".join(roles[roles[0] == "s":]) == "ua" * (len(roles) // 2)


def test_repair_without_conversations(spark):
    assert repair.repair_report(table(spark, [])).count() == 0
