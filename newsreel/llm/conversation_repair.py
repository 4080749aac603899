"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns can be kept, deleted,
inserted (with an empty text) or given another role, each at a price.

The edits come from iterative-deepening A*: a depth-first search tries the edits
of each turn in the order of their letters (D, I, K, R) and gives up a branch once
its cost and a lower bound of the rest exceed a limit; the limit rises to the
least cost that was given up until a path is accepted.  States that failed are
remembered with their cost, so none is searched twice at that cost or more.  The
first accepted path is the cheapest, and of equally cheap ones the first in ASCII.

The search sees one letter for a turn's role and one for its fault.  Texts stay
in Spark's sort and pass through a task in batches, so a very long conversation
takes a few dozen bytes a turn.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsreel.llm.corpus import prepare

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANK, DUPLICATE, CUT_OFF, SOUND = b"bdt "
LEGAL = (b"su", b"ua", b"au")
#: Where a conversation stands: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that each role leads to from each state.
NEXT = ({b"s"[0]: SYSTEM, b"u"[0]: USER}, {b"u"[0]: USER}, {b"a"[0]: ASSISTANT}, {b"u"[0]: USER})
#: The state after the user or assistant turn that must come next, if any does.
DUE = (USER, USER, ASSISTANT, USER)
COMPLETE = (True, False, False, True)
FAR = 1 << 60
#: Conversations of up to so many turns have few patterns, whose edits a worker remembers.
SHORT, REMEMBERED = 12, 100_000


def prices(role: int, fault: int, state: int) -> tuple[int, int]:
    """What it costs to keep a turn and to give it the role that is due."""
    if fault in (BLANK, DUPLICATE):
        return FAR, FAR
    extra = TRUNCATED if fault == CUT_OFF else 0
    return extra if role in NEXT[state] else FAR, REROLE + extra


def lower_bounds(roles: bytes, faults: bytes) -> array:
    """For each turn and state, the least cost of the rest if any turn may be the last."""
    bounds = array("q", bytes(32 * (len(roles) + 1)))
    below = [0, 0, 0, 0]
    for i in range(len(roles) - 1, -1, -1):
        own = []
        for state in range(4):
            keep, change = prices(roles[i], faults[i], state)
            own.append(min(below[state] + DELETE, below[DUE[state]] + change,
                           FAR if keep == FAR else below[NEXT[state][roles[i]]] + keep))
        for _ in range(2):  # up to two inserted turns lead to every other state
            own = [min(own[state], own[DUE[state]] + INSERT) for state in range(4)]
        bounds[4 * i:4 * i + 4] = array("q", own)
        below = own
    return bounds


def search(roles: bytes, faults: bytes) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair."""
    n, bounds = len(roles), lower_bounds(roles, faults)
    limit = bounds[START]
    while True:
        beyond, failed = FAR, array("q", [FAR]) * (4 * n + 4)
        path, states, costs, tried = bytearray(), array("q", [START]), array("q", [0]), bytearray(1)
        while states:
            at, cost, edit = states[-1], costs[-1], tried[-1]
            i, state = at >> 2, at & 3
            if i == n and COMPLETE[state]:
                return cost, path.decode()
            if edit == 4:
                failed[at] = min(failed[at], cost)
                states.pop(), costs.pop(), tried.pop()
                if path:
                    path.pop()
                continue
            tried[-1] += 1
            if edit == 1:
                then, price = 4 * i + DUE[state], INSERT
            elif i == n:
                continue
            elif edit == 0:
                then, price = at + 4, DELETE
            else:
                price = prices(roles[i], faults[i], state)[edit - 2]
                if price == FAR:
                    continue
                then = 4 * (i + 1) + (NEXT[state][roles[i]] if edit == 2 else DUE[state])
            price += cost
            if price + bounds[then] > limit:
                beyond = min(beyond, price + bounds[then])
            elif price < failed[then]:
                path.append(b"DIKR"[edit])
                states.append(then), costs.append(price), tried.append(0)
        limit = beyond


recalled_search = functools.lru_cache(REMEMBERED)(search)


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with nulls as a space and the columns that put them in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
                        F.substring(text, 1, 64).alias("head"), F.md5(text.cast("binary")).alias("said"))


ORDER = ["turn", "role", "head", "said"]


def faults(turns: DataFrame) -> DataFrame:
    """One short row for each turn: its place, the first byte of its role and its first fault."""
    rows = in_order(turns)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), " ").otherwise("t")
    return rows.select("conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def mark_repeats(rows: DataFrame) -> DataFrame:
    """Turns that say what an earlier turn of their conversation said are duplicates."""
    copies = Window.partitionBy("conv_id", "role", "said").orderBy("turn")
    return rows.withColumn("copy", F.row_number().over(copies)).withColumn(
        "fault", F.when((F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))


PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def plan_conversation(turns: list[np.ndarray], roles: bytes, marks: bytes) -> tuple:
    """The counts of a conversation, and the cost and letters of its edits."""
    numbers = np.concatenate(turns)
    gaps = int(numbers[-1] - numbers[0]) + 1 - int((np.diff(numbers) != 0).sum()) - 1 if len(numbers) else 0
    illegal = sum(roles[i:i + 2] not in LEGAL for i in range(len(roles) - 1))
    cost, edits = (recalled_search if len(roles) <= SHORT else search)(roles, marks)
    return gaps, marks.count(BLANK), marks.count(DUPLICATE), marks.count(CUT_OFF), illegal, cost, edits


def plan_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan one conversation after another; rows come sorted and may span batches."""
    own, turns, roles, marks = None, [], bytearray(), bytearray()
    for batch in batches:
        done = []
        ids = batch.column("conv_id").to_numpy()
        letters = "".join(c if c in ("s", "u", "a") else "-" for c in batch.column("initial").to_pylist()).encode()
        found = "".join(batch.column("fault").to_pylist()).encode()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if ids[a] != own:
                if own is not None:
                    done.append((own, *plan_conversation(turns, bytes(roles), bytes(marks))))
                own, turns, roles, marks = int(ids[a]), [], bytearray(), bytearray()
            turns.append(batch.column("turn").slice(a, b - a).drop_null().to_numpy())
            roles += letters[a:b]
            marks += found[a:b]
        yield plan_rows(done)
    if own is not None:
        yield plan_rows([(own, *plan_conversation(turns, bytes(roles), bytes(marks)))])


def plan_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PLAN.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string() if name == "audit" else pa.int64())
                                       for i, name in enumerate(names)], names)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has conv_id (an integer), turn, role and text; other columns are
    ignored.  Turns are ordered by number, null first, then by role and text (of
    texts that agree in 64 characters, by a hash).  A null role or text is a space;
    turns without a conv_id are left out.
    ``conversations`` may list more conv_ids; those without turns have no faults.

    Returns conv_id; gaps (turn numbers missing between the first and the last);
    blank, duplicate and truncated (turns by their first fault: no text, role and
    text as in an earlier turn, no end of a sentence); illegal (neighbours whose
    roles can't follow one another); cost; and audit, a letter for each edit.
    """
    prepare(turns.sparkSession)
    rows = mark_repeats(faults(turns))
    plans = (rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "copy")
             .select("conv_id", "turn", "initial", "fault").mapInArrow(plan_each, PLAN))
    if conversations is None:
        return plans
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return ids.join(plans, "conv_id", "left").fillna(0).fillna("", ["audit"])


REPAIRED = "conv_id bigint, position bigint, role string, text string"


def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, str, str]]]]:
    """Each batch with the repaired turns (conv_id, position, role, text) that it completes.

    A conversation's row with its edits comes before its turns.
    """
    conv_id, edits, at, state, position = None, "", 0, START, 0

    def due() -> tuple[int, int, str, str]:
        nonlocal state, position
        state, position = DUE[state], position + 1
        return conv_id, position, "user" if state == USER else "assistant", ""

    def inserted() -> Iterator[tuple[int, int, str, str]]:
        nonlocal at
        while at < len(edits) and edits[at] == "I":
            at += 1
            yield due()

    for batch in batches:
        out = []
        for own, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conv_id, edits, at, state, position = own, audit, 0, START, 0
                out += inserted()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                state, position = NEXT[state][ord(role[0])], position + 1
                out.append((conv_id, position, role, text))
            elif edit == "R":
                out.append((*due()[:3], text))
            out += inserted()
        yield batch, out


def turns_with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its turns in order, whole in one partition."""
    rows = in_order(turns).withColumn("place", F.lit(1))
    both = plans.withColumn("place", F.lit(0)).unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "place", *ORDER).drop("place", "head", "said", "turn")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the conversations after the edits of ``plan_repairs``."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in edited(batches):
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in
                                              enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             ["conv_id", "position", "role", "text"])

    return turns_with_plans(turns, plans).mapInArrow(apply, REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of ``plan_repairs`` and ``repaired_sha256``, the hash of the repaired
    conversation's ``role:text`` lines.  Texts are hashed as they pass by."""
    names = [field.split()[0] for field in PLAN.split(", ")]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, running = None, None
        for batch, rows in edited(batches):
            plans = batch.filter(pc.is_valid(batch.column("audit"))).select(names).to_pylist()
            done, at = [], 0
            for conv_id, position, role, text in [*rows, (None, 0, "", "")]:
                while at < len(plans) and (conv_id is None or plan is None or plan["conv_id"] != conv_id):
                    if plan:
                        done.append((*plan.values(), running.hexdigest()))
                    plan, running, at = plans[at], hashlib.sha256(), at + 1
                if conv_id is not None:
                    running.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
            yield report_rows(done)
        if plan:
            yield report_rows([(*plan.values(), running.hexdigest())])

    def report_rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*names, "repaired_sha256"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string() if i > 6 else pa.int64())
                                           for i in range(len(columns))], columns)

    plans = plan_repairs(turns, conversations)
    return turns_with_plans(turns, plans).mapInArrow(digest, f"{PLAN}, repaired_sha256 string")
