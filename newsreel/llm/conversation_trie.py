"""The trie of conversation prefixes, with what sharing them would save.

A turn's id has a fixed width: a hash of its role and text, and the length of
its text, both big-endian.  A conversation is the string of its turns' ids, and
equal conversations are one string with a list of members.  The strings are cut
into ranges of bounded size in ascending order, each range becomes an adaptive
radix tree (``radix_tree``), and every depth of the tree that lies between two
turns is a node of the trie.

Only nodes on the path to the first or last string of a range can go on in
another range.  Each range counts such a node's own part, counts a node as new
only where no earlier range has it, and the parts are added up afterwards; a
beginning that a third of all conversations share is one row per range there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsreel.llm.corpus import prepare, stored
from newsreel.llm.radix_tree import Node, agreement, build

HASH_BYTES, LENGTH_BYTES = 12, 4
TURN_BYTES = HASH_BYTES + LENGTH_BYTES
#: Bytes of keys in one range, which is one task's tree.
RANGE_BYTES = 4 << 20
NODE = ("depth int, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends_sha256 string, parent_conv_id bigint, node binary, parent binary")


def turn_id(role: Column, text: Column) -> Column:
    """``TURN_BYTES`` as hex digits: what a turn says, then how many characters its text has."""
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(F.substring(said, 1, 2 * HASH_BYTES), F.lower(F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0")))


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, key): the ids of each conversation's turns in order.

    A turn takes ``TURN_BYTES`` here, however long its text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    ids = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", role.alias("role"), turn_id(role, text).alias("id")).alias("at"))
    keys = ids.groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("at"))["id"], "")).alias("key"))
    return (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(keys, "conv_id", "left")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce("key", F.lit(b"")).alias("key")))


def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of equal keys, with its members as decimal text.  Rows come sorted."""
    for batch in batches:
        keys, members = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        runs = list(zip(starts, [*starts[1:], len(keys)]))
        yield pa.RecordBatch.from_pydict({
            "key": pa.array([keys[a] for a, _ in runs], pa.binary()),
            "conv_id": pa.array([members[a] for a, _ in runs], pa.int64()),
            "n": pa.array([b - a for a, b in runs], pa.int64()),
            "members": pa.array([",".join(map(str, members[a:b])) for a, b in runs], pa.string())})


def hash_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key, with the hash of its whole list.

    The lists come piece by piece in order and are never held together.
    """
    key, first, n, digest = None, None, 0, None
    for batch in batches:
        done: list[tuple] = []
        for own, conv_id, count, members in zip(*(c.to_pylist() for c in batch.columns)):
            if own != key:
                if digest:
                    done.append((key, first, n, digest.hexdigest()))
                key, first, n, digest = own, conv_id, 0, hashlib.sha256()
            digest.update((b"," if n else b"") + members.encode())
            n += count
        yield member_rows(done)
    if digest:
        yield member_rows([(key, first, n, digest.hexdigest())])


def member_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"key": pa.binary(), "conv_id": pa.int64(), "n": pa.int64(), "ends": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())],
                                      list(kinds))


def distinct_conversations(keys: DataFrame) -> DataFrame:
    """(key, conv_id, n, ends): each distinct conversation, its smallest member,
    how many it has, and the SHA-256 of their ids in ascending order."""
    runs = (keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
            .mapInArrow(list_members, "key binary, conv_id bigint, n bigint, members string"))
    return (runs.repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(hash_members, "key binary, conv_id bigint, n bigint, ends string"))


def path_names(key: bytes, depth: int) -> list[bytes]:
    """A name for each prefix of ``key`` that ends at a turn, up to ``depth`` bytes."""
    running, names = hashlib.md5(), []
    for at in range(0, depth + 1, TURN_BYTES):
        running.update(key[at - TURN_BYTES:at] if at else b"")
        names.append(running.copy().digest())
    return names


def common_turns(a: bytes, b: bytes | None) -> int:
    """Bytes of whole turns that two keys begin with; -1 without a second key."""
    return -1 if b is None else agreement(a, b) // TURN_BYTES * TURN_BYTES


def trie_nodes(table: pa.Table, edges: pa.Table) -> pa.Table:
    """The trie nodes of one range of keys, in ``NODE`` columns.

    ``edges`` has the last key before the range and the first one after it.  A
    node that another range has too gets a name, and its counts are those of
    this range.
    """
    table = table.sort_by("key")
    keys, ids, counts, ends = (table.column(c).to_pylist() for c in ("key", "conv_id", "n", "ends"))
    before = common_turns(keys[0], edges.column("before")[0].as_py())
    after = common_turns(keys[-1], edges.column("after")[0].as_py())
    names = {True: path_names(keys[0], before), False: path_names(keys[-1], after)}
    last = len(keys) - 1

    order: list[tuple[Node, int, int, int]] = []  # node, depth above it, its own, place of its parent
    stack = [(build(keys), -1, -1)]
    while stack:
        node, top, parent = stack.pop()
        end = top + 1 + len(node.prefix)
        stack += [(below, end, len(order)) for below in node.children]
        order.append((node, top, end, parent))

    out: list[list] = []
    # Of what lies below: members, smallest member, first and last key, topmost trie nodes
    # (place and whether they are new), leaves, saved tokens.
    found: list[tuple[int, int, int, int, list[tuple[int, bool]], int, int] | None] = [None] * len(order)
    for place in range(len(order) - 1, -1, -1):
        node, top, end, parent = order[place]
        total, low, first, final, tops, leaves, saved = found[place] or (0, None, last, 0, [], 0, 0)
        found[place] = None
        if node.value is not None:
            i = node.value
            total, low = total + counts[i], ids[i] if low is None else min(low, ids[i])
            first, final = min(first, i), max(final, i)
        for depth in range(end // TURN_BYTES * TURN_BYTES, top, -TURN_BYTES):
            earlier, later = first == 0 and depth <= before, final == last and depth <= after
            exact = node.value if depth == end else None
            leaves += exact is not None and not tops and not later
            length = int.from_bytes(keys[first][depth - LENGTH_BYTES:depth]) if depth else 0
            saved += total * length - (0 if earlier else length)
            name = names[earlier][depth // TURN_BYTES] if earlier or later else None
            for below, _ in tops:
                out[below][7:] = [None, out[below][8], name] if name else [low, out[below][8], None]
            out.append([depth // TURN_BYTES, low, total, sum(new for _, new in tops), leaves, saved,
                        None if exact is None else ends[exact], None, name, None])
            tops = [(len(out) - 1, not earlier)]
        if parent >= 0:
            if found[parent] is None:
                found[parent] = total, low, first, final, tops, leaves, saved
            else:
                n, least, a, b, others, more, kept = found[parent]
                others += tops
                found[parent] = n + total, min(least, low), min(a, first), max(b, final), others, more + leaves, kept + saved
    kinds = [pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                    names=[field.split()[0] for field in NODE.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, one row each.

    ``turns`` has conv_id (an integer), turn, role and text; other columns are
    ignored.  Turns are ordered by number, null first, then by role and a hash of
    the text; a null role or text is an empty one, and repeated rows are turns of
    their own.  Turns without a conv_id are left out.  ``conversations`` may list more conv_ids, for those without turns.

    Returns conv_id (the smallest member, that is, conversation that begins so),
    depth in turns, parent_conv_id (null for the root, of depth 0), n_convs
    (members), n_children, n_leaves and saved_tokens (characters that needn't be
    read again if members share their beginning), both with all nodes below, and
    ends_sha256 (hash of the ids of members that end here).  No conversation, no row.
    """
    spark = turns.sparkSession
    prepare(spark)
    keys = conversation_keys(turns, turns if conversations is None else conversations)
    whole = stored(distinct_conversations(keys), "conversations")
    size = whole.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-size // RANGE_BYTES))
    # Written with its range, as a range is drawn from a sample and may differ the next time.
    dealt = stored(whole.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()), "ranges")
    in_order = Window.orderBy("range")  # one row for each range
    edges = (dealt.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
             .select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))
    parts = stored(dealt.groupBy("range").cogroup(edges.groupBy("range")).applyInArrow(trie_nodes, NODE), "trie-nodes")

    merged = parts.where("node IS NOT NULL").groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent"))
    nodes = parts.where("node IS NULL").drop("node").unionByName(merged.drop("node"), allowMissingColumns=True)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    named = (nodes.where("parent IS NOT NULL").join(above, "parent")
             .withColumn("parent_conv_id", F.col("above")).drop("above"))
    empty = hashlib.sha256().hexdigest()
    return nodes.where("parent IS NULL").unionByName(named).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
