"""Byte-level BPE: encode documents to token ids, and decode ids to bytes.

Texts are split by array scans (``pretokens``), each distinct piece is merged
once and kept in a bounded cache, and every token keeps the byte offset at
which it ends.  Decoding copies all tokens of a batch to their offsets in one
numpy step.  Both run within the partitions the documents lie in: no shuffle.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsreel.llm.corpus import slices, text_slices
from newsreel.llm.pretokens import split_pieces

#: Distinct pieces that a worker remembers; beyond it the cache starts anew.
CACHED_PIECES = 250_000
LONG_PIECE = 200
#: Text that is encoded at a time, and tokens that are decoded at a time.  A worker takes
#: many times their size for it, and keeps much of that for as long as it lives.
STEP_BYTES, STEP_TOKENS = 1 << 20, 1 << 18
#: Bytes of pieces, padded to the longest, that are merged at a time.
MERGED_BYTES = 1 << 16
NEVER = 1 << 60


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Join neighbours, lowest rank first and leftmost among equals."""
    if len(piece) > LONG_PIECE:
        return merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    order = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while order and (low := min(order)) < NEVER:
        i = order.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del order[i]
        if i:
            order[i - 1] = ranks.get(parts[i - 1] + parts[i], NEVER)
        if i < len(order):
            order[i] = ranks.get(parts[i] + parts[i + 1], NEVER)
    return parts


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """``merge`` with a heap of candidates, for pieces of any length."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at i
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, a, b = heapq.heappop(heap)
        mid = end[a]
        if mid == 0 or mid >= n or end[mid] != b:
            continue  # one of the two parts has been merged meanwhile
        end[a], end[mid] = b, 0
        if b < n:
            before[b] = a
            if (r := ranks.get(piece[a:end[b]])) is not None:
                heapq.heappush(heap, (r, a, end[b]))
        if (p := before[a]) >= 0 and (r := ranks.get(piece[p:b])) is not None:
            heapq.heappush(heap, (r, p, b))
    parts, a = [], 0
    while a < n:
        parts.append(piece[a:end[a]])
        a = end[a]
    return parts


class Vocabulary:
    """Token ranks of one file, with the pieces merged so far."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines())}
        self.none = max(self.ranks.values()) + 1
        tokens = [b""] * self.none
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.pieces: dict[str, bytes] = {}

    @functools.cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens in order, and the token each makes; workers that decode need none."""
        keys, made = [NEVER], [self.none]
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    keys.append(left * self.none + right)
                    made.append(rank)
        order = np.argsort(keys)
        return np.array(keys)[order], np.array(made, np.int32)[order]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens make, or ``none``."""
        pairs, made = self.joins
        keys = left.astype(np.int64) * self.none + right
        at = np.searchsorted(pairs, keys)
        return np.where((pairs[at] == keys) & (right < self.none), made[at], self.none)

    def merge_all(self, pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """(position, ids) of each piece: all pieces take their next merge at once."""
        sizes = np.array(list(map(len, pieces)))
        width = int(sizes.max())
        ids = np.full((len(pieces), width + 1), self.none, np.int32)
        ids[np.arange(width + 1) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        order, rows = self.join(ids[:, :-1], ids[:, 1:]), np.arange(len(pieces))
        while len(rows):
            at = order.argmin(axis=1) if order.shape[1] else np.zeros(len(rows), int)
            low = order[np.arange(len(rows)), at] if order.shape[1] else np.full(len(rows), self.none)
            done = low == self.none
            lengths = (ids[done] < self.none).sum(axis=1)
            for row, n, own in zip(rows[done].tolist(), lengths.tolist(), ids[done]):
                yield row, own[:n].tobytes()
            ids, order, rows, at, low = (x[~done] for x in (ids, order, rows, at, low))
            each, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            later = columns > at[:, None]
            ids = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[each, at] = low
            order = np.where(later[:, :-1], order[:, 1:], order[:, :-1])
            inner = at < order.shape[1]
            order[each[inner], at[inner]] = self.join(low[inner], ids[each[inner], at[inner] + 1])
            inner = at > 0
            order[each[inner], at[inner] - 1] = self.join(ids[each[inner], at[inner] - 1], low[inner])

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge new pieces and remember their ids."""
        rest: list[tuple[int, bytes, str]] = []
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                self.pieces[piece] = np.int32(whole).tobytes()
            elif len(raw) > LONG_PIECE:
                self.pieces[piece] = np.array([self.ranks[p] for p in merge_long(raw, self.ranks)], np.int32).tobytes()
            else:
                rest.append((len(raw), raw, piece))
        rest.sort(reverse=True)  # the first piece of a part is its longest
        start = 0
        while start < len(rest):
            part = rest[start:start + MERGED_BYTES // rest[start][0]]
            for i, ids in self.merge_all([raw for _, raw, _ in part]):
                self.pieces[part[i][2]] = ids
            start += len(part)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        pieces, counts = split_pieces(texts)
        known = self.pieces
        if len(known) > CACHED_PIECES:
            known.clear()
        self.learn(set(pieces).difference(known))
        found, out, start = list(map(known.__getitem__, pieces)), [], 0
        for n in counts.tolist():
            out.append(np.frombuffer(b"".join(found[start:start + n]), np.int32))
            start += n
        return out

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The bytes of tokens that lie one after another from ``starts`` on."""
        sizes = self.sizes[ids]
        source = np.repeat(self.starts[ids] - starts, sizes)
        source += np.arange(len(source))
        return self.bytes[source]


@functools.lru_cache(2)
def vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def list_array(values: np.ndarray, counts: Iterable[int], kind: pa.DataType) -> pa.ListArray:
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, token_ids, token_ends) of every document, one row per input row.

    ``token_ends`` holds the byte offset at which each token ends, so any part
    of the ids can be traced to its place in the text.  A null text is encoded
    like the empty one, to no tokens.  ``ranks_file`` (base64 token and rank
    per line) is read on the driver and sent along with the tasks.
    """
    lines = read_file(ranks_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines)
        for part in text_slices(batches, most=STEP_BYTES):
            ids = words.encode([t or "" for t in part.column("text").to_pylist()])
            flat = np.concatenate(ids)
            counts = np.array(list(map(len, ids)))
            ends = np.cumsum(words.sizes[flat])
            first = np.cumsum(counts) - counts
            before = np.append(0, ends)[first]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), list_array(flat, counts, pa.int32()),
                 list_array(ends - np.repeat(before, counts), counts, pa.int32())],
                ["id", "token_ids", "token_ends"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(encode, f"id {kind}, token_ids array<int>, token_ends array<int>")
            .withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (id, token_ids, token_ends) with the ``decoded`` bytes."""
    lines = read_file(ranks_file)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines)
        for part in batches:
            for rows in slices(part, part.column("token_ids").value_lengths().to_numpy(), STEP_TOKENS):
                ids, ends = rows.column("token_ids"), rows.column("token_ends")
                counts = ids.value_lengths().to_numpy()
                flat, stop = ids.flatten().to_numpy(), ends.flatten().to_numpy().astype(np.int64)
                last = np.cumsum(counts) - 1
                sizes = np.where(counts > 0, stop[last] if len(stop) else 0, 0)
                base = np.cumsum(sizes) - sizes
                out = words.decode(flat, stop - words.sizes[flat] + np.repeat(base, counts))
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(rows),
                                               [None, pa.py_buffer(offsets), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([rows.column("id"), ids, binary],
                                                 ["id", "token_ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), "token_ids", "token_ends")
    return (rows.mapInArrow(decode, f"id {kind}, token_ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col))
