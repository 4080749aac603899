"""Exact BPE token counts of every prefix of a text.

The encoding of a prefix ends with one token only: the one that follows the
encoding of a shorter prefix without merging into it.  So the count of every
prefix of a piece follows from those of shorter prefixes, and one pass over a
text answers how many tokens any truncation has, or where to cut for a given
budget, without encoding again.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsreel.llm.bpe import list_array, merge, read_file
from newsreel.llm.corpus import text_slices
from newsreel.llm.pretokens import split_pieces

#: Distinct pieces whose count a worker remembers.
CACHED_PIECES = 400_000
CACHED_PAIRS = 300_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files of this kind.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _raw(letters: dict[str, int], token: str) -> bytes:
    return bytes(letters[c] for c in token)


class PrefixCounter:
    """Counts for one tokenizer file."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)
        letters = byte_letters()
        raw = functools.partial(_raw, letters)
        self.ranks: dict[bytes, int] = {}
        for i, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(raw(left) + raw(right), i)
        self.longest = max(map(len, self.ranks), default=1)
        special = [t["content"] for t in model["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.totals: dict[str, int] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay as they are when they meet."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            known = merge(left + right, self.ranks) == ([left, right] if left else [right])
            self.pairs[left, right] = known
        return known

    def extend(self, piece: bytes, counts: list[int], last: list[bytes]) -> None:
        """Add the prefixes of ``piece`` that ``counts`` and ``last`` don't have yet."""
        ranks, pairs = self.ranks, self.pairs
        for end in range(len(counts), len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in ranks or end - start == 1:
                    stays = pairs.get((last[start], token))
                    if stays if stays is not None else self.apart(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break

    def piece_counts(self, piece: bytes) -> list[int]:
        """Tokens of the first 0, 1, 2, ... bytes of a piece."""
        counts, last = [0], [b""]
        self.extend(piece, counts, last)
        return counts

    def learn(self, pieces: Iterable[str]) -> None:
        """Remember the counts of new pieces; neighbours in order share prefixes."""
        counts, last, before = [0], [b""], b""
        for raw, piece in sorted((p.encode(), p) for p in pieces):
            same = 0
            for a, b in zip(raw, before):
                if a != b:
                    break
                same += 1
            del counts[same + 1:], last[same + 1:]
            self.extend(raw, counts, last)
            self.totals[piece] = counts[-1]
            before = raw

    def total(self, texts: list[str]) -> np.ndarray:
        """Tokens of each whole text: the counts of its longest prefix."""
        plain, owner, out = texts, None, np.zeros(len(texts), np.int64)
        if self.special and any(map(self.special.search, texts)):
            parts = [self.special.split(t) for t in texts]
            out += [len(p) - 1 for p in parts]
            owner = np.repeat(np.arange(len(texts)), list(map(len, parts)))
            plain = [x for p in parts for x in p]
        pieces, counts = split_pieces(plain)
        known = self.totals
        if len(known) > CACHED_PIECES:
            known.clear()
        self.learn(set(pieces).difference(known))
        sums = np.append(0, np.cumsum(np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))))
        ends = np.cumsum(counts)
        own = sums[ends] - sums[ends - counts]
        if owner is None:
            return out + own
        np.add.at(out, owner, own)
        return out

    def plain_prefixes(self, text: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters, without special tokens."""
        out: list[int] = []
        before, gap, gap_before = 0, "", 0  # gap: the white space that ends here, as one piece
        for piece in split_pieces([text])[0]:
            counts = self.piece_counts(piece.encode())
            sizes = np.cumsum([len(c.encode()) for c in piece])
            own = [before + counts[n] for n in sizes]
            if piece[0].isspace() and gap:
                own[0] = gap_before + self.piece_counts((gap + piece[0]).encode())[-1]
            if piece in ("'re", "'ve", "'ll"):
                own[1] = before + 2  # cut off there, it's an apostrophe and a letter
            if piece.isspace() and not gap:
                gap, gap_before = piece, before
            else:
                gap = ""
            out += own
            before += counts[-1]
        return out

    def prefixes(self, text: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of ``text``."""
        out, before, start = [], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            own = self.plain_prefixes(text[start:found.end() - 1])
            out += [before + n for n in own]
            whole = own[found.start() - start - 1] if found.start() > start else 0
            before += whole + 1
            out.append(before)
            start = found.end()
        return out + [before + n for n in self.plain_prefixes(text[start:])]


@functools.lru_cache(2)
def counter(definition: bytes) -> PrefixCounter:
    return PrefixCounter(definition)


def _each(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, column: str, kind: str,
          make) -> DataFrame:
    definition = read_file(tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(definition)
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), make(counts, texts)], ["id", column])

    id_kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {id_kind}, {column} {kind}").withColumnRenamed("id", id_col)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(id, token_counts): element k counts the tokens of the first k characters.

    Element 1 (Spark's first) is the first character.  A null or empty text has
    an empty array.  One row per input row; other columns are not looked at.
    """
    def make(counts: PrefixCounter, texts: list[str]) -> pa.Array:
        all_counts = [counts.prefixes(t) for t in texts]
        return list_array(np.array([n for x in all_counts for n in x], np.int32), list(map(len, all_counts)), pa.int32())

    return _each(docs, tokenizer_file, id_col, text_col, "token_counts", "array<int>", make)


def token_totals(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_tokens): only the last element of ``prefix_token_counts``, 0 for none."""
    return _each(docs, tokenizer_file, id_col, text_col, "n_tokens", "bigint",
                 lambda counts, texts: pa.array(counts.total(texts)))


def longest_within(token_counts: Column | str, budget: int) -> Column:
    """How many characters the longest prefix of at most ``budget`` tokens has."""
    return F.coalesce(F.array_max(F.transform(
        token_counts, lambda n, i: F.when(n <= budget, i + 1))), F.lit(0)).cast("int")
