"""Store token ids as raw binary files, and read documents back by key.

Documents are range-partitioned by id, so the files follow one another in
ascending id order.  Each task writes the ids of its range to one ``.ids``
file of little-endian unsigned integers (16 bits each when the vocabulary
allows it) and beside it an ``.index`` file with a minimal perfect hash of the
keys (``key_index``) and the offset of every document.  Files get names of
their own for each attempt; the catalogue, a Parquet table written by Spark's
commit protocol, names those that count, so a task that runs twice does no harm.
"""

from __future__ import annotations

import functools
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsreel.llm.bpe import read_file
from newsreel.llm.corpus import GROUP_BYTES, file_system, group_count, text_slices
from newsreel.llm.key_index import KeyIndex

#: Bytes of text in one file, and of text that is encoded in one step.
FILE_BYTES, STEP_BYTES = 512 << 20, 12 << 20
#: Distinct words whose ids a worker remembers, twice: those in use and those used before.
CACHED_WORDS = 200_000
#: Stands between words that are encoded together.
MARK = "\x01"


class WordEncoder:
    """Encode texts word by word with a tokenizer that drops white space.

    No token of such a tokenizer spans white space, so the ids of a text are those
    of its words, and each distinct word of a step is looked up once.  Unknown words
    are encoded many to a text.  If the tokenizer ignores case and parts words from
    punctuation, so does this before it looks for distinct ones.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.mark = ids(MARK)
        self.folds = ids("Été, No.1!A:b;") == ids("été , no .1 !a :b ;")
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def folded(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case with punctuation apart, which have the same ids.

        Texts with a special token's string are left alone.
        """
        lower = pc.ascii_lower(texts)
        plain = pc.replace_substring_regex(lower, r"([0-9a-zà-öø-ÿ])([.,!?;:])", r"\1 \2")
        for content in self.added:
            plain = pc.if_else(pc.match_substring(lower, content), texts, plain)
        return plain

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't known yet."""
        encode = lambda texts: self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        joined = [w for w in words if MARK not in w and not any(c in w.lower() for c in self.added)] if len(self.mark) == 1 else []
        for start in range(0, len(joined), 200):
            part = joined[start:start + 200]
            ids = np.array(encode([f" {MARK} ".join(part)])[0].ids, self.kind)
            ends = [*np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
            if len(ends) == len(part):
                self.words.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, [0, *(e + 1 for e in ends)], ends))
        rest = [w for w in words if w not in self.words]
        self.words.update((w, np.array(e.ids, self.kind).tobytes()) for w, e in zip(rest, encode(rest)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and how many each has."""
        split = pc.ascii_split_whitespace(self.folded(texts) if self.folds else texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > CACHED_WORDS:
            self.words, self.older = {"": b""}, self.words
        new = [w for w in distinct if w not in self.words]
        self.words.update((w, self.older[w]) for w in new if w in self.older)
        self.learn([w for w in new if w not in self.older])
        found = [self.words[w] for w in distinct]
        ids = np.frombuffer(b"".join(found), self.kind)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        starts, at = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        n = sizes[at]
        before = np.append(0, np.cumsum(n))
        places = np.repeat(starts[at] - before[:-1], n) + np.arange(before[-1])
        ends = before[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        return np.insert(ids[places], ends[1:], end_id), np.diff(ends) + 1


@functools.lru_cache(2)
def word_encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def steps(batches: Iterable[pa.RecordBatch], most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Join batches until they hold about ``most`` bytes of text."""
    held, size = [], 0
    for batch in text_slices(batches, most=most):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= most:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def file_count(docs: DataFrame, text_col: str) -> int:
    """Files of about ``FILE_BYTES`` of text; smaller ones where some cores had none."""
    small = group_count(docs, text_col)
    return max(-(-small * GROUP_BYTES // FILE_BYTES), min(small, 4 * docs.sparkSession.sparkContext.defaultParallelism))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write them to a new ``folder`` in ascending id order.

    Every document ends with ``end_id``; a null text has that id only.  Null
    ids come first.  Documents with equal ids are all kept, in an order that
    depends on their texts only.
    """
    definition = read_file(tokenizer_file)
    target, root = file_system(folder)
    target.create_dir(f"{root}/data", recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        store, base = file_system(folder)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        keys, sizes, ids = [], [], []
        with store.open_output_stream(f"{base}/data/{name}.ids") as out:
            for part in steps(batches):
                encoded, own = encoder.encode(pc.fill_null(part.column("text"), ""), end_id)
                out.write(encoded.tobytes())
                sizes.append(own)
                keys.append(np.stack([part.column(c).to_numpy() for c in ("key", "print")]))
                ids.append(part.column("id"))
        if not sizes:
            return
        key, prints = np.concatenate(keys, axis=1)
        starts = np.append(0, np.cumsum(np.concatenate(sizes)))
        data = io.BytesIO()
        np.save(data, starts)
        index = KeyIndex.build(key, prints).to_bytes()
        with store.open_output_stream(f"{base}/data/{name}.index") as out:
            out.write(len(data.getvalue()).to_bytes(8, "little") + data.getvalue() + index)
        order = np.lexsort((np.arange(len(key)), prints, key))
        same = np.append(False, (np.diff(key[order]) == 0) & (np.diff(prints[order]) == 0))
        runs = np.arange(len(key)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
        copies = np.empty(len(key), np.int64)
        copies[order] = runs
        at = 0
        for own in ids:
            n = len(own)
            yield pa.RecordBatch.from_arrays(
                [own, *(pa.array(x[at:at + n]) for x in (key, prints, copies)), pa.array([name] * n),
                 pa.array(np.full(n, shard, np.int32)), pa.array(np.full(n, starts[-1]))],
                ["id", "key", "print", "copy", "file", "shard", "shard_ids"])
            at += n

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col).alias("key"), F.xxhash64(F.lit("print"), F.col(id_col)).alias("print"),
                       F.xxhash64(text_col).alias("tie"))
    (rows.repartitionByRange(file_count(docs, text_col), "id", "tie").sortWithinPartitions("id", "tie")
     .drop("tie")
     .mapInArrow(write, f"id {kind}, key bigint, print bigint, copy bigint, file string, shard int, shard_ids bigint")
     .write.parquet(f"{folder}/catalogue"))


class TokenFile:
    """One pair of files, opened for look-ups by key."""

    def __init__(self, folder: str, name: str, kind: np.dtype):
        store, base = file_system(folder)
        with store.open_input_file(f"{base}/data/{name}.index") as f:
            size = int.from_bytes(f.read(8), "little")
            self.starts = np.load(io.BytesIO(f.read(size)))
            self.index = KeyIndex.from_bytes(f.read())
        self.payload = store.open_input_file(f"{base}/data/{name}.ids")
        self.kind = kind

    def read(self, document: int) -> np.ndarray:
        start, stop = self.starts[document:document + 2].tolist()
        width = self.kind.itemsize
        return np.frombuffer(self.payload.read_at((stop - start) * width, start * width), self.kind)


def read_tokens(spark: SparkSession, folder: str, vocabulary_size: int, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every stored document, from the files.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the document's ids as 32-bit little-endian integers.  Every document is
    looked up by its key, as a training job would do it.
    """
    width = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            files = np.array(batch.column("file").to_pylist())
            cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if files[a] != name:
                    name, opened = files[a], TokenFile(folder, files[a], width)
                part = batch.slice(a, b - a)
                found = opened.index.find(*(part.column(c).to_numpy() for c in ("key", "print", "copy")))
                if (found < 0).any():
                    raise ValueError(f"{name}.index lacks documents of the catalogue")
                sums = [zlib.crc32(opened.read(i).astype("<u4").tobytes()) for i in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("shard"), pa.array(opened.starts[found]),
                     pa.array(opened.starts[found + 1] - opened.starts[found]), pa.array(sums, pa.int64())],
                    ["id", "shard", "start", "n_tokens", "ids_crc32"])

    catalogue = spark.read.parquet(f"{folder}/catalogue")
    kind = catalogue.schema["id"].dataType.simpleString()
    found = catalogue.mapInArrow(read, f"id {kind}, shard int, start bigint, n_tokens bigint, ids_crc32 bigint")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (catalogue.groupBy("shard").agg(F.first("shard_ids").alias("ids"))  # one row per file
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base")))
    return (found.join(F.broadcast(shards), "shard")
            .select(F.col("id").alias(id_col), (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))
