"""Sparse Gram matrix G = X^T X of a long-form matrix, by column blocks.

``X`` is given as non-zero cells ``(row, col, value)`` (users x titles, say).
``G[a, b]`` sums ``x[row, a] * x[row, b]`` over rows, and ``C[a, b]`` counts
the rows holding both columns.  These are the co-occurrence statistics of
item-to-item similarity.

Pairs are never emitted as rows.  Columns are hashed into ``n_blocks``
blocks and numbered within each block; the rows of each pair of blocks are
hashed into chunks.  Every cell is sent to the pairs of its block with the blocks that its
row has cells in, and each (chunk, block pair) group accumulates its rows' products
into one array per block pair with numpy, emitting only the non-zero
entries.  Partial sums are then added per column pair.  So:

* a row with very many cells (a hot user) is split across block pairs, and
  a column with very many cells (a hot item) across chunks;
* every group holds at most about ``GROUP_CELLS`` cells and one block-pair array,
  and products are expanded in bounded batches;
* the shuffle carries each cell at most once per block that its row occupies,
  plus pre-summed partials.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsreel.session import ship_package

# Columns per block (a block pair's sums fit a 512 x 512 array) and cells
# per (chunk, block pair) group; products are accumulated in batches of at
# most PAIR_BATCH cell pairs, so a task's memory stays bounded.
BLOCK_COLUMNS = 512
GROUP_CELLS = 1_000_000
PAIR_BATCH = 4_000_000

PARTIAL_SCHEMA = T.StructType([
    T.StructField("lo", T.IntegerType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("g", T.DoubleType()),
    T.StructField("c", T.LongType()),
])


def column_index(cells: DataFrame, col: str, n_blocks: int) -> DataFrame:
    """(col, block, idx, block_cells): a hash block per column, a dense number within
    its block, and how many cells the block has.  The windows are partitioned by
    block, so they run as ``n_blocks`` parallel sorts of one row per column."""
    block = F.pmod(F.xxhash64(F.col(col)), F.lit(n_blocks)).cast("int")
    own = Window.partitionBy("block")
    return (cells.groupBy(col).agg(F.count(F.lit(1)).alias("n")).withColumn("block", block)
                 .select(col, "block", (F.row_number().over(own.orderBy(col)) - 1).cast("int").alias("idx"),
                         F.sum("n").over(own).alias("block_cells")))


def _accumulate(lo_rows, lo_idx, lo_val, hi_start, hi_count, hi_idx, hi_val,
                width: int, diagonal: bool, g: np.ndarray, c: np.ndarray) -> None:
    """Add the outer products of each row's lo cells and hi cells into the
    flat ``width * width`` arrays g (sum of products) and c (count)."""
    k = hi_count[lo_rows]
    total = int(k.sum())
    if total == 0:
        return
    rep = np.repeat(np.arange(len(lo_rows)), k)
    seg_start = np.cumsum(k) - k
    other = hi_start[lo_rows][rep] + (np.arange(total) - seg_start[rep])
    a, b = lo_idx[rep], hi_idx[other]
    prod = lo_val[rep] * hi_val[other]
    if diagonal:
        keep = a <= b
        a, b, prod = a[keep], b[keep], prod[keep]
    key = a * width + b
    g += np.bincount(key, weights=prod, minlength=width * width)
    c += np.bincount(key, minlength=width * width)


def _block_products(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial sums of one (chunk, lo, hi) group.

    Cells of each block are sorted by row; for every row the products of
    its lo cells with its hi cells are expanded with ``np.repeat`` and
    summed with ``np.bincount``, a batch of rows at a time.  The work is the
    number of cell pairs sharing a row, not the size of a dense product.
    """
    lo, hi = int(pdf["lo"].iat[0]), int(pdf["hi"].iat[0])
    _, row_pos = np.unique(pdf["r"].to_numpy(), return_inverse=True)
    n_rows = int(row_pos.max()) + 1
    blocks = pdf["block"].to_numpy()
    idx = pdf["idx"].to_numpy().astype(np.int64)
    vals = pdf["v"].to_numpy(dtype="float64")
    width = int(idx.max()) + 1

    def side(b: int):
        sel = np.nonzero(blocks == b)[0]
        order = sel[np.argsort(row_pos[sel], kind="stable")]
        counts = np.bincount(row_pos[order], minlength=n_rows)
        starts = np.cumsum(counts) - counts
        return row_pos[order], idx[order], vals[order], starts, counts

    lo_rows, lo_idx, lo_val, lo_start, lo_count = side(lo)
    hi_rows, hi_idx, hi_val, hi_start, hi_count = (lo_rows, lo_idx, lo_val, lo_start, lo_count) \
        if hi == lo else side(hi)
    g = np.zeros(width * width)
    c = np.zeros(width * width, dtype=np.int64)
    # Batches of whole rows whose pair counts add up to about PAIR_BATCH.
    pairs_per_row = lo_count * hi_count
    cum = np.cumsum(pairs_per_row)
    first = 0
    while first < n_rows:
        last = int(np.searchsorted(cum, (cum[first - 1] if first else 0) + PAIR_BATCH,
                                   side="right"))
        last = max(last, first + 1)
        a0, a1 = lo_start[first], lo_start[last - 1] + lo_count[last - 1]
        _accumulate(lo_rows[a0:a1], lo_idx[a0:a1], lo_val[a0:a1], hi_start, hi_count,
                    hi_idx, hi_val, width, hi == lo, g, c)
        first = last
    nz = np.nonzero(c)[0]
    return pd.DataFrame({"lo": lo, "i": (nz // width).astype("int32"), "hi": hi,
                         "j": (nz % width).astype("int32"), "g": g[nz], "c": c[nz]})


def spread_cells(cells: DataFrame, row: str, col: str, value: str, index: DataFrame) -> DataFrame:
    """Each cell once for every pair of blocks that it has a part in, with its group.

    A pair's rows are divided into as many chunks as its two blocks have cells for, so
    a block with a very popular column gets more chunks than others.  Chunks are dealt
    by a hash and aim at half of ``GROUP_CELLS``, which leaves room for uneven ones.
    """
    located = (cells.select(F.col(row).alias("r"), F.col(col), F.col(value).cast("double").alias("v"))
                    .join(index, col))
    # A row's cells meet only in the blocks that the row has cells in.
    occupied = located.groupBy("r").agg(F.collect_set(F.struct("block", "block_cells")).alias("blocks"))
    other = F.col("other.block")
    most = F.col("block_cells") + F.when(other != F.col("block"), F.col("other.block_cells")).otherwise(0)
    chunks = F.ceil(2 * most / GROUP_CELLS)
    return (located.join(occupied, "r").withColumn("other", F.explode("blocks"))
                   .select(F.pmod(F.xxhash64("r"), chunks).cast("int").alias("chunk"), "r", "block", "idx", "v",
                           F.least("block", other).alias("lo"), F.greatest("block", other).alias("hi")))


def gram(cells: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """(col_a, col_b, g, c) for every column pair with col_a <= col_b (by
    block and number; callers order names themselves) sharing a row.

    The diagonal (col_a == col_b) is included.  The number of blocks follows from
    that of distinct columns, and the size of groups from the cells of each block.
    """
    ship_package(cells.sparkSession)
    n_cols = cells.agg(F.count_distinct(col)).first()[0]
    index = column_index(cells, col, max(1, math.ceil(n_cols / BLOCK_COLUMNS)))
    partial = (spread_cells(cells, row, col, value, index).groupBy("chunk", "lo", "hi")
               .applyInPandas(_block_products, PARTIAL_SCHEMA))
    summed = (partial.groupBy("lo", "i", "hi", "j")
                     .agg(F.sum("g").alias("g"), F.sum("c").alias("c")))
    a = index.select(F.col("block").alias("lo"), F.col("idx").alias("i"),
                     F.col(col).alias(f"{col}_a"))
    b = index.select(F.col("block").alias("hi"), F.col("idx").alias("j"),
                     F.col(col).alias(f"{col}_b"))
    return (summed.join(a, ["lo", "i"]).join(b, ["hi", "j"])
                  .select(f"{col}_a", f"{col}_b", "g", "c"))


def ordered_pairs(g: DataFrame, col: str) -> DataFrame:
    """Gram entries as pairs with ``a < b`` by value (diagonal dropped)."""
    a, b = F.col(f"{col}_a"), F.col(f"{col}_b")
    return (g.where(a != b)
             .select(F.least(a, b).alias(f"{col}_a"), F.greatest(a, b).alias(f"{col}_b"),
                     "g", "c"))
