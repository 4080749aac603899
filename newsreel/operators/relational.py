"""Grouping, ranking and row-multiplying operators that hold up under skew.

Per-group "pick one row" steps use aggregates (``max_by``/``min`` over a
struct) rather than ranking windows: aggregates combine partially before the
shuffle, so a key holding a third of all rows still spreads over many tasks.
Ranking windows are used only on already-aggregated, bounded inputs, where
Spark also applies a partial group limit before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsreel.session import job_path, run_tag
from newsreel.sources.sinks import materialize


def ordered_rank(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                 limit: int | None = None, name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` per partition in ``order``; keep ranks <= limit.

    ``order`` must end with a unique key so ties resolve the same way on
    every run.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition \
        else Window.orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    if limit is not None:
        out = out.where(F.col(name) <= limit)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Global top-k with a rank column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows and only k rows per task reach the final merge.  Ranking
    then runs over at most k rows.
    """
    return ordered_rank(df.orderBy(*order).limit(k), [], order, None, name)


def pick_by(group: Sequence[str], order_key: Column, value_cols: Sequence[str],
            df: DataFrame, largest: bool = True) -> DataFrame:
    """One row per group: the values of the row with the largest (or
    smallest) ``order_key``.  ``order_key`` should be unique within a group
    (a struct ending in an id) for a repeatable choice."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    agg = F.max_by(packed, order_key) if largest else F.min_by(packed, order_key)
    return (df.groupBy(*group).agg(agg.alias("_picked"))
              .select(*group, *[F.col(f"_picked.{c}").alias(c) for c in value_cols]))


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, without one task doing a huge copy.

    A row asking for n copies first becomes ceil(n / chunk) chunk rows, which
    are spread by a round-robin repartition, and only then is each chunk
    exploded to at most ``chunk`` rows.  The count column is dropped.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
                .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
                .withColumn("_size", F.least(n - F.col("_chunk") * chunk, F.lit(chunk))))
    spread = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism) \
        if chunks.isStreaming is False else chunks
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
                  .drop("_chunk", "_size", "_copy", count_col))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as the session shuffles to.

    For steps that take much time for few bytes, such as parsing: adaptive execution
    would join their small partitions into one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "pos",
                     partition: Sequence[str] = ()) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (within each ``partition`` key)
    without moving all rows of a key to one task.

    The rows are sorted into ranges and written once, each with its range and its
    place there.  Spark draws the limits of the ranges from a sample, so a second
    sort could cut them elsewhere; the written table can't change.  A row's
    position is its place plus the rows of its key in earlier ranges, a running
    total over one row per range and key.  Meant for few keys (search terms, or
    none); ``order`` must end with a unique key.
    """
    keys = list(partition)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts from 0 in each task
    ranges = (df.orderBy(*[F.col(k) for k in keys], *order)
                .withColumns({"_range": F.spark_partition_id(), "_place": place}))
    written = materialize(ranges, job_path(df.sparkSession, "tables", f"positions-{run_tag()}"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (written.groupBy("_range", *keys)
                      .agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
                      .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    same = F.lit(True)
    left, right = written.alias("l"), F.broadcast(offsets).alias("r")
    for column in ("_range", *keys):
        same = same & F.col(f"l.{column}").eqNullSafe(F.col(f"r.{column}"))
    return left.join(right, same).select(
        *[F.col(f"l.{c}") for c in df.columns],
        (F.col("r._before") + F.col("l._place") - F.col("r._first") + 1).alias(name))


#: A key with more rows than this is put in order day by day.
ROWS_AT_ONCE = 1_000_000


def totals_before(rows: DataFrame, key: str, time: str, values: dict[str, Column], stored: DataFrame | None = None) -> DataFrame:
    """Add each of ``values`` summed over the strictly earlier rows of the same ``key``, or null if there are none.

    Rows move once, to the task that puts those of their key in order.  A key with over
    ``ROWS_AT_ONCE`` rows is put in order within its days only, and each day starts from
    the totals of the days before it, so that key is spread over as many tasks as it has
    days.  ``stored`` has the same rows where those of ``rows`` are dear to work out again.
    """
    stored = rows if stored is None else stored
    counts = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    busy = [r[0] for r in counts.where(F.col("n") > ROWS_AT_ONCE).select(key).collect()]
    day = F.when(F.col(key).isin(busy), F.floor(F.unix_seconds(time) / 86_400))
    dated = lambda df: df.withColumns({"_at": F.unix_micros(time)} | ({"_day": day} if busy else {}))
    parts = [key, "_day"] if busy else [key]
    earlier = Window.partitionBy(*parts).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = spread(dated(rows), *parts).withColumns({name: F.sum(v).over(earlier) for name, v in values.items()})
    if busy:
        days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        before = (dated(stored.where(F.col(key).isin(busy))).groupBy(*parts).agg(*[F.sum(v).alias(name) for name, v in values.items()])
                  .select(*parts, *[F.sum(name).over(days).alias(f"_{name}") for name in values]))
        found = (found.join(before, parts, "left")
                 .withColumns({name: F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}") for name in values}))
    return found.drop("_at", "_day", *[f"_{name}" for name in values])


def rank_by_ranges(df: DataFrame, partition: Sequence[str], key: str, name: str = "rank",
                   width: int = 1 << 20) -> DataFrame:
    """Number rows 1, 2, ... per ``partition`` by an integer ``key`` that is
    unique within each partition, in one plan.

    Rows are numbered inside (partition, key range of ``width``) groups,
    which hold at most ``width`` rows whatever the partition's size; each
    group's offset is the running total of the counts of the partition's
    earlier ranges, a window over one row per non-empty range.
    """
    parts = list(partition)
    ranged = df.withColumn("_range", F.floor(F.col(key) / width))
    inner = ranged.withColumn(
        "_inner", F.row_number().over(Window.partitionBy(*parts, "_range").orderBy(key)))
    sizes = ranged.groupBy(*parts, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (inner.join(offsets.select(*parts, "_range", "_offset"), [*parts, "_range"])
                 .withColumn(name, F.col("_offset") + F.col("_inner"))
                 .drop("_range", "_inner", "_offset"))
