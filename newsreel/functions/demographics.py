"""Age bands and genre expansion, built from the constants in ``schemas``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsreel.schemas import AGE_EDGES, AGE_LABELS, GENRES


def age_group(age: Column) -> Column:
    """Left-closed age band label, null outside the bands or for null age."""
    expr = None
    bounds = AGE_EDGES + [None]
    for low, high, label in zip(bounds[:-1], bounds[1:], AGE_LABELS):
        cond = age >= low if high is None else (age >= low) & (age < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_labels() -> Column:
    """The band labels as an array literal (to generate the band domain)."""
    return F.array(*[F.lit(label) for label in AGE_LABELS])


def genre_list() -> Column:
    """Display names of the flags equal to 1, in catalogue order."""
    names = F.array(*[F.when(F.col(c) == 1, F.lit(n)) for c, n in GENRES])
    return F.filter(names, lambda x: x.isNotNull())


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (item_id, genre) whose flag equals 1.

    Unpivoting the catalogue (not the joined ratings) keeps the expansion
    proportional to the catalogue, and lets the genre filter run before any
    join.
    """
    return (movies.select("item_id", F.explode(genre_list()).alias("genre")))

