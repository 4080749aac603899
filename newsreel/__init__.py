"""newsreel: rating analytics and news-article scoring as Spark DataFrame jobs.

Two families of jobs live here:

* rating analytics over a users / ratings / movies star schema (mean age per
  occupation, top-rated movies, top genre per demographic, title-to-title
  Pearson similarity, data-quality reports, sketches, a factor model), and
* article scoring over stored search-result pages and article pages (link
  extraction, text extraction and cleaning, search, repeatable scoring and a
  versioned keyed score store).

Every job is a function of DataFrames; the ``plans`` modules add thin
``(spark, tables_dir)`` entry points that read the Parquet tables by name.
"""

__version__ = "0.1.0"
