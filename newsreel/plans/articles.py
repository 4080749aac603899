"""Article jobs: result links, article text, search, scoring and the store.

The stored search-result pages and article pages stand in for the live
sites.  The pipeline is: result links of each search page -> first five
distinct links -> latest stored fetch of each linked url -> title and
cleaned body -> one article per title -> repeatable score -> upsert into the
versioned score store.

HTML is parsed once per needed page, after the joins that decide which
pages are needed; the rest is Spark expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsreel.functions.html import result_links_udf, source_of_url
from newsreel.functions.text import WHITESPACE_CLASS, clean_text, hash_score, normalise_label, word_count
from newsreel.functions.utc import utc_date, utc_month
from newsreel.operators.copies import copy_groups
from newsreel.operators.minhash import near_duplicates
from newsreel.operators.relational import ordered_rank, pick_by, rank_by_ranges, spread
from newsreel.plans.page_texts import with_text
from newsreel.schemas import SENTIMENT_SCORES
from newsreel.session import input_tag, job_path, run_tag, ship_package
from newsreel.sources.sinks import materialize, read_latest, version_path, write_version
from newsreel.sources.tables import Tables, read_table_or_empty, table_version

LINKS_PER_SEARCH = 5


# ------------------------------------------------------------ extraction

def result_links(search_pages: DataFrame) -> DataFrame:
    """Every result link of every search page: (page_id, position, url),
    positions 1.. in document order, repeats kept."""
    ship_package(search_pages.sparkSession)
    links = result_links_udf(F.col("html"), F.col("url"), F.col("source"))
    return (search_pages.select("page_id", F.posexplode(links).alias("pos", "url"))
                        .select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                                "url"))


def first_distinct_links(links: DataFrame, k: int = LINKS_PER_SEARCH) -> DataFrame:
    """The first k distinct urls of each page: (page_id, link_rank, article_url).

    A url's place is its first position; ranking runs on one row per
    (page, url), within a page."""
    firsts = links.groupBy("page_id", "url").agg(F.min("position").alias("first_pos"))
    ranked = ordered_rank(firsts, ["page_id"], [F.col("first_pos")], k, name="link_rank")
    return ranked.select("page_id", "link_rank", F.col("url").alias("article_url"))


FETCH_COLUMNS = ("page_id", "fetched_at", "http_status")


def latest_fetches(article_pages: DataFrame) -> DataFrame:
    """Per url: ``FETCH_COLUMNS`` of the latest fetch (fetched_at, then page_id)
    and n_fetches.  The pages themselves aren't read; see ``with_html``."""
    latest = F.max_by(F.struct(*FETCH_COLUMNS), F.struct("fetched_at", "page_id"))
    return (article_pages.groupBy("url")
                         .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_fetches"))
                         .select("url", *[f"_l.{c}" for c in FETCH_COLUMNS], "n_fetches"))


def with_html(fetches: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Fetch the pages of the chosen ``fetches`` by page_id, after the choice is made."""
    return fetches.join(article_pages.select("page_id", "html"), "page_id")


def stored_articles(article_pages: DataFrame) -> DataFrame:
    """Latest fetch of each url with status 200, with its text extracted
    for the site its host belongs to."""
    ok = with_html(latest_fetches(article_pages).where(F.col("http_status") == 200), article_pages)
    return with_text(ok.withColumn("source", source_of_url(F.col("url"))))


def extract_pages(article_pages: DataFrame) -> DataFrame:
    """Every fetch with source, title, content and word count."""
    withsrc = article_pages.withColumn("source", source_of_url(F.col("url")))
    return with_text(withsrc).withColumn("n_words", word_count(F.col("content")))


# --------------------------------------------------------------- collect

def collected_links(search_pages: DataFrame) -> DataFrame:
    """First five distinct links of each search page with the page's
    source, ticker and fetch time."""
    firsts = first_distinct_links(result_links(search_pages))
    meta = search_pages.select("page_id", "source", "ticker",
                               F.col("fetched_at").alias("search_fetched_at"))
    return firsts.join(meta, "page_id")


def collect(search_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Collected articles: one row per (search page, link rank).

    Each linked url is parsed once per site profile, from its latest fetch;
    a url without a stored page gets null title and content.
    """
    links = collected_links(search_pages)
    wanted = links.select(F.col("article_url").alias("url"), "source").distinct()
    latest = latest_fetches(article_pages).join(wanted, "url")
    parsed = with_text(with_html(latest, article_pages)) \
        .select(F.col("url").alias("article_url"), "source", "title", "content")
    return (links.join(parsed, ["article_url", "source"], "left")
                 .select("page_id", "source", "ticker", "link_rank", "article_url",
                         "title", "content", "search_fetched_at"))


def collect_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return collect(t.search_pages, t.article_pages).drop("search_fetched_at")


# ---------------------------------------------------------------- scores

def score_batch(collected: DataFrame) -> DataFrame:
    """One (title, score) per exact title: the last collected article in
    (search fetch time, search page, link rank) order."""
    titled = collected.where(F.col("title").isNotNull())
    last = pick_by(["title"], F.struct("search_fetched_at", "page_id", "link_rank"),
                   ["content"], titled)
    return last.select("title", hash_score(F.col("content")).alias("score"))


def upsert(store: DataFrame, batch: DataFrame, key: str = "title") -> DataFrame:
    """Rows of ``batch`` replace stored rows with the same key or are added;
    stored keys missing from the batch keep their row."""
    kept = store.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*store.columns))


STORED_SCORES = T.StructType([*SENTIMENT_SCORES.fields, T.StructField("source_version", T.StringType())])


def score_store_root(spark: SparkSession, tables_dir: str) -> str:
    return job_path(spark, "stores", input_tag(tables_dir), "sentiment_scores")


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score store as earlier runs left it, or the table ``sentiment_scores``
    that it starts from (empty while there is none).

    Every stored row names the version of the table that its store grew from.  Once
    the table is replaced, rows of the old one no longer count, and the store
    starts from the new table.
    """
    table = read_table_or_empty(spark, tables_dir, "sentiment_scores")
    stored = read_latest(spark, score_store_root(spark, tables_dir), STORED_SCORES)
    if stored is None:
        return table
    stored = stored.where(F.col("source_version") == table_version(spark, tables_dir, "sentiment_scores"))
    return table if stored.isEmpty() else stored.drop("source_version")


def upsert_scores(spark: SparkSession, tables_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the score store, commit it as a new version and return it."""
    version = table_version(spark, tables_dir, "sentiment_scores")
    after = upsert(current_scores(spark, tables_dir), batch)
    root = score_store_root(spark, tables_dir)
    number = write_version(after.withColumn("source_version", F.lit(version)), root)
    return spark.read.schema(STORED_SCORES).parquet(version_path(root, number)).drop("source_version")


def article_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the collected articles and upsert them into ``sentiment_scores``;
    a missing store is created."""
    t = Tables(spark, tables_dir)
    batch = score_batch(collect(t.search_pages, t.article_pages))
    return upsert_scores(spark, tables_dir, batch)


def upsert_changes(before: DataFrame, batch: DataFrame, after: DataFrame) -> DataFrame:
    """Per title in ``before`` or in ``after``, the store after ``batch``:
    inserted, updated or kept, with the old and new score."""
    b = before.select("title", F.col("score").alias("old_score"), F.lit(True).alias("_before"))
    n = batch.select("title", F.lit(True).alias("_batch"))
    a = after.select("title", F.col("score").alias("new_score"))
    return (a.join(b, "title", "full").join(n, "title", "left")
             .select("title",
                     F.when(F.col("_before").isNull(), "inserted")
                      .when(F.col("_batch").isNotNull(), "updated")
                      .otherwise("kept").alias("change"),
                     "old_score", "new_score"))


def score_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a run of ``article_scores`` makes of the table ``sentiment_scores``."""
    t = Tables(spark, tables_dir)
    batch = materialize(score_batch(collect(t.search_pages, t.article_pages)),
                        f"{work_folder(spark, tables_dir)}/scored")
    return upsert_changes(read_table_or_empty(spark, tables_dir, "sentiment_scores"), batch,
                          upsert(current_scores(spark, tables_dir), batch))


def daily_runs(collected: DataFrame) -> DataFrame:
    """What one scoring run per UTC day of searches writes, oldest day first:
    (run_date, title, score, change).

    ``change`` is 'inserted' on the first day that has the title, 'updated' on
    later ones.  All days are scored together; the runs differ by a grouping key.
    """
    titled = (collected.where(F.col("title").isNotNull())
                       .withColumn("run_date", utc_date(F.col("search_fetched_at"))))
    last = pick_by(["run_date", "title"], F.struct("search_fetched_at", "page_id", "link_rank"),
                   ["content"], titled)
    first_day = F.min("run_date").over(Window.partitionBy("title"))
    return last.select("run_date", "title", hash_score(F.col("content")).alias("score"),
                       F.when(F.col("run_date") == first_day, "inserted").otherwise("updated")
                        .alias("change"))


def backfill_article_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the score store of a fresh install from all stored searches, and
    return what the run of each day wrote.

    The store is a table of its own, committed as a new version with one row per
    title; stored scores of other jobs aren't read, so a repeat gives the same.
    """
    t = Tables(spark, tables_dir)
    runs = materialize(daily_runs(collect(t.search_pages, t.article_pages)),
                       f"{work_folder(spark, tables_dir)}/daily_runs")
    store = pick_by(["title"], F.col("run_date"), ["score"], runs)
    write_version(store, job_path(spark, "stores", input_tag(tables_dir), "backfilled_scores"))
    return runs


def monthly_sentiment(search_pages: DataFrame, article_pages: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean stored score per company and UTC month of the article's latest fetch.

    An article (source and url) counts once for every company whose search found
    it, whatever the case and outer white space of the name.
    """
    edge = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    found = (collect(search_pages, article_pages).where(F.col("title").isNotNull())
             .select(F.lower(F.regexp_replace("ticker", edge, "")).alias("company"),
                     "source", "article_url", "title").distinct())
    months = latest_fetches(article_pages).select(
        F.col("url").alias("article_url"), utc_month(F.col("fetched_at")).alias("month"))
    return (found.join(months, "article_url").join(scores.select("title", "score"), "title", "left")
                 .groupBy("company", "month")
                 .agg(F.count(F.lit(1)).alias("n_articles"), F.count("score").alias("n_scored"),
                      F.avg("score").alias("mean_score")))


def company_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_sentiment(t.search_pages, t.article_pages,
                             read_table_or_empty(spark, tables_dir, "sentiment_scores"))


def score_every_article(article_pages: DataFrame) -> DataFrame:
    """Every stored article (latest fetch, status 200, a headline) scored."""
    arts = stored_articles(article_pages).where(F.col("title").isNotNull())
    return arts.select("url", "title", hash_score(F.col("content")).alias("score"))


def score_all_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_every_article(Tables(spark, tables_dir).article_pages)


# ----------------------------------------------------------- page reports

def extract_result_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_links(Tables(spark, tables_dir).search_pages)


def extract_article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = extract_pages(Tables(spark, tables_dir).article_pages)
    return pages.select("page_id", "url", "title", "content", "n_words")


def strip_markup(pages: DataFrame) -> DataFrame:
    """The cleaning rule applied to raw HTML: nothing decoded, script text
    kept."""
    return pages.select("page_id", clean_text(F.col("html")).alias("text"))


def strip_page_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_markup(Tables(spark, tables_dir).article_pages)


def latest_article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_fetches(Tables(spark, tables_dir).article_pages)
    return latest.select("url", "page_id", "fetched_at", "http_status", "n_fetches")


def links_without_page(search_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Collected links whose url matches no stored article url exactly."""
    firsts = first_distinct_links(result_links(search_pages))
    stored = article_pages.select(F.col("url").alias("article_url"))
    return firsts.join(stored, "article_url", "left_anti") \
        .select("page_id", "link_rank", "article_url")


def unresolved_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links_without_page(t.search_pages, t.article_pages)


def title_edits(article_pages: DataFrame) -> DataFrame:
    """Urls whose extracted headline changed between fetches."""
    titled = extract_pages(article_pages).where(F.col("title").isNotNull())
    order = F.struct("fetched_at", "page_id")
    return (titled.groupBy("url")
                  .agg(F.count_distinct("title").alias("n_titles"),
                       F.min_by("title", order).alias("first_title"),
                       F.max_by("title", order).alias("last_title"))
                  .where(F.col("n_titles") >= 2))


def edited_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_edits(Tables(spark, tables_dir).article_pages)


def hit_summary(search_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Per (source, exact ticker): searches, links taken, distinct urls and
    distinct urls with a stored page."""
    searches = search_pages.groupBy("source", "ticker").agg(F.count(F.lit(1)).alias("n_searches"))
    links = collected_links(search_pages)
    stored = article_pages.select(F.col("url").alias("article_url")).distinct() \
        .withColumn("_stored", F.lit(True))
    marked = links.join(stored, "article_url", "left")
    per_group = (marked.groupBy("source", "ticker")
                       .agg(F.count(F.lit(1)).alias("n_links"),
                            F.count_distinct("article_url").alias("n_urls"),
                            F.count_distinct(F.when(F.col("_stored"), F.col("article_url")))
                             .alias("n_resolved")))
    zero = F.lit(0).cast("bigint")
    return (searches.join(per_group, ["source", "ticker"], "left")
                    .select("source", "ticker", "n_searches",
                            *[F.coalesce(c, zero).alias(c)
                              for c in ("n_links", "n_urls", "n_resolved")]))


def search_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hit_summary(t.search_pages, t.article_pages)


def page_issues(article_pages: DataFrame) -> DataFrame:
    """Pages that cannot yield a complete article, with the first issue."""
    pages = extract_pages(article_pages)
    issue = (F.when(F.col("http_status") != 200, "error_status")
              .when(~F.lower(F.col("html")).contains("</html>"), "truncated")
              .when(F.col("title").isNull(), "no_title")
              .when(F.col("n_containers") == 0, "no_body")
              .when(F.col("content") == "", "empty_body"))
    return (pages.select("page_id", "url", issue.alias("issue"))
                 .where(F.col("issue").isNotNull()))


def article_page_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_issues(Tables(spark, tables_dir).article_pages)


# ---------------------------------------------------------------- search

def clean_terms(search_terms: DataFrame) -> DataFrame:
    """Search terms with outer white space removed; null or empty dropped."""
    edge = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    term = F.regexp_replace(F.col("ticker"), edge, "")
    return (search_terms.select("term_pos", "ticker", term.alias("term"))
                        .where(F.col("term").isNotNull() & (F.col("term") != "")))


# Distinct terms in one matcher, which every task holds; a longer list takes
# more passes over the texts.
TERMS_PER_PASS = 50_000


def contained_terms(needles: Sequence[str]):
    """A function for ``mapInArrow`` that finds all ``needles`` in each text
    (column ``hay``) in one scan, and gives a row for each one found."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ahocorasick.Automaton()
        for needle in needles:
            matcher.add_word(needle, needle)
        matcher.make_automaton()
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("hay")):
                own = {needle for _, needle in matcher.iter(text.as_py() or "")}
                rows.extend([i] * len(own))
                found.extend(own)
            kept = batch.drop_columns(["hay"]).take(pa.array(rows, pa.int64()))
            yield kept.append_column("needle", pa.array(found, pa.string()))

    return find


def search_matches(search_terms: DataFrame, articles: DataFrame) -> DataFrame:
    """(term_pos, ticker, url, page_id, fetched_at) for every article whose
    lower-cased text contains the lower-cased term.

    Each text is scanned once for up to ``TERMS_PER_PASS`` terms together, so
    no article is paired with terms that it doesn't contain.  A longer term
    list takes more passes; pass a written table as ``articles``.
    """
    ship_package(articles.sparkSession)
    terms = clean_terms(search_terms).select("term_pos", "ticker",
                                             F.lower(F.col("term")).alias("needle"))
    distinct = terms.select("needle").distinct()
    passes = max(1, -(-distinct.count() // TERMS_PER_PASS))
    texts = articles.select("url", "page_id", "fetched_at", F.lower(F.col("content")).alias("hay"))
    found = None
    for part in range(passes):
        own = distinct.where(F.pmod(F.xxhash64("needle"), F.lit(passes)) == part).collect()
        if own:
            hits = texts.mapInArrow(contained_terms([r.needle for r in own]),
                                    "url string, page_id bigint, fetched_at timestamp, needle string")
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = texts.withColumnRenamed("hay", "needle").where(F.lit(False))
    return found.join(terms, "needle").select("term_pos", "ticker", "url", "page_id", "fetched_at")


def rank_matches(matches: DataFrame) -> DataFrame:
    """Matches numbered per term by page id.

    A popular name can match a large share of all articles, so the ranks
    are numbered by page-id ranges, without gathering one term's matches in
    one task.  The numbering reads its input twice; pass a written table.
    """
    ranked = rank_by_ranges(matches, ["term_pos"], "page_id", name="hit_rank")
    return ranked.select("term_pos", "ticker", F.col("hit_rank").cast("int").alias("hit_rank"),
                         "url", "page_id")


def article_texts(article_pages: DataFrame, work: str) -> DataFrame:
    """Extracted text of the stored articles, written under ``work`` so that each
    page is parsed once, however often the text is read."""
    texts = stored_articles(article_pages).select("url", "page_id", "fetched_at", "content")
    return materialize(spread(texts, "url"), f"{work}/article_texts")


def search(search_terms: DataFrame, article_pages: DataFrame, work: str) -> DataFrame:
    """Matches of every term, written under ``work`` once, then ranked."""
    matches = search_matches(search_terms, article_texts(article_pages, work))
    return rank_matches(materialize(matches, f"{work}/search_matches"))


RESULTS_PER_SEARCH = 5
# Parameters of the relevance formula (BM25): how soon repeats of a word stop
# counting, and how much long articles are marked down.
REPEATS, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """Lower-case runs of letters, marks and numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def most_relevant(search_terms: DataFrame, articles: DataFrame, k: int = RESULTS_PER_SEARCH) -> DataFrame:
    """The ``k`` articles of each source that are most relevant to each term (BM25).

    ``articles`` has url, source, title and content, and is read several times.
    Only words that a term has leave an article, each once with its count, and terms
    with the same words are ranked once.
    """
    wanted = search_terms.select("term_pos", "ticker", F.array_sort(F.array_distinct(words(F.col("ticker")))).alias("query")) \
                         .where(F.size("query") > 0)
    queries = wanted.select("query").distinct().select("query", F.explode("query").alias("word"))
    said = articles.select("url", "source", words(F.concat_ws(" ", "title", "content")).alias("words"))
    sources = said.groupBy("source").agg(F.count(F.lit(1)).alias("n_articles"), F.avg(F.size("words")).alias("mean_length"))
    found = (said.select("url", "source", F.size("words").alias("length"), F.explode("words").alias("word"))
                 .join(queries.select("word").distinct(), "word", "left_semi")
                 .groupBy("source", "word", "url").agg(F.count(F.lit(1)).alias("f"), F.first("length").alias("length")))
    having = found.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))
    c = F.col
    rarity = F.log(1 + (c("n_articles") - c("n") + 0.5) / (c("n") + 0.5))
    weight = rarity * (REPEATS + 1) * c("f") / (
        c("f") + REPEATS * (1 - LENGTH_SHARE) + REPEATS * LENGTH_SHARE * c("length") / c("mean_length"))
    scored = (found.join(having, ["source", "word"]).join(sources, "source").select("source", "word", "url", weight.alias("weight"))
                   .join(queries, "word").groupBy("query", "source", "url").agg(F.sum("weight").alias("relevance")))
    best = ordered_rank(scored, ["query", "source"], [F.round("relevance", 9).desc(), F.col("url")], k, name="link_rank")
    return wanted.join(best, "query").select("term_pos", "ticker", "source", "link_rank", F.col("url").alias("article_url"), "relevance")


def rank_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most relevant stored articles of each site for each search term."""
    t = Tables(spark, tables_dir)
    texts = stored_articles(t.article_pages).where(F.col("source").isNotNull()).select("url", "source", "title", "content")
    return most_relevant(t.search_terms, materialize(texts, f"{work_folder(spark, tables_dir)}/titled_texts"))


def work_folder(spark: SparkSession, tables_dir: str) -> str:
    return job_path(spark, "tables", input_tag(tables_dir), run_tag())


def search_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return search(t.search_terms, t.article_pages, work_folder(spark, tables_dir))


def mentions_per_day(search_terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Matching articles per term and UTC day of their fetch."""
    return (search_matches(search_terms, texts)
            .groupBy("term_pos", "ticker", utc_date(F.col("fetched_at")).alias("day"))
            .agg(F.count_distinct("url").alias("n_articles")))


def daily_ticker_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    texts = article_texts(t.article_pages, work_folder(spark, tables_dir))
    return mentions_per_day(t.search_terms, texts)


# ---------------------------------------------------------------- labels

def label_votes(article_labels: DataFrame) -> DataFrame:
    """Non-null labels normalised (trimmed, lower case)."""
    return (article_labels.select("url", "labeled_at", normalise_label(F.col("label")).alias("label"))
                          .where(F.col("label").isNotNull()))


def latest_labels(article_labels: DataFrame) -> DataFrame:
    """Per url: its distinct labels, rows, and the label of the latest
    labelling (ties to the label last in ascending order)."""
    votes = label_votes(article_labels)
    return (votes.groupBy("url")
                 .agg(F.array_sort(F.collect_set("label")).alias("labels"),
                      F.count(F.lit(1)).alias("n_rows"),
                      F.max_by("label", F.struct("labeled_at", "label")).alias("latest_label")))


def label_conflicts(article_labels: DataFrame) -> DataFrame:
    return latest_labels(article_labels).where(F.size("labels") >= 2)


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_conflicts(Tables(spark, tables_dir).article_labels)


# --------------------------------------------------------- near copies

NEAR_DUPLICATE_THRESHOLD = 0.8


def near_copies(texts: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of articles (url, content) whose bodies' 5-word shingle sets have
    Jaccard similarity >= threshold.  Reads ``texts`` several times."""
    return near_duplicates(spread(texts.select("url", "content"), "url"), "url", "content", threshold)


def near_duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = Tables(spark, tables_dir).article_pages
    return near_copies(article_texts(pages, work_folder(spark, tables_dir)))


def stories(article_pages: DataFrame, texts: DataFrame) -> DataFrame:
    """(url, story_url, n_articles) of every article with five words or more.

    A story is what chains of near copies link.  It goes by the url that any
    stored fetch saw first, whatever its status."""
    seen = article_pages.groupBy("url").agg(F.min("fetched_at").alias("at"))
    members = materialize(copy_groups(spread(texts.select("url", "content"), "url"), "url", "content"),
                          job_path(texts.sparkSession, "tables", f"stories-{run_tag()}"))
    order = F.struct(F.col("at").isNull().alias("undated"), "at", "url")
    found = members.join(seen, "url").groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("n_articles"))
    return members.join(found, "root").select("url", F.col("first.url").alias("story_url"), "n_articles")


def syndicated_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = Tables(spark, tables_dir).article_pages
    return stories(pages, article_texts(pages, work_folder(spark, tables_dir)))
