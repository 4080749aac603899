"""Declared schemas, the genre list, the age bands and the site profiles."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 genre flags in catalogue-file order, with the display names the
# reports use (the flag column name, then the name shown in reports).
GENRES: list[tuple[str, str]] = [
    ("genre_unknown", "unknown"),
    ("genre_action", "Action"),
    ("genre_adventure", "Adventure"),
    ("genre_animation", "Animation"),
    ("genre_childrens", "Childrens"),
    ("genre_comedy", "Comedy"),
    ("genre_crime", "Crime"),
    ("genre_documentary", "Documentary"),
    ("genre_drama", "Drama"),
    ("genre_fantasy", "Fantasy"),
    ("genre_film_noir", "Film-Noir"),
    ("genre_horror", "Horror"),
    ("genre_musical", "Musical"),
    ("genre_mystery", "Mystery"),
    ("genre_romance", "Romance"),
    ("genre_sci_fi", "Sci-Fi"),
    ("genre_thriller", "Thriller"),
    ("genre_war", "War"),
    ("genre_western", "Western"),
]
GENRE_COLUMNS = [c for c, _ in GENRES]
GENRE_NAMES = [n for _, n in GENRES]

# Age bands, left-closed: [20,25) [25,35) [35,45) [45,inf); younger users and
# unknown ages belong to no band.
AGE_EDGES = [20, 25, 35, 45]
AGE_LABELS = ["20-25", "25-35", "35-45", "45 and older"]

MOVIE_TEXT_COLUMNS = ["title", "release_date", "video_release_date", "imdb_url"]
MOVIE_COLUMNS = ["item_id", *MOVIE_TEXT_COLUMNS, *GENRE_COLUMNS]

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIES = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in GENRE_COLUMNS])

MOVIE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

RATING_ARCHIVES = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("term_pos", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

ARTICLE_LABELS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

SENTIMENT_SCORES = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "ratings": RATINGS,
    "movies": MOVIES,
    "movie_lines": MOVIE_LINES,
    "rating_archives": RATING_ARCHIVES,
    "search_terms": SEARCH_TERMS,
    "search_pages": SEARCH_PAGES,
    "article_pages": ARTICLE_PAGES,
    "article_labels": ARTICLE_LABELS,
    "sentiment_scores": SENTIMENT_SCORES,
}

# Site profiles: the two news sites differ only in their selectors.
#   links: how a result link is marked on a search page
#   title: the element holding the headline
#   body:  the class token of the containers holding <p> paragraphs
SITE_PROFILES: dict[str, dict[str, object]] = {
    "storyhub": {
        "host": "storyhub.example",
        "link_tag": "a",
        "link_attr": ("data-sectiontype", "default"),
        "link_class": None,
        "title_tag": "h1",
        "title_class": None,
        "body_class": "quill-content",
    },
    "briefnotes": {
        "host": "briefnotes.example",
        "link_tag": None,
        "link_attr": None,
        "link_class": "c-search-result",
        "title_tag": None,
        "title_class": "post-full-title",
        "body_class": "post-content",
    },
}
