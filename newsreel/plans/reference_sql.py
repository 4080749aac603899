"""Reference SQL for the rating, quality and page reports.

Each constant states, in plain DuckDB SQL over the tables registered as
views under their own names, what one report returns.  The tests run both
the Spark job and the statement and compare the results; the statements are
written independently of the Spark plans (window functions where the jobs
use aggregates, direct joins where the jobs pre-aggregate), so agreement
checks the plans, not a copy of them.

Genre and age-band fragments are generated from the same constants the jobs
use, so the display names and band edges cannot drift apart.
"""

from __future__ import annotations

from newsreel.schemas import AGE_EDGES, AGE_LABELS, GENRES, MOVIE_COLUMNS
from newsreel.functions.text import WHITESPACE_CLASS


def _age_group(col: str = "age") -> str:
    bounds = AGE_EDGES + [None]
    parts = []
    for low, high, label in zip(bounds[:-1], bounds[1:], AGE_LABELS):
        cond = f"{col} >= {low}" + (f" AND {col} < {high}" if high is not None else "")
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


def _genre_rows(movies: str = "movies") -> str:
    return " UNION ALL ".join(
        f"SELECT item_id, '{name}' AS genre FROM {movies} WHERE {flag} = 1"
        for flag, name in GENRES)


AGE_GROUP = _age_group()
GENRE_ROWS = _genre_rows()
GENRE_NAME_LIST = "[" + ", ".join(f"'{n}'" for _, n in GENRES) + "]"
AGE_LABEL_LIST = "[" + ", ".join(f"'{a}'" for a in AGE_LABELS) + "]"
VALID = "rating BETWEEN 1 AND 5"
VALID_TIMED = f"{VALID} AND rated_at IS NOT NULL AND rated_at >= TIMESTAMP '1995-01-01'"
MOVIE_OTHER_COLUMNS = ", ".join(f"m.{c}" for c in MOVIE_COLUMNS[1:])

MEAN_AGE_BY_OCCUPATION_SQL = """
SELECT occupation, avg(age) AS mean_age
FROM users WHERE occupation IS NOT NULL GROUP BY occupation
"""

TOP_RATED_MOVIES_SQL = f"""
WITH s AS (SELECT item_id, count(DISTINCT user_id) AS n, avg(rating) AS m
           FROM ratings GROUP BY item_id),
     k AS (SELECT item_id, m, row_number() OVER (ORDER BY m DESC NULLS LAST, item_id) AS rk
           FROM s WHERE n > 35 QUALIFY rk <= 20)
SELECT CAST(k.rk AS INTEGER) AS rank, k.item_id, k.m AS mean_rating, {MOVIE_OTHER_COLUMNS}
FROM k JOIN movies m ON m.item_id = k.item_id
"""

STREAM_TOP_RATED_MOVIES_SQL = """
SELECT rank, item_id, mean_rating, title FROM ({top})
""".format(top=TOP_RATED_MOVIES_SQL)

_GENRE_COUNTS = f"""
WITH u AS (SELECT user_id, {AGE_GROUP} AS age_group, occupation FROM users),
     g AS ({GENRE_ROWS}),
     j AS (SELECT u.age_group, u.occupation, g.genre
           FROM ratings r JOIN u ON u.user_id = r.user_id JOIN g ON g.item_id = r.item_id),
     c AS (SELECT age_group, occupation, genre, count(*) AS n FROM j
           WHERE age_group IS NOT NULL AND occupation IS NOT NULL GROUP BY ALL),
     best AS (SELECT age_group, occupation, genre, n FROM c
              QUALIFY row_number() OVER (PARTITION BY age_group, occupation
                                         ORDER BY n DESC, genre) = 1)
"""

TOP_GENRES_NONEMPTY_SQL = _GENRE_COUNTS + """
SELECT age_group, occupation, genre, n AS count FROM best
"""

TOP_GENRES_SQL = _GENRE_COUNTS + f""",
     occ AS (SELECT DISTINCT occupation FROM j WHERE occupation IS NOT NULL),
     first_genre AS (SELECT min(genre) AS genre FROM j WHERE occupation IS NOT NULL),
     pairs AS (SELECT unnest({AGE_LABEL_LIST}) AS age_group, occupation FROM occ)
SELECT p.age_group, p.occupation, coalesce(b.genre, (SELECT genre FROM first_genre)) AS genre,
       coalesce(b.n, 0) AS count
FROM pairs p LEFT JOIN best b ON b.age_group = p.age_group AND b.occupation = p.occupation
"""

LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, n_ratings FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_ratings,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL)
WHERE rn = 1
"""

UNMATCHED_RATINGS_SQL = """
SELECT 'user' AS kind, user_id AS id, count(*) AS rows FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'item' AS kind, item_id AS id, count(*) AS rows FROM ratings
WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE {VALID} GROUP BY item_id
"""

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(DISTINCT CAST(rated_at AS DATE)) AS active_days
FROM ratings WHERE {VALID} GROUP BY user_id
"""

RATINGS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM ratings WHERE {VALID_TIMED} GROUP BY 1
"""

GENRE_TREND_BY_YEAR_SQL = f"""
WITH g AS ({GENRE_ROWS})
SELECT CAST(year(r.rated_at) AS INTEGER) AS year, g.genre, count(*) AS n_ratings,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN g ON g.item_id = r.item_id WHERE {VALID_TIMED} GROUP BY 1, 2
"""

TOP_RATED_BY_GENRE_SQL = f"""
WITH s AS (SELECT item_id, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
           FROM ratings GROUP BY item_id HAVING count(DISTINCT user_id) > 35),
     g AS ({GENRE_ROWS})
SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre
                     ORDER BY s.mean_rating DESC NULLS LAST, s.item_id) AS INTEGER) AS rank,
       s.item_id, m.title, s.mean_rating, s.n_users
FROM s JOIN movies m ON m.item_id = s.item_id JOIN g ON g.item_id = s.item_id
QUALIFY rank <= 10
"""

MEAN_RATING_BY_DEMOGRAPHIC_SQL = f"""
SELECT {AGE_GROUP.replace('age', 'u.age')} AS age_group, u.gender, count(*) AS n_ratings,
       count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating
FROM ratings r JOIN users u ON u.user_id = r.user_id
WHERE r.rating BETWEEN 1 AND 5 AND u.gender IS NOT NULL
GROUP BY 1, 2 HAVING age_group IS NOT NULL
"""

USER_GENRE_PROFILE_SQL = f"""
WITH g AS ({GENRE_ROWS}),
     c AS (SELECT r.user_id, g.genre, count(*) AS n_rows, avg(r.rating) AS mean_rating
           FROM ratings r JOIN g ON g.item_id = r.item_id WHERE r.rating BETWEEN 1 AND 5
           GROUP BY 1, 2)
SELECT user_id, genre, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY user_id) AS share,
       mean_rating FROM c
"""

TOP_RATED_BY_AGE_GROUP_SQL = f"""
WITH u AS (SELECT user_id, {AGE_GROUP} AS age_group FROM users),
     s AS (SELECT u.age_group, r.item_id, count(DISTINCT r.user_id) AS n_users,
                  avg(r.rating) AS mean_rating
           FROM ratings r JOIN u ON u.user_id = r.user_id WHERE u.age_group IS NOT NULL
           GROUP BY 1, 2 HAVING count(DISTINCT r.user_id) > 35)
SELECT s.age_group, CAST(row_number() OVER (PARTITION BY s.age_group
                         ORDER BY s.mean_rating DESC NULLS LAST, s.item_id) AS INTEGER) AS rank,
       s.item_id, m.title, s.mean_rating, s.n_users
FROM s JOIN movies m ON m.item_id = s.item_id
QUALIFY rank <= 10
"""

AGE_GROUPS_BY_OCCUPATION_SQL = f"""
WITH c AS (SELECT occupation, coalesce({AGE_GROUP}, 'other') AS age_group, count(*) AS n_users
           FROM users WHERE occupation IS NOT NULL GROUP BY 1, 2)
SELECT occupation, age_group, n_users,
       n_users / sum(n_users) OVER (PARTITION BY occupation) AS share FROM c
"""

SHARED_TITLES_SQL = """
SELECT title, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""

MOVIES_PER_GENRE_SQL = f"""
WITH g AS ({GENRE_ROWS}),
     per_item AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
     c AS (SELECT g.genre, count(*) AS n_movies, count(p.n) AS n_rated,
                  coalesce(sum(p.n), 0) AS n_ratings
           FROM g LEFT JOIN per_item p ON p.item_id = g.item_id GROUP BY g.genre),
     names AS (SELECT unnest({GENRE_NAME_LIST}) AS genre)
SELECT n.genre, coalesce(c.n_movies, 0) AS n_movies, coalesce(c.n_rated, 0) AS n_rated,
       CAST(coalesce(c.n_ratings, 0) AS BIGINT) AS n_ratings
FROM names n LEFT JOIN c ON c.genre = n.genre
"""

UNRATED_MOVIES_SQL = """
SELECT item_id, title, release_date FROM movies
WHERE item_id NOT IN (SELECT item_id FROM ratings)
"""

USER_TITLE_MEANS_SQL = """
SELECT r.user_id, m.title, avg(r.rating) AS mean_rating, count(*) AS n_rows
FROM ratings r JOIN users u ON u.user_id = r.user_id JOIN movies m ON m.item_id = r.item_id
WHERE m.title IS NOT NULL AND r.rating IS NOT NULL
GROUP BY 1, 2
"""

ENRICHED_RATINGS_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.rated_at, u.age, u.gender, u.occupation,
       {AGE_GROUP.replace('age', 'u.age')} AS age_group, m.title,
       list_filter([{", ".join(f"CASE WHEN m.{flag} = 1 THEN '{name}' END" for flag, name in GENRES)}],
                   lambda x: x IS NOT NULL) AS genres
FROM ratings r JOIN users u ON u.user_id = r.user_id JOIN movies m ON m.item_id = r.item_id
"""

CO_RATED_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM ratings)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common
FROM p a JOIN p b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 36
"""

SIMILAR_MOVIES_SQL = """
WITH cells AS (SELECT r.user_id, m.title, avg(r.rating) AS x
               FROM ratings r JOIN users u ON u.user_id = r.user_id
               JOIN movies m ON m.item_id = r.item_id
               WHERE m.title IS NOT NULL AND r.rating IS NOT NULL GROUP BY 1, 2),
     anchor AS (SELECT title FROM movies WHERE item_id = 50),
     n AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS n FROM cells),
     mom AS (SELECT title, sum(x) AS s, sum(x * x) AS ss FROM cells GROUP BY title),
     a AS (SELECT c.user_id, c.x FROM cells c JOIN anchor ON c.title = anchor.title),
     cross_sums AS (SELECT c.title, sum(a.x * c.x) AS sxy FROM cells c JOIN a ON a.user_id = c.user_id
                    GROUP BY c.title),
     am AS (SELECT mom.* FROM mom JOIN anchor ON mom.title = anchor.title),
     r AS (SELECT mom.title,
                  (n.n * coalesce(cs.sxy, 0) - am.s * mom.s)
                  / sqrt(CASE WHEN n.n * am.ss - am.s * am.s > 1e-12 * n.n * am.ss
                              THEN n.n * am.ss - am.s * am.s END
                         * CASE WHEN n.n * mom.ss - mom.s * mom.s > 1e-12 * n.n * mom.ss
                                THEN n.n * mom.ss - mom.s * mom.s END) AS correlation
           FROM mom JOIN am ON mom.title <> am.title JOIN n ON true
           LEFT JOIN cross_sums cs ON cs.title = mom.title)
SELECT (SELECT title FROM anchor) AS anchor,
       CAST(row_number() OVER (ORDER BY round(correlation, 12) DESC NULLS LAST, title) AS INTEGER)
         AS rank, title, correlation
FROM r QUALIFY rank <= 10
"""

VALIDATE_RATINGS_SQL = """
WITH r AS (
  SELECT user_id, item_id, rating, rated_at,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
              WHEN rated_at IS NULL THEN 'null_time'
              WHEN rated_at < TIMESTAMP '1995-01-01' THEN 'bad_time'
              WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
              WHEN item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item' END AS reason
  FROM ratings),
     passing AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, rated_at) AS rn
                 FROM r WHERE reason IS NULL)
SELECT user_id, item_id, rating, rated_at, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT user_id, item_id, rating, rated_at, 'repeat' FROM passing WHERE rn > 1
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings"

ALL_RATINGS_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"

LATEST_ARTICLE_PAGES_SQL = """
SELECT url, page_id, fetched_at, http_status, n_fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM article_pages)
WHERE rn = 1
"""

STRIP_PAGE_MARKUP_SQL = f"""
SELECT page_id,
       trim(regexp_replace(regexp_replace(html, '<[^>]+>', '', 'g'),
                           '{WHITESPACE_CLASS}+', ' ', 'g')) AS text
FROM article_pages
"""

CONFLICTING_LABELS_SQL = """
WITH v AS (SELECT url, lower(trim(label)) AS label, labeled_at FROM article_labels
           WHERE label IS NOT NULL)
SELECT url, list_sort(list_distinct(list(label))) AS labels, count(*) AS n_rows,
       first(label ORDER BY labeled_at DESC, label DESC) AS latest_label
FROM v GROUP BY url HAVING count(DISTINCT label) >= 2
"""

# Result links by regular expressions over the start tags, in document
# order: storyhub <a> tags with data-sectiontype="default", briefnotes tags
# whose class has the token c-search-result; hrefs resolved against the
# page url (absolute, host-relative, or relative to the page's folder).
EXTRACT_RESULT_LINKS_SQL = r"""
WITH tags AS (
  SELECT page_id, source, url,
         unnest(regexp_extract_all(html, '<[a-zA-Z][^>]*>')) AS tag,
         unnest(generate_series(1, len(regexp_extract_all(html, '<[a-zA-Z][^>]*>')))) AS n
  FROM search_pages),
kept AS (
  SELECT page_id, url, n,
         replace(replace(replace(trim(regexp_extract(tag, 'href="([^"]*)"', 1)),
                 '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS href
  FROM tags
  WHERE regexp_matches(tag, '\shref="')
    AND ((source = 'storyhub' AND regexp_matches(tag, '^<a\s')
          AND regexp_matches(tag, '\sdata-sectiontype="default"'))
      OR (source = 'briefnotes'
          AND regexp_matches(tag, '\sclass="([^"]*\s)?c-search-result(\s[^"]*)?"'))))
SELECT page_id,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY n) AS INTEGER) AS position,
       CASE WHEN regexp_matches(href, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN href
            WHEN href LIKE '/%' THEN regexp_extract(url, '^([a-zA-Z]+://[^/?#]*)', 1) || href
            ELSE regexp_extract(url, '^([a-zA-Z]+://[^?#]*/)', 1) || href END AS url
FROM kept
"""

# The first five distinct result links of each search page.
_TAKEN_LINKS = f"""
WITH links AS ({EXTRACT_RESULT_LINKS_SQL}),
     firsts AS (SELECT page_id, url, min(position) AS p FROM links GROUP BY 1, 2),
     taken AS (SELECT page_id, url AS article_url,
                      CAST(row_number() OVER (PARTITION BY page_id ORDER BY p) AS INTEGER)
                        AS link_rank
               FROM firsts QUALIFY link_rank <= 5)
"""

UNRESOLVED_LINKS_SQL = _TAKEN_LINKS + """
SELECT page_id, link_rank, article_url FROM taken
WHERE article_url NOT IN (SELECT url FROM article_pages)
"""

SEARCH_LINKS_SQL = _TAKEN_LINKS + """
SELECT t.page_id, s.source, s.ticker, t.link_rank, t.article_url
FROM taken t JOIN search_pages s ON s.page_id = t.page_id
"""

SEARCH_HIT_SUMMARY_SQL = _TAKEN_LINKS + """,
     pages AS (SELECT source, ticker, count(*) AS n_searches FROM search_pages GROUP BY 1, 2),
     hits AS (SELECT s.source, s.ticker, count(*) AS n_links,
                     count(DISTINCT t.article_url) AS n_urls,
                     count(DISTINCT t.article_url) FILTER (
                       WHERE t.article_url IN (SELECT url FROM article_pages)) AS n_resolved
              FROM taken t JOIN search_pages s ON s.page_id = t.page_id GROUP BY 1, 2)
SELECT p.source, p.ticker, p.n_searches, coalesce(h.n_links, 0) AS n_links,
       coalesce(h.n_urls, 0) AS n_urls, coalesce(h.n_resolved, 0) AS n_resolved
FROM pages p LEFT JOIN hits h ON h.source = p.source AND h.ticker = p.ticker
"""
