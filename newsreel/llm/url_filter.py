"""Decide which URLs to keep: by rules, else by boosted trees on how they look.

The trees (Spark ML's gradient-boosted trees) see lexical features only: length,
depth, share of digits, entropy of the characters, number of query parameters,
hyphens in the host, and how often URLs with the same host suffix were blocked
among the labelled ones.  A labelled URL's own fold is left out of the suffix
counts it learns from, so the trees don't rely on having seen its host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsreel.llm.corpus import stored

#: Labelled URLs of each kind that the trees are fitted on, drawn by a hash of the
#: URL.  This bounds the table of host suffixes, which is broadcast.
MOST_LABELLED = 50_000
#: Folds of the labelled URLs, by host.
FOLDS = 4
#: Host suffixes of so many labels are counted, such as example.org for two.
SUFFIXES = (1, 2, 3)
#: The weight of the overall share of blocked URLs in that of a suffix.
PRIOR = 2.0
#: Words in a host name that mark it as unwanted.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "escort", "gambling", "malware", "pills", "poker", "porn", "sex",
                  "spam", "viagra", "warez", "xxx")
LOOKS = ["length", "host_length", "depth", "digits", "entropy", "parameters", "labels", "hyphens"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(name, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_looks(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url`` and the suffixes of its host."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(url)
    # Characters beyond printable ASCII count as one, which bounds the distinct ones.
    seen = F.regexp_replace(url, r"[^\x21-\x7E]", " ")
    share = lambda c: F.try_divide(F.length(seen) - F.length(F.replace(seen, c, F.lit(""))), F.length(seen))
    entropy = F.aggregate(F.array_distinct(F.split(seen, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    looks = {
        "length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"), "depth": count(path, "/[^/]"),
        "digits": F.coalesce(F.try_divide(count(url, "[0-9]"), F.length(url)), F.lit(0.0)), "entropy": entropy,
        "parameters": count(query, "[^&]+"), "labels": count(host, r"[^.]+"), "hyphens": count(host, "-"),
    }
    return urls.withColumns(looks | {f"suffix_{n}": F.substring_index(host, ".", -n) for n in SUFFIXES})


def suffix_counts(labelled: DataFrame) -> DataFrame:
    """(suffix, n, blocked, and both by fold) over the suffixes of all labelled URLs."""
    suffixes = F.explode(F.array_distinct(F.array(*[f"suffix_{n}" for n in SUFFIXES])))
    by_fold = lambda value: F.array(*[F.sum(F.when(F.col("fold") == k, value).otherwise(0.0)) for k in range(FOLDS)])
    return (labelled.select(suffixes.alias("suffix"), "fold", "label").groupBy("suffix")
            .agg(by_fold(F.lit(1.0)).alias("n"), by_fold(F.col("label")).alias("blocked")))


def with_suffix_shares(urls: DataFrame, counts: DataFrame, prior: float, own_fold: Column | None = None) -> DataFrame:
    """Add how many labelled URLs share each suffix, and the share of blocked ones.

    ``counts`` has at most a few rows for each fitted URL and is broadcast.
    """
    for n in SUFFIXES:
        total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, b: a + b) - (0 if own_fold is None else F.get(c, own_fold))
        found = F.broadcast(counts.withColumnRenamed("suffix", f"suffix_{n}"))
        seen, blocked = (F.coalesce(total(F.col(c)), F.lit(0.0)) for c in ("n", "blocked"))
        urls = (urls.join(found, f"suffix_{n}", "left")
                .withColumns({f"seen_{n}": F.log1p(seen), f"share_{n}": (blocked + PRIOR * prior) / (seen + PRIOR)})
                .drop("n", "blocked"))
    return urls


FEATURES = [*LOOKS, *[f"{kind}_{n}" for n in SUFFIXES for kind in ("seen", "share")]]


@dataclass
class UrlModel:
    """Fitted trees with the suffix counts they refer to; without trees, every URL is allowed."""

    trees: Transformer | None = None
    counts: DataFrame | None = None
    prior: float = 0.0

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url and ``kept``) with ``prediction``, 1.0 for a blocked URL."""
        if self.trees is None:
            return urls.select("kept", F.lit(0.0).alias("prediction"))
        rows = with_suffix_shares(with_looks(urls), self.counts, self.prior)
        return self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def fit_urls(labelled: DataFrame, most: int = MOST_LABELLED, rounds: int = 20, depth: int = 4) -> UrlModel:
    """Learn from ``labelled`` (url, blocked), of which at most about ``most`` of each kind are used.

    Without URLs of both kinds there is nothing to learn, and the model allows all.
    """
    sizes = {r.blocked: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return UrlModel()
    part = F.when(F.col("blocked"), most / sizes[True]).otherwise(most / sizes[False])
    drawn = labelled.where("blocked IS NOT NULL").where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < part * (1 << 30))
    rows = with_looks(drawn.select("url", F.col("blocked").cast("double").alias("label")))
    rows = stored(rows.withColumn("fold", F.pmod(F.xxhash64("suffix_3", F.lit("fold")), F.lit(FOLDS)).cast("int")),
                  "labelled-urls")
    prior = rows.agg(F.avg("label")).first()[0]
    if prior in (None, 0.0, 1.0):
        return UrlModel()
    counts = stored(suffix_counts(rows), "host-suffixes")
    known = with_suffix_shares(rows, counts, prior, F.col("fold"))
    weighted = known.withColumn("weight", F.when(F.col("label") == 1, 0.5 / prior).otherwise(0.5 / (1 - prior)))
    sample = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighted).select("features", "label", "weight")
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, weightCol="weight", seed=7, minInstancesPerNode=2)
    return UrlModel(trees.fit(sample.coalesce(8)), counts, prior)


def labelled_by_words(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """(url, blocked): URLs whose host has one of ``words`` between dots and hyphens are blocked.

    A start where no labels were given by hand.  URLs without a host get no label.
    """
    host, _ = url_parts(F.col("url"))
    return (urls.select("url", host.alias("host")).where("host <> ''")
            .select("url", F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))).alias("blocked")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict (allow or block).

    Of the rules that fit, the longest decides; without one, the model does.  A
    null URL has neither host nor path, and is judged like an empty one.  One row
    per input row; columns with the names of the new ones are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    others = [c for c in pages.columns if c not in added]
    judged = model.blocked(pages.select(F.col(url_col).alias("url"), F.struct(*[F.col(f"`{c}`") for c in others], F.col(
        url_col).alias("judged url")).alias("kept")))
    host, path = url_parts(F.col("kept")["judged url"])
    rows = judged.select("kept", "prediction", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return rows.select(*[F.col("kept")[c].alias(c) for c in others], "host", "path", F.col("found.name").alias("rule"),
                       F.coalesce("found.verdict", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"))
