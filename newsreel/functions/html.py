"""HTML extraction as Arrow-batched pandas UDFs.

Spark has no HTML parser and the stored pages are not well-formed XML, so
the one step that needs Python is a single pass of the standard library's
``html.parser`` per page.  Everything around it (choosing pages, joining,
cleaning text, ranking links) stays in Spark expressions.

The scanner follows the browser rules that matter for the two site
profiles: ``<script>`` and ``<style>`` text never counts, ``<br>`` is a line
break, an open ``<p>`` closes at the next ``<p>`` or block element or when
its parent closes, class selectors match whole tokens, and a page cut off
mid-way yields whatever text it holds.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsreel.functions.text import url_host
from newsreel.schemas import SITE_PROFILES

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start closes an open <p>.
P_CLOSERS = frozenset(("address article aside blockquote details dialog div dl fieldset "
                       "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
                       "main menu nav ol p pre section table ul").split())
HIDDEN_TAGS = frozenset(("script", "style", "template", "noscript"))


def _classes(attrs: dict) -> list[str]:
    return (attrs.get("class") or "").split()


class PageScanner(HTMLParser):
    """One pass over a page for one site profile.

    Collects result-link hrefs, the headline text and, per body container,
    the texts of its <p> elements.
    """

    def __init__(self, profile: dict | None, want_links: bool = False, want_article: bool = False):
        super().__init__(convert_charrefs=True)
        self.profile = profile or {}
        self.want_links = want_links
        self.want_article = want_article
        self.stack: list[str] = []
        self.hidden = 0
        self.links: list[str] = []
        self.title: list[str] | None = None
        self.title_depth: int | None = None
        self.title_done = False
        self.containers: list[list[str]] = []
        self.open_containers: list[tuple[int, int]] = []   # (stack depth, container index)
        self.p_depth: int | None = None
        self.p_text: list[str] = []
        self.p_targets: list[int] = []

    # -- selectors ---------------------------------------------------------
    def _is_link(self, tag: str, attrs: dict) -> bool:
        if "href" not in attrs:
            return False
        p = self.profile
        if p.get("link_tag") and tag != p["link_tag"]:
            return False
        if p.get("link_attr"):
            name, value = p["link_attr"]
            if attrs.get(name) != value:
                return False
        if p.get("link_class") and p["link_class"] not in _classes(attrs):
            return False
        return bool(p.get("link_tag") or p.get("link_class"))

    def _is_title(self, tag: str, attrs: dict) -> bool:
        p = self.profile
        if p.get("title_tag"):
            return tag == p["title_tag"]
        return bool(p.get("title_class")) and p["title_class"] in _classes(attrs)

    def _is_container(self, attrs: dict) -> bool:
        body = self.profile.get("body_class")
        return bool(body) and body in _classes(attrs)

    # -- tree bookkeeping -------------------------------------------------
    def _close_p(self) -> None:
        if self.p_depth is None:
            return
        text = "".join(self.p_text)
        for idx in self.p_targets:
            self.containers[idx].append(text)
        self.p_depth, self.p_text, self.p_targets = None, [], []

    def _pop_to(self, depth: int) -> None:
        """Close every element at stack position >= depth."""
        while len(self.stack) > depth:
            pos = len(self.stack) - 1
            if self.p_depth is not None and pos == self.p_depth:
                self._close_p()
            if self.title_depth is not None and pos == self.title_depth:
                self.title_depth, self.title_done = None, True
            if self.open_containers and self.open_containers[-1][0] == pos:
                self.open_containers.pop()
            tag = self.stack.pop()
            if tag in HIDDEN_TAGS:
                self.hidden -= 1

    def handle_starttag(self, tag, attrs):
        attrs = {k: ("" if v is None else v) for k, v in reversed(attrs)}
        if self.want_links and self._is_link(tag, attrs):
            href = attrs["href"].strip(" \t\n\r\f")
            try:
                self.links.append(urljoin(self.base_url, href))
            except ValueError:
                pass  # no address; the links after it still count
        if tag in P_CLOSERS and self.p_depth is not None:
            self._pop_to(self.p_depth)
        if tag == "br":
            self._data("\n")
        if tag in VOID_TAGS:
            return
        pos = len(self.stack)
        self.stack.append(tag)
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        if not self.want_article:
            return
        if self.title is None and not self.title_done and self._is_title(tag, attrs):
            self.title, self.title_depth = [], pos
        if self._is_container(attrs):
            self.containers.append([])
            self.open_containers.append((pos, len(self.containers) - 1))
        if tag == "p" and self.open_containers:
            self.p_depth = pos
            self.p_text = []
            self.p_targets = [idx for _, idx in self.open_containers]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1] == tag:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if tag == "br":
            self._data("\n")
            return
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.stack[pos] == tag:
                self._pop_to(pos)
                return

    def handle_data(self, data):
        self._data(data)

    def _data(self, data: str) -> None:
        if self.hidden:
            return
        if self.title_depth is not None:
            self.title.append(data)
        if self.p_depth is not None:
            self.p_text.append(data)

    def finish(self) -> None:
        self.close()
        self._pop_to(0)

    # -- entry point ------------------------------------------------------
    def scan(self, html: str, base_url: str = "") -> "PageScanner":
        self.base_url = base_url or ""
        try:
            self.feed(html or "")
            self.finish()
        except (AssertionError, ValueError):
            self._pop_to(0)
        return self


def scan_links(html: str, url: str, source: str) -> list[str]:
    """Result-link URLs of a search page, in document order, absolute."""
    profile = SITE_PROFILES.get(source)
    if profile is None:
        return []
    return PageScanner(profile, want_links=True).scan(html, url).links


def scan_article(html: str, source: str) -> tuple[str | None, str, int]:
    """(raw headline text or None, raw body text, number of containers)."""
    profile = SITE_PROFILES.get(source)
    if profile is None:
        return None, "", 0
    s = PageScanner(profile, want_article=True).scan(html)
    title = "".join(s.title) if s.title is not None else None
    body = " ".join(" ".join(paragraphs) for paragraphs in s.containers)
    return title, body, len(s.containers)


# Return types are built as objects, not DDL strings: parsing a DDL string
# needs a live session, which a Python worker importing this module lacks.
LINKS_TYPE = T.ArrayType(T.StringType())
ARTICLE_PARTS_TYPE = T.StructType([
    T.StructField("title_raw", T.StringType()),
    T.StructField("body_raw", T.StringType()),
    T.StructField("n_containers", T.IntegerType()),
])


@F.pandas_udf(LINKS_TYPE)
def result_links_udf(html: pd.Series, url: pd.Series, source: pd.Series) -> pd.Series:
    return pd.Series([scan_links(h, u, s) for h, u, s in zip(html, url, source)])


@F.pandas_udf(ARTICLE_PARTS_TYPE)
def article_parts_udf(html: pd.Series, source: pd.Series) -> pd.DataFrame:
    parts = [scan_article(h, s) for h, s in zip(html, source)]
    return pd.DataFrame(parts, columns=["title_raw", "body_raw", "n_containers"])


def source_of_url(url: Column) -> Column:
    """Site profile name from the URL host (its own host or a subdomain)."""
    host = url_host(url)
    expr = None
    for name, profile in SITE_PROFILES.items():
        h = profile["host"]
        cond = (host == h) | host.endswith("." + h)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
