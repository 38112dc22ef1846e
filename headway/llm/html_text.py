"""Main text of web pages by inference over the tree of their blocks.

Every block element of a page is a node that is either content or not. What the
node looks like (tag, names, text, links) speaks for one of them, and so does
its parent: content mostly sits in content. Sum-product messages, first from the
leaves to the root and then back, combine both into the probability of every
node. The potentials are counted on pages whose markup says where the article
is; pages without such markup are then judged by the same potentials.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

#: Labelled pages that the potentials are counted on at most; a hash of the key picks them.
TRAINING_PAGES = 5000
#: Elements that flow within the text of their block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|object|select|textarea|button|title"
#: Elements that a new block closes if they are still open.
OPEN_ENDED = {"p": "", "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table"}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|"
    r"sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)
#: Attributes up to the end of a tag; a quote encloses a value only after an equals sign.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+"""
_TAG = re.compile(rf"<!--.*?(?:-->|$)|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>|"
                  rf"<({HIDDEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|$)|"
                  rf"<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Page(NamedTuple):
    """Blocks of a page, parents first: tag, names, parent; and its texts in order with their block and linked length."""

    tags: list[str]
    names: list[str]
    parents: list[int]
    texts: list[tuple[int, str, int]]


def parse(source: str) -> Page:
    """Read the block tree of a page; unclosed and stray tags are taken as browsers take them, roughly."""
    page = Page(["html"], [""], [0], [])
    stack, text, linked, link = [0], [], 0, False
    at = 0

    def flush() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            page.texts.append((stack[-1], words, linked))
        text.clear()
        linked = 0

    for m in _TAG.finditer(source):
        if m.start() > at:
            text.append(source[at:m.start()])
            linked += (m.start() - at) * link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in INLINE:
            link = not m[2] if tag == "a" else link
            if tag == "br":
                text.append(" ")
        elif tag:
            flush()
            link = False
            if m[2]:
                for k in range(len(stack) - 1, 0, -1):
                    if page.tags[stack[k]] == tag:
                        del stack[k:]
                        break
            else:
                for k in range(len(stack) - 1, 0, -1):
                    own = page.tags[stack[k]]
                    if own == tag and own in OPEN_ENDED or own == "p":
                        del stack[k:]
                        break
                    if own in OPEN_ENDED.get(tag, "").split() or own in ("div", "article", "section", "td"):
                        break
                if tag not in VOID:
                    page.tags.append(tag)
                    page.names.append(" ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] else "")
                    page.parents.append(stack[-1])
                    if not m[4].endswith("/"):
                        stack.append(len(page.tags) - 1)
    text.append(source[at:])
    flush()
    return page


def looks(page: Page) -> list[tuple[str, ...]]:
    """What speaks for or against each block: its tag, its names, and its own text and links."""
    size, linked = [0] * len(page.tags), [0] * len(page.tags)
    for node, text, links in page.texts:
        size[node] += len(text)
        linked[node] += links
    found = []
    for tag, names, n, links in zip(page.tags, page.names, size, linked):
        name = "aside" if tag in ASIDE or _ASIDE_NAMES.search(names) else (
            "article" if tag in ARTICLE or _ARTICLE_NAMES.search(names) else "plain")
        form = "heading" if re.fullmatch("h[1-6]", tag) else tag if tag in ("p", "li", "td") else "block"
        found.append((f"name {name}", f"form {form}", f"text {min(n, 200).bit_length() // 2}", f"links {2 * links > n > 0}"))
    return found


def labels(page: Page) -> list[bool] | None:
    """Which blocks are content by the page's own markup; None if it does not mark an article."""
    if not ARTICLE & set(page.tags):
        return None
    content: list[bool] = []
    for i, (tag, names, parent) in enumerate(zip(page.tags, page.names, page.parents)):
        aside = tag in ASIDE or bool(_ASIDE_NAMES.search(names))
        content.append(not aside and (tag in ARTICLE or (i > 0 and content[parent])))
    return content


class Potentials(NamedTuple):
    """Log-odds of content for each look; log-probabilities of a block's state by its parent's name and state."""

    looks: dict[str, float]
    child: dict[str, list[list[float]]]


#: Log-odds of content that a name carries by its meaning, beside what the pages show.
_MEANING = {"name article": 2.0, "name aside": -8.0}
#: Blocks in an aside that are known not to be content, beside those that the pages show.
_IN_ASIDE = 10_000
#: Share of blocks that may look in a way that the pages never show; other pages are built differently.
_UNSEEN = 0.02


def potentials(seen: Counter, pairs: Counter) -> Potentials:
    """Potentials from counts of (content, look) and of (parent's state, parent's name, own state)."""
    total = {s: sum(n for (state, look), n in seen.items() if state == s and look.startswith("name")) for s in (True, False)}
    share = lambda state, look: math.log(seen[state, look] / max(total[state], 1) + _UNSEEN)
    odds = {look: share(True, look) - share(False, look) + _MEANING.get(look, 0.0)
            for look in {look for _, look in seen} | set(_MEANING)}
    pairs = pairs + Counter({(False, "name aside", False): _IN_ASIDE})
    child = {name: [[math.log((pairs[p, name, s] + 1) / (pairs[p, name, True] + pairs[p, name, False] + 2))
                     for s in (False, True)] for p in (False, True)] for name in ("name aside", "name article", "name plain")}
    return Potentials(odds, child)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(own: list[float], parents: list[int], tables: list[list[list[float]]]) -> list[float]:
    """Log-odds that each node is content, by messages up the tree and down again.

    ``own`` has the log-odds of each node alone, and ``tables`` the log-probabilities
    of its state (second) under its parent's (first); a parent comes before its
    children, and node 0 is the root. A message is kept as the difference of
    its two logarithms, as its scale doesn't matter.
    """
    up = [0.0] * len(own)
    belief = list(own)
    for i in range(len(own) - 1, 0, -1):
        b, child = belief[i], tables[i]
        up[i] = _add(child[1][0], child[1][1] + b) - _add(child[0][0], child[0][1] + b)
        belief[parents[i]] += up[i]
    for i in range(1, len(own)):
        rest, child = belief[parents[i]] - up[i], tables[i]
        belief[i] += _add(child[0][1], child[1][1] + rest) - _add(child[0][0], child[1][0] + rest)
    return belief


def main_text(source: str | None, known: Potentials) -> str:
    """The content blocks of a page, one a line; empty if it has none."""
    page = parse(source or "")
    seen = looks(page)
    own = [sum(known.looks.get(x, 0.0) for x in look) for look in seen]
    content = marginals(own, page.parents, [known.child[seen[p][0]] for p in page.parents])
    return "\n".join(text for node, text, _ in page.texts if content[node] > 0)


def fit_potentials(pages: DataFrame, key: str = "page_id", source: str = "html", max_pages: int = TRAINING_PAGES) -> Potentials:
    """Count the looks and parent-child states of up to about ``max_pages`` pages that mark their article."""
    marked = pages.where(F.col(source).rlike("(?i)<(article|main)[ >]")).select(key, source)
    total = marked.count()
    if total > max_pages:
        marked = marked.where(F.pmod(F.xxhash64(key), F.lit(total)) < max_pages)

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                page = parse(text)
                states = labels(page) or []
                seen = looks(page)
                for i, (state, look) in enumerate(zip(states, seen)):
                    found.update((state, x) for x in look)
                    if i:
                        parent = page.parents[i]
                        found[states[parent], f"{state} in {seen[parent][0]}"] += 1
        rows = [(s, x, n) for (s, x), n in found.items()]
        yield pa.RecordBatch.from_pydict({"state": pa.array([r[0] for r in rows], pa.bool_()),
                                          "look": pa.array([r[1] for r in rows], pa.string()),
                                          "n": pa.array([r[2] for r in rows], pa.int64())})

    seen, pairs = Counter(), Counter()
    counts = marked.select(source).mapInArrow(count, "state boolean, look string, n bigint")
    for r in counts.groupBy("state", "look").agg(F.sum("n").alias("n")).collect():
        own, inside, name = r.look.partition(" in ")
        if inside:
            pairs[r.state, name, own == "True"] = r.n
        else:
            seen[r.state, r.look] = r.n
    return potentials(seen, pairs)


def extract_texts(pages: DataFrame, known: Potentials, keep: list[str], source: str = "html") -> DataFrame:
    """Add the main ``text`` of every page (null: none) to the columns in ``keep``."""
    keep = [c for c in keep if c != "text"]
    rows = pages.select(*keep, F.col(source).alias("__html"))
    schema = pages.select(*keep, F.lit("").alias("text")).schema

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(x.as_py(), known) for x in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, path, "pages")
    found = extract_texts(pages, fit_potentials(pages), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
