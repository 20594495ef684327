"""Main text of web pages by a tree-structured graphical model.

The blocks of a page form a tree: elements inside, runs of text as leaves. Each
block is content or not. A block's own features (tag, telling names and words,
length, punctuation, links beside what surrounds them, rows of signed and dated
posts) speak for one or the other, and parent-child potentials say how likely a
block is to be what its parent is. Sum-product message passing, up
to the root and down again, gives every leaf its exact marginal, so a short
line in an article is kept and a long notice beside it is not. All potentials
are shares counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.page_examples import labelled_pages
from spamsift.llm.tables import replace_columns
from spamsift.sources.tables import read

# A comment, an element whose content is no markup, a tag, or a declaration. What is
# not closed goes on to the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:(?<==)"[^"]*"|(?<==)'[^']*'|[^>"']++|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
                   "time tt u var wbr br".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
# Elements that show no text of the page's own.
UNSEEN = frozenset("head noscript template svg select button object canvas audio video datalist".split())
# What an opening tag ends, and what keeps it from ending more.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set())}
# Elements that are text or lists of it, and runs of text.
PLAIN = frozenset(["", *"p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption address tbody tr td th".split()])
# Parts of class, id and role names that tell what an element is for.
AWAY = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|widget\w*|foot\w*|header|masthead|topbar|contentinfo|complementary|cookies?|consent|notice|"
                  r"popup|modal|overlay|alert|comments?|commentlist|respond|replies|disqus|discussion|responses|reactions|talkback|gdpr|colophon|bottom|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search|form|pagination|pager|tags|toolbar|copyright|legal|disclaimer)(?:$|[^a-z])")
# Names made from a headline, as `comment-on-law`, tell nothing.
SLUG = re.compile(r"\S*-(?:an?|and|as|by|for|from|is|of|on|or|the|with)-\S*")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=/])|\sstyle\s*=\s*["']?[^"'>]*\bdisplay\s*:\s*none""", re.I)
# Words of notices, and the dates that posts carry.
NOTICE = re.compile(r"©|\bcopyright\b|all rights reserved|\bcookies\b|privacy policy|terms of (?:use|service)|\bsubscribe\b|\bsign up\b|\badvertisement\b|\bsponsored\b", re.I)
DATED = re.compile(r"\b\d{1,2}[./-]\d{1,2}[./-]\d{2,4}\b|\b\d{4}-\d\d-\d\d\b|\b\d{1,2}\.? [^\W\d]{3,9}\.? \d{4}\b|\b[^\W\d]{3,9} \d{1,2}, \d{4}\b|\b(?:\d+|an?) (?:min\w*|hours?|days?|weeks?|months?|years?) ago\b|\byesterday\b", re.I)
SHORT = 80
TOWARD = re.compile(r"(?:^|[^a-z])(?:article|content|post|h?entry|story|main|body|text|page)(?:$|[^a-z])")


class Block:
    """An element, or a run of text if `text` is set. `around` is the linked share,
    in quarters, of the part of the page that a run stands in; `posts` tells that an
    element holds a row of dated posts."""
    __slots__ = ("tag", "names", "hint", "parent", "text", "linked", "unseen", "around", "posts")

    def __init__(self, tag: str, names: str, parent: int, text: str = "", linked: int = 0, unseen: bool = False):
        self.tag, self.names, self.hint, self.parent, self.text, self.linked, self.unseen = tag, names, hint(names), parent, text, linked, unseen
        self.around, self.posts = 0, False


def hint(names: str) -> str:
    names = SLUG.sub("", names)
    return "" if not names else "away" if AWAY.search(names) else "toward" if TOWARD.search(names) else ""


def blocks(html: str) -> list[Block]:
    """The page's tree, parents before children, in page order."""
    tree, open_, run = [Block("html", "", -1)], [0], []
    linked, unseen, in_link, at = 0, 0, False, 0
    tags: Counter = Counter()  # of the open elements

    def end_run() -> None:
        nonlocal linked
        if run:
            if text := " ".join(unescape("".join(run)).split()):
                tree.append(Block("", "", open_[-1], text, linked))
            run.clear()
        linked = 0

    def close() -> None:
        nonlocal unseen
        closed = tree[open_.pop()]
        unseen -= closed.unseen
        tags[closed.tag] -= 1

    for m in MARKUP.finditer(html):
        if m.start() > at and not unseen:
            run.append(html[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not (tag := m[3]):
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                run.append(" ")
            continue
        end_run()
        if m[2]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if tree[open_[k]].tag == tag), 0) if tags[tag] else 0
            while depth and len(open_) > depth:
                close()
        elif tag not in VOID and tag != "html":
            if tree[open_[-1]].tag == "p":
                close()
            ended, kept = ENDS.get(tag, ((), ()))
            depth = next((k for k in range(len(open_) - 1, 0, -1) if tree[open_[k]].tag in kept), 0) if ended else 0
            found = next((k for k in range(depth + 1, len(open_)) if tree[open_[k]].tag in ended), 0) if ended else 0
            while found and len(open_) > found:
                close()
            names = " ".join("".join(name) for name in NAMED.findall(m[4])).lower() if m[4] else ""
            tree.append(Block(tag, names, open_[-1], unseen=tag in UNSEEN or bool(m[4] and HIDDEN.search(m[4]))))
            open_.append(len(tree) - 1)
            unseen += tree[-1].unseen
            tags[tag] += 1
    if not unseen:
        run.append(html[at:])
    end_run()
    look_around(tree)
    return tree


def quarters(linked: int, size: int) -> int:
    return min(3, 4 * linked // max(size, 1))


def look_around(tree: list[Block]) -> None:
    """Sets what a block's surroundings tell."""
    size, linked, runs, dated = ([0] * len(tree) for _ in range(4))
    alike: Counter = Counter()
    cells = set()  # of a table that lays out the page
    for k in range(len(tree) - 1, 0, -1):
        block = tree[k]
        if block.text:
            size[k], linked[k], runs[k] = len(block.text), block.linked, 1
            dated[k] = int(len(block.text) <= SHORT and DATED.search(block.text) is not None)
        elif dated[k] and runs[k] > 1:  # a date, and something said
            row = (block.parent, block.tag, block.names)
            alike[row] += 1
            tree[block.parent].posts |= alike[row] > 1
        if not block.text and tree[block.parent].tag == "td":
            cells.add(block.parent)
        for sums in (size, linked, runs, dated):
            sums[block.parent] += sums[k]
    part = [0] * len(tree)  # the nearest element that is more than text
    for k, block in enumerate(tree[1:], 1):
        part[k] = part[block.parent] if block.tag in PLAIN and k not in cells else k
        block.around = quarters(linked[part[k]], size[part[k]])


def features(block: Block) -> tuple[str, ...]:
    if not block.text:
        return (f"tag {block.tag}", f"hint {block.hint}", f"posts {block.posts}")
    size = len(block.text)
    return (f"size {min(max(size.bit_length(), 4), 9)}", f"links {quarters(block.linked, size)} in {block.around}", f"ends {block.text[-1] in '.!?:;…”»'}",
            f"notice {size < 4 * SHORT and NOTICE.search(block.text) is not None}")


def kind(block: Block) -> str:
    return "posts" if block.posts else "named" if block.hint else "plain" if block.tag in PLAIN else block.tag


def bond(parent: Block, child: Block) -> str:
    """Bonds of one name hold parent and child together to the same degree: a
    paragraph of an article is nearly always part of it, an aside seldom."""
    return f"{kind(parent)} {kind(child)}"


class Model:
    """Potentials as log shares, from counts of labelled blocks."""

    def __init__(self, counts: Counter):
        totals = [sum(n for key, n in counts.items() if key[0] == "block" and key[1] == label) for label in (0, 1)]
        self.own = {}
        for name in {key[1] for key in counts if key[0] == "feature"}:
            self.own[name] = tuple(log((counts["feature", name, label] + 0.5) / (totals[label] + 1)) for label in (0, 1))
        self.link = {}
        for name in {key[1] for key in counts if key[0] == "link"}:
            rows = [[counts["link", name, above, label] + 0.5 for label in (0, 1)] for above in (0, 1)]
            self.link[name] = tuple(tuple(n / sum(row) for n in row) for row in rows)
        self.even = ((0.9, 0.1), (0.1, 0.9))

    def content(self, tree: list[Block]) -> list[float]:
        """The chance that each block is content."""
        up = []
        for block in tree:
            a = b = 0.0
            for name in features(block):
                if name in self.own:
                    a, b = a + self.own[name][0], b + self.own[name][1]
            most = max(a, b)
            up.append([exp(a - most), exp(b - most)])
        links = [self.link.get(bond(tree[block.parent], block), self.even) for block in tree]
        sent = [(1.0, 1.0)] * len(tree)
        for k in range(len(tree) - 1, 0, -1):  # from the leaves to the root
            (a, b), (p, q), above = up[k], links[k], up[tree[k].parent]
            sent[k] = (p[0] * a + p[1] * b, q[0] * a + q[1] * b)
            above[0] *= sent[k][0]
            above[1] *= sent[k][1]
            total = above[0] + above[1]
            above[0] /= total
            above[1] /= total
        out = [up[0][1] / sum(up[0])]
        for k in range(1, len(tree)):  # and back, without what a child said itself
            above, (p, q), (a, b) = out[tree[k].parent], links[k], up[k]
            x, y = (1 - above) / sent[k][0], above / sent[k][1]
            x, y = a * (x * p[0] + y * q[0]), b * (x * p[1] + y * q[1])
            out.append(y / (x + y))
        return out


def count_labels(page: list[tuple[str, int]]) -> Counter:
    """What a labelled page adds to the counts that a Model is made of. An
    element has the label that most of its text has."""
    marked = "".join(part if label else re.sub(r"(?<=>)(?=[^<])", "\x00", part) for part, label in page)
    tree = blocks(marked)
    weight = [[0, 0] for _ in tree]
    for k in range(len(tree) - 1, -1, -1):
        block = tree[k]
        if block.text:
            label = int("\x00" not in block.text)
            block.text = block.text.replace("\x00", "") or " "
            weight[k][label] += len(block.text)
        if k:
            for label in (0, 1):
                weight[block.parent][label] += weight[k][label]
    labels = [int(b >= a and b > 0) for a, b in weight]
    out: Counter = Counter()
    for block, label in zip(tree, labels):
        out["block", label] += 1
        out.update(("feature", name, label) for name in features(block))
        if block.parent >= 0:
            out["link", bond(tree[block.parent], block), labels[block.parent], label] += 1
    return out


def train(pages: list[list[tuple[str, int]]]) -> Model:
    """Fits on labelled pages, each a list of (html, label) in page order."""
    return Model(sum(map(count_labels, pages), Counter()))


def main_text(html: str | None, model: Model) -> str:
    tree = blocks(html or "")
    return "\n".join(block.text for block, chance in zip(tree, model.content(tree)) if block.text and chance >= 0.5)


def extract_main_text(pages: DataFrame, model: Model | None = None, html: str = "html") -> DataFrame:
    """Adds text, the main text of each whole page, one line for each block,
    and n_chars, its length.

    Without a model, one is trained on the labelled examples that come with
    this package. Null and empty pages, and pages of menus and notices only,
    have an empty text. Broken markup is read as far as it goes. Input columns
    with the names of the new ones are replaced.
    """
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([main_text(t, model) for t in texts], dtype=object)

    found = pages.withColumn("__main", extracted(F.col(html)))
    return replace_columns(found, text=F.col("__main"), n_chars=F.length("__main").cast("bigint")).drop("__main")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
