"""Main text of web pages by a tree-structured graphical model over their elements.

Every element is content or clutter. Elements whose tag tells their role are observed, the
others hidden. A hidden element depends on its parent (how often content sits in content,
and so on) and explains its own text (kind of element, length, share of links) and the words
in its class, id and role. Such words often tell what a part is, but also what a page has
beside it, so what an element holds can outweigh them. The tables are counted on pages that
name their main part. Sum-product messages passed up and down the tree give each element's
probability of content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices, texts

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>]++)*+)>|<[!?][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_STYLED_AWAY = re.compile(
    r"""(?<![\w-])style\s*=\s*(?:"[^"]*?|'[^']*?|[^\s"'>]*?)(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.I)

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup td th time tt u var wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements, and words in class, id or role, that name clutter.
CLUTTER_TAGS = set("head title nav footer aside form button dialog menu fieldset object audio video canvas".split())
CLUTTER_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                    "contentinfo cookie cookies consent disqus footer menu menubar modal nav navbar navigation newsletter "
                    "notice notices overlay pagination popup promo promoted promotion related search share sharing sidebar "
                    "social sponsor sponsored subscribe subscription toolbar widget".split())
#: The same for parts of a page's head, which in the main part may hold the headline.
HEAD_NAMES = {"header", "masthead"}
MAIN_TAGS, MAIN_NAMES = {"article", "main"}, {"main", "article"}
#: What an opening tag ends: an open element of the same group, up to the element that holds the group.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

CLUTTER, CONTENT = 0, 1
KINDS = ("heading", "p", "li", "pre", "blockquote", "table", "tr", "other")
#: What the words in class, id and role speak for; BOTH is a main tag with words for clutter.
NO_NAME, CLUTTER_NAME, MAIN_NAME, BOTH = "none", "clutter", "main", "both"
#: Observations of names in clutter and in content that the model starts from.
_NAMES_BEFORE = {NO_NAME: (49, 49), CLUTTER_NAME: (50, 1), MAIN_NAME: (1, 50)}


#: Observations of elements below clutter and below content that the model starts from, in twentieths.
_EDGES_BEFORE = {("0", CLUTTER): 18, ("0", CONTENT): 2, ("1", CLUTTER): 4, ("1", CONTENT): 16}


def _evidence_before() -> dict[tuple[str, int], int]:
    """What tells content from clutter before any page has taught it: headings and long texts with few links; in twentieths."""
    seen = {}
    for kind in KINDS:
        for length in range(6):
            for links in range(4):
                content = 1 if not length or links > 1 else 40 if kind == "heading" else (2, 20, 40, 60, 60)[length - 1]
                clutter = 1 if not length else 40 if links > 1 else 2
                seen[f"{kind} {length} {links}", CONTENT], seen[f"{kind} {length} {links}", CLUTTER] = content, clutter
    return seen


class Element:
    __slots__ = ("tag", "parent", "role", "name", "text", "linked")

    def __init__(self, tag: str, parent: int, role: int | None, name: str = NO_NAME):
        self.tag, self.parent, self.role, self.name, self.text, self.linked = tag, parent, role, name, 0, 0


def _role(tag: str, attributes: str, in_main: bool) -> tuple[int | None, str]:
    """The role that an element has for certain, if any, and what its names speak for."""
    if tag in ("html", "body"):
        return None, NO_NAME
    if tag in CLUTTER_TAGS or (tag == "header" and not in_main):
        return CLUTTER, NO_NAME
    if not attributes or attributes.isspace() or tag == "a":
        return CONTENT if tag in MAIN_TAGS else None, NO_NAME
    if _HIDDEN.search(_QUOTED.sub('""', attributes)) or _STYLED_AWAY.search(attributes):
        return CLUTTER, NO_NAME
    names = {word for value in _NAMES.findall(attributes) for word in re.findall("[a-z]+", value.lower())}
    clutter = names & CLUTTER_NAMES or (not in_main and names & HEAD_NAMES)
    if tag in MAIN_TAGS:
        return (None, BOTH) if clutter else (CONTENT, NO_NAME)
    return None, CLUTTER_NAME if clutter else MAIN_NAME if names & MAIN_NAMES and tag not in INLINE else NO_NAME


def _spread_names(elements: list[Element]) -> None:
    """Let names for clutter speak for all that their elements hold, except around the main part.

    The main part is the element marked as such with the most text, where text outside of all
    names for clutter counts tenfold; without any mark, what holds four fifths of the page's
    text is around it.
    """
    held = [0 if element.role == CLUTTER else element.text - element.linked for element in elements]
    own, outside = list(held), [True]
    for element in elements[1:]:
        outside.append(outside[element.parent] and element.name != CLUTTER_NAME)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
        if elements[i].name != CLUTTER_NAME:
            own[elements[i].parent] += own[i]
    marked = [i for i, element in enumerate(elements) if element.role == CONTENT or element.name in (MAIN_NAME, BOTH)]
    if marked:
        around, i = set(), max(marked, key=lambda i: own[i] * (10 if outside[i] else 1))
        while i > 0:
            around.add(i)
            i = elements[i].parent
    else:
        around = {i for i in range(len(elements)) if 5 * held[i] > 4 * held[0]}
    for i, element in enumerate(elements[1:], 1):
        if i in around:
            element.name = NO_NAME if element.name == CLUTTER_NAME else element.name
        elif elements[element.parent].name == CLUTTER_NAME and element.role != CLUTTER:
            element.role, element.name = None, CLUTTER_NAME


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements, parents first, and the text blocks in page order with the element each belongs to."""
    elements, blocks = [Element("page", -1, None)], []
    stack = [("page", 0, False)]  # tag, element, inside the main part
    pending: list[tuple[int, str]] = []
    links, opened = 0, Counter()  # links around this place, and all open elements by tag

    def close(depth):
        nonlocal links
        for tag, _, _ in stack[depth:]:
            opened[tag] -= 1
            links -= tag == "a"
        del stack[depth:]

    def end_block():
        start = 0
        for i in range(1, len(pending) + 1):
            if i == len(pending) or pending[i][0] != pending[start][0]:
                if body := " ".join("".join([text for _, text in pending[start:i]]).split()):
                    blocks.append((pending[start][0], body))
                start = i
        pending.clear()

    def add(text):
        if text:
            text = html.unescape(text)
            node = stack[-1][1]
            pending.append((node, text))
            size = len(text) - text.isspace() * len(text)
            elements[node].text += size
            elements[node].linked += size * (links > 0)

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag in ("br", "td", "th"):
            pending.append((stack[-1][1], " "))
        if closing:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if tag in EMPTY:
            continue
        ended, holders = _ENDS.get(tag, (set(), set())) if tag in _ENDS else (({"p"}, {"td", "th", "button"}) if tag not in INLINE else (set(), set()))
        for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ended) else ():
            if stack[depth][0] in holders:
                break
            if stack[depth][0] in ended:
                close(depth)
                break
        _, parent, in_main = stack[-1]
        role, name = _role(tag, attributes, in_main)
        if elements[parent].role == CLUTTER and (role is None or elements[parent].tag != "form"):
            role = CLUTTER  # what clutter holds is clutter, but a form may hold the whole page
        links += tag == "a"
        opened[tag] += 1
        if tag in INLINE and role is None and name == NO_NAME:
            stack.append((tag, parent, in_main))
            continue
        elements.append(Element(tag, parent, role, name))
        stack.append((tag, len(elements) - 1, role == CONTENT or (role is None and (in_main or name in (MAIN_NAME, BOTH)))))
    add(page[at:])
    end_block()
    _spread_names(elements)
    return elements, blocks


def evidence(element: Element) -> str:
    """What a hidden element shows of itself: its kind, the length of its own text, its share of links."""
    kind = "heading" if element.tag in HEADINGS else element.tag if element.tag in KINDS else "other"
    length = sum(element.text >= bound for bound in (1, 25, 80, 200, 500))
    return f"{kind} {length} {int(3 * element.linked / element.text) if element.text else 0}"


def count_page(page: str, counts: Counter) -> None:
    """Add a page that names its main part to the counts; elements without role and name have their parent's."""
    elements, _ = parse(page)
    if not any(element.role == CONTENT or element.name == MAIN_NAME for element in elements):
        return
    labels: list[int | None] = []  # None outside of all named parts, which counts as clutter
    for element in elements:
        before = labels[element.parent] if labels else None
        named = {NO_NAME: before, CLUTTER_NAME: CLUTTER, MAIN_NAME: CONTENT, BOTH: CONTENT if before is None else before}
        labels.append(named[element.name] if element.role is None else element.role)
        label = labels[-1] or CLUTTER
        if len(labels) > 1:
            counts["edge", str(before or CLUTTER), label] += 1
        counts["evidence", evidence(element), label] += 1
        if element.role is None and element.name != BOTH:
            counts["name", element.name, label] += 1


class ContentModel:
    """Edge, evidence and name tables from counts, each with some observations to start from.

    So a corpus in which no page names its main part has its texts too.
    """

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        counts = Counter(counts)
        counts.update({("edge", *key): n / 20 for key, n in _EDGES_BEFORE.items()})
        counts.update({("evidence", *key): n / 20 for key, n in _evidence_before().items()})
        get = lambda *key: counts[key]
        self.edge = [[get("edge", str(a), b) / (get("edge", str(a), 0) + get("edge", str(a), 1)) for b in (0, 1)] for a in (0, 1)]
        seen = {key[1] for key in counts if key[0] == "evidence"}
        totals = [sum(n for key, n in counts.items() if key[0] == "evidence" and key[2] == label) for label in (0, 1)]
        self.evidence = {e: [get("evidence", e, label) / totals[label] for label in (0, 1)] for e in seen}
        names = {name: [counts["name", name, label] + before[label] for label in (0, 1)] for name, before in _NAMES_BEFORE.items()}
        totals = [sum(n[label] for n in names.values()) for label in (0, 1)]
        self.names = {name: [n[label] / totals[label] for label in (0, 1)] for name, n in names.items()} | {BOTH: [1.0, 1.0]}

    def marginals(self, elements: list[Element]) -> list[float]:
        """Probability of content of every element: messages up to the root, then down again."""
        edge, n = self.edge, len(elements)
        own = []
        for element in elements:
            own.append([1.0, 0.0] if element.role == CLUTTER else [0.0, 1.0] if element.role == CONTENT
                       else [a * b for a, b in zip(self.evidence.get(evidence(element), (1.0, 1.0)), self.names[element.name])])
        own[0] = [1.0, 0.0] if n > 1 else [0.0, 1.0]  # a page without elements is all text
        up = [None] * n
        for i in range(n - 1, 0, -1):
            a, b = own[i]
            message = [edge[0][0] * a + edge[0][1] * b, edge[1][0] * a + edge[1][1] * b]
            total = message[0] + message[1]
            up[i] = message = [message[0] / total, message[1] / total]
            at = own[elements[i].parent]
            a, b = at[0] * message[0], at[1] * message[1]
            at[0], at[1] = a / (a + b), b / (a + b)
        belief = [own[0]]
        for i in range(1, n):
            (a, b), (x, y), (u, v) = belief[elements[i].parent], own[i], up[i]
            a, b = a / u if u else 0.0, b / v if v else 0.0  # the parent without this child's message
            x, y = x * (a * edge[0][0] + b * edge[1][0]), y * (a * edge[0][1] + b * edge[1][1])
            belief.append([x / (x + y), y / (x + y)])
        return [b for _, b in belief]

    def main_text(self, page: str) -> str:
        """Blocks of elements that are more likely content than not, joined by empty lines."""
        elements, blocks = parse(page)
        content = self.marginals(elements)
        return "\n\n".join([text for element, text in blocks if content[element] > 0.5])


def _count(batches):
    counts: Counter = Counter()
    for batch in text_slices(batches, "html"):
        for page in texts(batch, "html"):
            count_page(page, counts)
    keys = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
         pa.array([k[2] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())], names=["part", "value", "label", "n"])


def fit_content_model(pages: DataFrame, sample: int = 10_000) -> ContentModel:
    """Count the model's tables on about `sample` pages, of which those that name their main part teach."""
    share = max(1, pages.count() // sample)
    counts = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0).select("html").mapInArrow(_count, "part string, value string, label int, n long")
    rows = counts.groupBy("part", "value", "label").agg(F.sum("n").alias("n")).collect()
    return ContentModel({(row["part"], row["value"], row["label"]): row["n"] for row in rows})


def _extract(batches, model: ContentModel):
    for batch in text_slices(batches, "html"):
        found = [model.main_text(page) for page in texts(batch, "html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """(page_id, url, text, n_chars) per row; null or empty html, or no content, gives an empty text."""
    return pages.select("page_id", "url", "html").mapInArrow(partial(_extract, model=model), "page_id long, url string, text string, n_chars long")
