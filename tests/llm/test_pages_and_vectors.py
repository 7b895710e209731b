"""Page texts, and vector searches against brute force. All pages and vectors are made up."""

import itertools
import math
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.main_text import ContentModel, count_page, evidence, extract_main_text, fit_content_model, parse
from shelfwise.llm.quantised_search import nearest_by_product
from shelfwise.llm.threshold_search import top_by_threshold

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>%s<h1>Head &amp; line</h1>
<p>A first paragraph,   long enough to count as a text of its own.<p>A <b>second</b> one<br>follows here, and it is long as well.
<div class="comments"><p>What a nice text, thanks a lot for writing it.</p></div>%s<footer>Imprint and terms</footer><script>"<p>no"</script></body>"""
TEXT = "Head & line\n\nA first paragraph, long enough to count as a text of its own.\n\nA second one follows here, and it is long as well."


def test_main_text_with_and_without_named_parts(spark):
    named, bare = PAGE % ("<article>", "</article>"), PAGE % ("<div>", "</div>")
    schema = "page_id long, url string, html string"
    model = fit_content_model(spark.createDataFrame([(i, "u", named) for i in range(30)], schema))
    pages = spark.createDataFrame([(1, "u", named), (2, None, bare), (3, "u", None), (4, "u", ""), (5, "u", "<nav>only</nav>")], schema)
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, model).collect()}
    assert got == {1: (TEXT, len(TEXT)), 2: (TEXT, len(TEXT)), 3: ("", 0), 4: ("", 0), 5: ("", 0)}


def test_names_of_what_a_page_has_beside_it_do_not_hide_the_main_text():
    counts = Counter()
    for _ in range(30):
        count_page(PAGE % ("<article>", "</article>"), counts)
    model = ContentModel(counts)
    for body, before, after in [
            ('<body class="has-sidebar">', "<article>", "</article>"),
            ("<body>", '<article class="post comments-open">', "</article>"),
            ("<body>", '<main class="with-menu">', "</main>"),
            ("<body>", '<div class="has-sidebar"><article>', "</article></div>"),
            ("<body>", '<div class="has-sidebar"><div>', "</div></div>"),
            ("<body>", '<div style="overflow:hidden" data-menu="hidden"><article>', "</article></div>")]:
        assert model.main_text((PAGE % (before, after)).replace("<body>", body)) == TEXT, (body, before)
    comment = "<p>What a nice text, thanks a lot for writing it, dear author, and so on and on.</p>" * 2
    listed = '<ol class="comment-list">' + f'<li class="comment"><article class="comment-body">{comment}</article></li>' * 20 + "</ol>"
    for start in ("<article>", '<article class="post comments-open">'):
        for comments in (listed, f'<div class="comments">{comment * 10}</div>'):
            assert model.main_text(PAGE % (start, "</article>" + comments)) == TEXT, (start, comments[:30])
    for away in ("hidden", 'style="color:red; display: none"', "style='visibility:hidden'"):
        assert model.main_text(PAGE % (f"<div {away}><article>", "</article></div>")) == ""


def test_pages_without_any_named_part_teach_nothing_but_have_their_texts(spark):
    bare = PAGE % ("<div>", "</div>")
    pages = spark.createDataFrame([(i, "u", bare) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages, fit_content_model(pages)).collect()} == {TEXT}


def test_broken_pages_of_a_megabyte_take_seconds():
    model, start = ContentModel({}), time.monotonic()
    for part in ("<a ", "<div>", "<script ", "<! ", "<b><i>", "<p><div></b>", "<a href='x\" ", "<li><ul>"):
        model.main_text(part * (10 ** 6 // len(part)))
    assert time.monotonic() - start < 120


def test_marginals_equal_an_enumeration():
    model = ContentModel({})
    elements, _ = parse("<div>Some text of its own, long enough<p>One more text</p><ul class=menu><li>Short<li>Other</ul></div><table><tr><td>x</table>")
    own = [[model.evidence[evidence(e)][x] * model.names[e.name][x] for x in (0, 1)] if e.role is None else [float(e.role == x) for x in (0, 1)] for e in elements]
    own[0] = [1.0, 0.0]
    total, content = 0.0, np.zeros(len(elements))
    for labels in itertools.product((0, 1), repeat=len(elements)):
        weight = math.prod(own[i][x] * (model.edge[labels[elements[i].parent]][x] if i else 1) for i, x in enumerate(labels))
        total, content = total + weight, content + weight * np.array(labels)
    assert np.allclose(model.marginals(elements), content / total)


def test_searches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).round(2)
    vectors[100:180] = vectors[7]  # many equal vectors tie
    rows = [(i, v.tolist(), "b") for i, v in enumerate(vectors)]
    odd = [(400, None, "b"), (401, [], "b"), (402, [float("nan")] * 12, "b"), (403, [None] * 12, "b"), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, block string")
    for search, k, change in ((nearest_by_product, 6, lambda x: x), (top_by_threshold, 5, lambda x: np.floor(256 * x))):
        values = change(vectors)
        expected = {}
        for q in range(0, 400, 20):
            scores = (values * values[q]).sum(axis=1)
            expected[q] = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:k]
        got = {}
        for r in search(table, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert got == expected
        assert search(table.limit(0), F.col("vec_id") % 20 == 0, k).isEmpty()
