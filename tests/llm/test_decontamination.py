"""Benchmark passages found by scanning every place, compared with the operator. All texts are made up."""

import random
import re

import pytest

from shelfwise.llm.decontamination import benchmark_hits, without_benchmark_passages, without_contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = WORD.findall(small(text))
        for i in range(max(len(words) - size + 1, min(1, len(words)))):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = set()
    for doc, text in docs:
        words, hit, found = WORD.findall(small(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        out.add((doc, len(words), len(hit), tuple(sorted(found))))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    text = lambda n, of=40: rng.choice(["", "- "]) + "".join(f"{rng.choice('aBcÉé1')}{rng.randrange(of)}{rng.choice([' ', ', ', chr(10), '  '])}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([10, 11, 25, 14, 9, 5, 40])] + [(7, None), (8, " . "), (9, ""), (2, "a b c d e f g h i j k")]
    bodies = [text(rng.randrange(60)) + (items[rng.randrange(7)][1] or "").upper().replace(" ", rng.choice([" ", "  ", "! "])) + text(rng.randrange(30)) for _ in range(60)]
    bodies += [None, "", " \n ", items[0][1], items[6][1] * 3, text(3000), "É é", *[text(200) for _ in range(5)]]
    return list(enumerate(bodies)), items


def test_hits_equal_a_full_scan(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for used in (items, items[:4]):
        got = benchmark_hits(frame, spark.createDataFrame(used, "item_id long, text string")).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got} == expected(docs, used)
        assert len(got) == len(docs)
    assert {r.n_hit for r in benchmark_hits(frame, bench.limit(0)).collect()} == {0}
    assert benchmark_hits(frame.limit(0), bench).isEmpty()


def test_removal_leaves_clean_text_as_it_is(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([(i, t, "s", 1) for i, t in docs], "doc_id long, text string, spans string, n_hit int")
    hits = benchmark_hits(frame, spark.createDataFrame(items, "item_id long, text string"))
    facts = {doc: (words, hit) for doc, words, hit, _ in expected(docs, items)}
    cut = without_benchmark_passages(frame, hits)
    assert cut.columns == frame.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    for doc, text in docs:
        words, hit = facts[doc]
        assert len(WORD.findall(small(texts[doc]))) == words - hit
        assert hit or texts[doc] == text
    kept = without_contaminated_documents(frame, hits)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {doc for doc, (_, hit) in facts.items() if not hit}
