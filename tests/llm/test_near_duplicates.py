"""Near copies against a comparison of all pairs. All texts are made up."""

import random
from collections import Counter
from math import log

import numpy as np

from shelfwise.llm.near_duplicates import first_of_each_group, near_duplicate_groups, similarities
from shelfwise.llm.prob_minhash import signatures


def shingle_weights(text, k=5):
    words = text.split()
    return {s: 1 + log(n) for s, n in Counter(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))).items()}


def plain_similarity(a, b):
    a, b = shingle_weights(a), shingle_weights(b)
    every = {*a, *b}
    return sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in every) for d in a.keys() & b.keys())


def crowd(rng, n, words, changes):
    """Texts from one template, each with its own words at some places."""
    template = [f"w{i}" for i in range(words)]
    out = []
    for _ in range(n):
        text = list(template)
        for at in rng.sample(range(words), rng.choice(changes)):
            text[at] = f"x{rng.randrange(10 ** 9)}"
        out.append(" ".join(text))
    return out


def test_similarity_and_its_estimate():
    rng = random.Random(1)
    texts = crowd(rng, 6, 60, [1, 4, 9]) + ["a b c d e f " * 30 + "g h i", "a b c d e f " * 3 + "g h i j k"]
    pairs = [(a, b) for a in texts for b in texts]
    exact = similarities([a for a, _ in pairs], [b for _, b in pairs], 5)
    assert np.allclose(exact, [plain_similarity(a, b) for a, b in pairs])
    signs = signatures(texts, 5, 4000)
    assert np.allclose((signs[:, None] == signs).mean(axis=2).ravel(), exact, atol=0.05)


def test_crowds_near_the_limit_keep_their_links(spark):
    rng = random.Random(9)
    texts = crowd(rng, 240, 300, [3, 4, 5, 6]) + crowd(rng, 40, 120, [1, 2, 3]) + crowd(rng, 40, 200, [40])
    texts = [f"{t} end{i // 240}" for i, t in enumerate(texts)]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    group = {r.doc_id: r.group_id for r in rows}
    a, b = np.triu_indices(len(texts), 1)
    near = np.concatenate([similarities([texts[i] for i in x], [texts[i] for i in y], 5) >= 0.8
                           for x, y in zip(np.array_split(a, 60), np.array_split(b, 60))])
    together = np.array([group[i] == group[j] for i, j in zip(a[near], b[near])])
    print(f"pairs {len(together)}, of {len(a)}; kept together {together.mean():.4f}")
    assert 300 < len(together) and together.mean() > 0.98
    roots = {i: i for i in range(len(texts))}

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, j in zip(a[near], b[near]):
        roots[root(j)] = root(i)
    assert all(root(i) == root(g) for i, g in group.items())


def test_links_behind_closer_strangers_are_found(spark):
    rng = random.Random(4)
    texts = crowd(rng, 240, 300, [3, 5, 6, 7])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    groups = near_duplicate_groups(docs)
    group = {r.doc_id: r.group_id for r in groups.collect()}
    signs = signatures(texts, 5, 125)
    a, b = np.triu_indices(len(texts), 1)
    equal = np.concatenate([signs[x] == signs[y] for x, y in zip(np.array_split(a, 20), np.array_split(b, 20))])
    met = equal.reshape(-1, 25, 5).all(axis=2).any(axis=1) & (equal.mean(axis=1) >= 0.7)
    a, b = a[met], b[met]
    near = np.concatenate([similarities([texts[i] for i in x], [texts[i] for i in y], 5) >= 0.8
                           for x, y in zip(np.array_split(a, 60), np.array_split(b, 60))])
    apart = [(i, j) for i, j in zip(a[near].tolist(), b[near].tolist()) if group[i] != group[j]]
    print(f"pairs {near.sum()} of {len(near)}, apart {len(apart)}")
    assert near.sum() > 100 and not apart

    linked = list(range(len(texts)))  # the smallest text that each is linked to
    for _ in texts:
        for i, j in zip(a[near].tolist(), b[near].tolist()):
            linked[i] = linked[j] = min(linked[i], linked[j])
    assert first_of_each_group(docs, groups).count() <= len(set(linked))
