"""The similarity join against a comparison of all pairs, on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from podium.llm import jaccard

SCHEMA = "doc_id long, text string, node long, keys string"


def made_up_texts():
    """Chains of edited copies, exact copies, short texts with one word more or less, odd texts."""
    rng = random.Random(11)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(n)]

    texts = []
    for length in (12, 40, 120, 400):
        base = words(length)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 45))):
                copy[rng.randrange(length)] = words(1)[0]
            texts.append(" ".join(copy))
        chain = list(base)
        for _ in range(10):
            for _ in range(max(1, length // 60)):
                chain[rng.randrange(length)] = words(1)[0]
            texts.append(" ".join(chain))
    many = words(40)
    texts += [" ".join(many[:n]) for n in range(41)]
    texts += [texts[3].upper(), texts[5], " ".join(words(20_000)), None, "", " \n", "x" * 50_000, "ÜB x 中文", "üb x 中文", "aa " * 300]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def expected(rows, percent):
    sets = {}
    for doc_id, text in rows:
        own = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        sets[doc_id] = {tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("percent", "block"), [(90, jaccard.BLOCK_SHINGLES), (90, 500), (80, 2_000)])
def test_components_are_those_of_all_similar_pairs(spark, percent, block):
    rows = made_up_texts()
    documents = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], SCHEMA).repartition(3)
    found = jaccard.linked_components(documents, percent=percent, block_shingles=block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows, percent)


def test_repeated_and_missing_numbers(spark):
    text = " ".join(map(str, range(30)))
    documents = spark.createDataFrame([(4, text, 0, ""), (4, text, 0, ""), (2, text, 0, ""), (None, text, 0, "")], SCHEMA)
    assert sorted(map(tuple, jaccard.linked_components(documents).collect())) == [(2, 28, 2), (4, 28, 2), (4, 28, 2)]
    assert jaccard.linked_components(documents.where(F.lit(False))).count() == 0


def test_parts_bring_all_linking_sets_together():
    import numpy as np

    rng = np.random.default_rng(2)
    for size in (9, 10, 19, 24, 25, 26, 57, 200, 1000):
        for _ in range(20):
            whole = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            differ = 2 * size * 10 // 190
            less = int(rng.integers(0, differ + 1))
            other = np.append(whole[less:], rng.integers(0, 1 << 63, max(0, (differ - less)), dtype=np.uint64))
            shared = len(np.intersect1d(whole, other))
            if 100 * shared >= 90 * (len(whole) + len(other) - shared) and (less or differ - less):
                a, b = jaccard.part_keys([whole, other], 90)
                assert len(np.intersect1d(a, b))
