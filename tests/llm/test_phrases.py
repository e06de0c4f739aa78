"""Phrase collocations against a count of every phrase, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from podium.llm import phrases

SCHEMA = "doc_id long, lang string, text string, n long, score string"


def made_up_texts():
    """Few words, so that phrases recur; a fixed expression, odd blanks, null texts and languages."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = [rng.choice(["a", "bo", "Cé", "dù", "e", "f'x", "中"]) for _ in range(rng.randint(0, 40))]
        for k in range(0, len(words), 7):
            words[k] += rng.choice([".", ",", "\n", "?!", "", "  ", "\t"])
        if i % 3 == 0:
            words += ["once", "upon", "A", "time", "there", "was,", "so"]
        rows.append((i, rng.choice(["xx", "yy", None, "und"]), " ".join(words), 1, "x"))
    return [*rows, *rows[:5], (None, "xx", None, None, None), (7, "zz", "", 2, None), (8, "zz", " . ,", 2, None)]


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts.update((lang or "und", *words[i : i + k]) for i in range(len(words) - k + 1))
    candidates = {g: a for g, a in counts.items() if len(g) > 2 and a >= min_count}
    inside = {(g[0], *g[i : i + k]): 0 for g in candidates for k in range(2, len(g) - 1) for i in range(1, len(g) - k + 1)}
    for g, a in candidates.items():
        for k in range(2, len(g) - 1):
            for i in range(1, len(g) - k + 1):
                part = (g[0], *g[i : i + k])
                inside[part] = max(inside[part], a)
    out = []
    for g, a in candidates.items():
        if inside.get(g, 0) >= a:
            continue
        lang, n = g[0], totals[g[0]]
        score, _, l, r = min((1000 * a * n // (counts[g[:k]] * counts[(lang, *g[k:])]), k, counts[g[:k]], counts[(lang, *g[k:])]) for k in range(2, len(g)))
        out.append((lang, -score, -a, " ".join(g[1:]).encode(), l, r, n))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return rows


@pytest.mark.parametrize("top", [5, 10_000])
def test_collocations_equal_a_count_of_all_phrases(spark, top):
    rows = made_up_texts()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=12, top=top)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 12, top)


def test_small_gathering_changes_nothing(spark):
    rows = made_up_texts()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(2), min_count=12, gathered=64)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 12, phrases.TOP)


def test_every_edge_is_a_frequent_phrase(spark):
    texts = spark.createDataFrame([(lang or "und", text) for _, lang, text, *_ in made_up_texts()], "lang string, text string").repartition(3)
    edges = phrases.counted_edges(texts, phrases.frequent_map(texts, 12)).where("words > 0").collect()
    assert max(e.words for e in edges) == 5
    for e in edges:
        if e.words > 1:
            assert sum(o.n for o in edges if o.lang == e.lang and o.words > 1 and f"{o.phrase} ".startswith(f"{e.phrase} ")) >= 12, e


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
