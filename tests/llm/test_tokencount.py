"""Token counts against trying every cut of a word, and piece probabilities that fit the corpus."""

import random

import pytest

from podium.llm import tokencount

SCHEMA = "doc_id long, text string, piece string"
PIECES = [b" a", b"a", b"b", b"ab", b"bc", b" ab", b"cde", b"fgh", b"ef", b"bcdefg"]


def all_cuts(text, costs):
    """(cost, number of pieces) of every way to cut a text into pieces and single bytes."""
    if not text:
        yield 0, 0
    for size in range(1, len(text) + 1):
        options = [costs[text[:size]]] if text[:size] in costs else []
        if size == 1:
            options.append(costs[tokencount.BYTE])
        for option in options:
            for cost, n in all_cuts(text[size:], costs):
                yield cost + (option >> 20), n + 1


def made_up_word(rng):
    return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [made_up_word(rng) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=range(1, 151), k=60)) for _ in range(30)]
    return list(enumerate([*texts, texts[0], None, "", " \t\n", "é 中"], 1))


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "a column of another use") for i, t in rows], SCHEMA).repartition(3)


def test_counts_are_those_of_the_cheapest_cut(documents, rows):
    costs = tokencount.usage_costs(PIECES, {p: 3.0 * k + 1 for k, p in enumerate(PIECES)} | {tokencount.BYTE: 40})
    best = {w: min(all_cuts(b" " + w, costs)) for _, t in rows for w in (t or "").encode().split()}
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in tokencount.count_tokens(documents, costs).collect()}
    split = {i: (t or "").encode().split() for i, t in rows}
    assert found == {i: (len(own), sum(best[w][1] for w in own)) for i, own in split.items()}
    counter = tokencount.TokenCounter(costs)
    for word, (cost, n) in best.items():
        long_cost, pieces = counter.cut_long(word)
        uses, short_cost = counter.uses({word: 1})
        assert (long_cost, len(pieces), short_cost, uses.sum()) == (cost, n, cost, n)


def test_each_round_makes_the_corpus_likelier(documents, rows):
    words = tokencount.distinct_words(documents)
    counted = [w for _, t in rows for w in (t or "").encode().split()]
    assert {bytes(r.word): r.n for r in words.collect()} == {w: counted.count(w) for w in counted}
    costs, likelihoods = tokencount.rank_costs(PIECES), []
    for _ in range(4):
        uses, likelihood = tokencount.piece_uses(words, costs)
        likelihoods.append(likelihood)
        costs = tokencount.usage_costs(PIECES, uses)
    assert likelihoods[0] < likelihoods[1] <= likelihoods[2] <= likelihoods[3] < 0
    assert tokencount.learn_costs(documents, PIECES, rounds=4) == costs


def test_no_texts(documents):
    nothing = documents.limit(0)
    costs = tokencount.learn_costs(nothing, PIECES)
    assert set(costs) == {*PIECES, tokencount.BYTE}
    assert tokencount.count_tokens(nothing, costs).count() == 0


def test_long_words_are_learned_and_counted_in_full():
    counter = tokencount.TokenCounter(tokencount.rank_costs([b"a"]))
    assert counter.totals([b"b" * 1_100_000]) == [(1, 1_100_001)]
    uses, _ = counter.uses({b"a" * 100: 2, b"a" * 5: 3})
    assert dict(zip(counter.pieces, uses)) == {b"a": 215, tokencount.BYTE: 5}
