"""Operators over documents against brute force, on small made-up texts."""

import hashlib
import os
import random
import zlib
from datetime import datetime

import numpy as np
import pytest

from podium.llm import decontamination, neardup, packing, quality, repeats, revisits, templates, toxicity

SCHEMA = "doc_id long, text string, kept string, score double"


def made_up_words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


def made_up_texts():
    """Copies, edited copies, shared passages, a very long text, and empty, blank and null ones."""
    rng = random.Random(5)
    base = made_up_words(rng, 120)
    passage = made_up_words(rng, 70)
    texts = [" ".join(base)] * 3
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = made_up_words(rng, 1)[0]
        texts.append(" ".join(copy))
    for _ in range(8):
        own = made_up_words(rng, rng.randint(5, 90))
        texts.append(" \n".join([" ".join(own[:40]), " ".join(passage), " ".join(own[40:])]))
    texts += [" ".join(made_up_words(rng, 30_000)), "x" * 70_000, "", " \t\n", None, "one", "One two", "one TWO", "Ünï cödé x 中文"]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "mine", 7.0) for i, t in texts], SCHEMA).repartition(3).checkpoint()


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("max_leaves", [1, 20_000])
def test_passages_of_earlier_documents_are_removed(documents, texts, nothing, max_leaves):
    first, expected = {}, {}
    for doc_id, text in texts:
        own = words(text)
        gone = set()
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k : k + 50]), doc_id) < doc_id:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[doc_id] = (len(own), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    found = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(documents, max_leaves=max_leaves).collect()}
    assert found == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_duplicates_are_the_components_of_all_similar_pairs(documents, texts, nothing):
    sets = {}
    for doc_id, text in texts:
        own = [w.lower() for w in words(text)]
        sets[doc_id] = {tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    for block in (2, 2_000):
        found = neardup.near_duplicates(documents, 3, 85, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert neardup.near_duplicates(nothing).count() == 0
    assert neardup.keep_first_of_group(documents).columns == documents.columns


def test_benchmark_passages_are_found_and_cut(spark, documents, texts, nothing):
    pattern = decontamination.WINDOW
    shared = texts[15][1].split()[50:75]
    items = [(1, " ".join(shared).upper()), (2, "one two"), (3, None), (4, "..."), (2, "one two"), (30, "never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut_words = lambda text: [w for w in "".join(c if c.isalnum() and c.isascii() or ord(c) > 127 else " " for c in (text or "").lower()).split(" ") if w]
    phrases = {}
    for item, text in items:
        own = cut_words(text)
        for k in range(max(1, len(own) - pattern + 1) if own else 0):
            phrases.setdefault(tuple(own[k : k + pattern]), set()).add(item)
    found = {r.doc_id: r for r in decontamination.find_passages(documents, benchmark).collect()}
    for doc_id, text in texts:
        own, hit, seen = cut_words(text), set(), set()
        for phrase, holders in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    seen |= holders
        row = found[doc_id]
        digest = hashlib.sha256(",".join(sorted(map(str, seen))).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(own), len(hit), len(seen), digest, bool(hit))
    assert any(r.contaminated for r in found.values())
    cut = decontamination.cut_passages(documents, benchmark)
    assert cut.columns == documents.columns and cut.count() == documents.count()
    assert decontamination.find_passages(cut, benchmark).where("contaminated").count() == 0
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_passages(nothing, benchmark).count() == 0


def test_packing_keeps_every_token_once(documents, texts, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    pieces = packing.pack_documents(documents, vocabulary).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        at = 0
        for p in sorted(by_document[doc_id], key=lambda p: p.start):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + p.length])
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += p.length
        assert at == len(ids)
    short = 0
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == sequence[0].context <= packing.CONTEXTS[-1]
        short += at not in packing.CONTEXTS
    assert short <= 3  # the rest of each partition
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_trained_filters_separate_held_out_rows(spark, nothing):
    """Made-up junk is full of symbols; made-up insults share a stem."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        own = made_up_words(rng, 80)
        good, toxic = i % 4 != 0, i % 3 == 0
        if toxic:
            own[rng.randrange(80)] = "zork" + made_up_words(rng, 1)[0]
        rows.append((i, " ".join(own if good else [w + "##" for w in own]), None, None))
        labels.append((i, int(good), int(toxic)))
    documents, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    known = labels.where("doc_id % 5 <> 0")
    model = quality.train_quality_model(documents, known)
    scored = quality.score_quality(documents, model).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum(r.kept == (r.quality == 1) for r in scored) >= 0.95 * len(scored)
    assert quality.keep_good(documents, model).columns == documents.columns
    judge = toxicity.train_toxicity_model(documents, known)
    scored = toxicity.score_toxicity(documents, judge).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 0.9 * len(scored)
    odd = spark.createDataFrame([(1, None, None, None), (None, "", None, None)], SCHEMA)
    assert [r.kept for r in quality.score_quality(odd, model).collect()] == [False, False]
    assert toxicity.score_toxicity(odd, judge).where("score BETWEEN 0 AND 1").count() == 2
    for train, score in ((quality.train_quality_model, quality.score_quality), (toxicity.train_toxicity_model, toxicity.score_toxicity)):
        assert score(nothing, train(nothing, labels)).count() == 0
        assert score(documents, train(documents, labels.limit(0))).count() == len(rows)


def test_text_without_blanks_is_judged_to_its_end():
    """Made-up phrases stand for ordinary and toxic ones."""
    ordinary, toxic = "今天天气很好", "你是坏人滚开"
    seen = [toxicity.words_of((phrase * 30).encode()) for phrase in (ordinary, toxic)]
    words = sorted({*seen[0], *seen[1]})
    spelling = toxicity.SpellingModels.fit(words, np.array([[50 * part.count(w) for part in seen] for w in words]))
    text = (ordinary * 9 + toxic * 9).encode()
    parts = toxicity.words_of(text)
    assert b"".join(parts) == text and all(part.decode() for part in parts)
    evidence = spelling.evidence(parts)
    assert evidence[0] < 0 < evidence[-1]


def test_quality_counts(spark):
    text = "a b c a b c\nx y\nx y\n\n\n #$ é"
    model = quality.QualityModel(quality.np.zeros(3 * quality.BUCKETS + 4), 0.0)
    row = quality.score_quality(spark.createDataFrame([(1, text, None, None)], SCHEMA), model).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 13, 2, 1, 6)


def test_recurring_lines_stay_in_one_document(spark, nothing):
    rng = random.Random(1)
    rows = [(i, f"{' '.join(made_up_words(rng, 12))}\nPage {i} of the made up annual report", "mine", None) for i in range(1, 21)]
    rows += [(None, "Page 7 of the made up annual report", None, None), (50, None, None, None), (51, "", None, None)]
    found = templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == [*SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").split(", "), "n_lines", "n_dropped"]
    texts = {r.doc_id: r for r in found.collect()}
    assert len(texts) == len(rows)
    for doc_id, text, *_ in rows:
        if doc_id and 1 < doc_id <= 20:
            assert texts[doc_id].text == text.split("\n")[0] and texts[doc_id].n_dropped == 1
        else:
            assert texts[doc_id].text == text and texts[doc_id].n_dropped == 0
    assert templates.drop_recurring_lines(nothing).count() == 0


@pytest.mark.parametrize("n", [200, 20_000])
def test_a_template_is_found_in_small_and_large_corpora(spark, n):
    """Made-up author lines with two variable fields, among other lines that begin alike."""
    rng = random.Random(3)
    rows = [(i, f"This article was written by Name{chr(97 + i % 10)}{chr(97 + i // 10 % 10)} for the Part{chr(97 + rng.randrange(25))}{chr(97 + rng.randrange(2))} section", None, None) for i in range(n)]
    rows += [(n + i, f"This article was {' '.join(made_up_words(rng, 7))}", None, None) for i in range(2 * n)]
    found = templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
    assert [r.doc_id for r in found.where("n_dropped = 0").orderBy("doc_id").collect()] == [0, *range(n, 3 * n)]


def test_short_sentences_that_begin_alike_stay(spark):
    endings = ["way out.", "such thing.", "free lunch.", "going back.", "other way."]
    rows = [(i, f"There is no {endings[i % 5]}", None, None) for i in range(20)]
    rows += [(i, "There is no page here.", None, None) for i in range(20, 60)]
    found = templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
    assert [r.doc_id for r in found.where("n_dropped = 0").orderBy("doc_id").collect()] == list(range(21))


def test_short_footers_stay_in_one_document(spark):
    rows = [(i, f"{i}\n\nHome\nAll rights reserved.\n}}", None, None) for i in range(12)]
    found = templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in found.collect()} == {i: f"{i}\n\n}}" if i else rows[0][1] for i in range(12)}


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    """Made-up captures of one page under several spellings of its address."""
    at = lambda hour: datetime(2024, 1, 1, hour)
    rows = [
        (1, "http://www.Site.example/a/?b=1&a=2", at(1), 200, {"ETag": '"x"', "Content-Length": "9", "Age": "1"}),
        (2, "https://site.example:443/a?a=2&b=1#top", at(3), 304, {"etag": 'W/"x"', "content-length": "0", "Age": "5"}),
        (3, "http://site.example/a?a=2&b=1", at(5), 200, {"etag": '"y"', "last-modified": "d"}),
        (4, "http://site.example/a?a=2&b=1", at(5), 304, {"etag": '"x"'}),
        (5, "http://site.example/a?a=2&b=1", at(6), 304, {"etag": '"x"'}),
        (6, "http://site.example/a?a=2&b=1", at(7), 304, {"last-modified": "d"}),
        (7, "http://site.example/a?a=2&b=1", at(8), 304, None),
        (8, "http://site.example/b", at(8), 304, {"etag": '"x"'}),
        (9, None, None, 304, {"etag": None}),
        (9, None, None, 304, {"etag": None}),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    for seconds in (3600, 10**9):
        found = {r.capture_id: r for r in revisits.resolve_revisits(captures, seconds).collect()}
        assert {i: (r.outcome, r.payload_id) for i, r in found.items()} == {
            2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", None), 6: ("resolved", 3), 7: ("unverified", None), 8: ("missing", None), 9: ("missing", None),
        }
        assert found[2].headers == {"etag": 'W/"x"', "content-length": "9", "age": "5"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
