"""Revisits, quality counts and word shares against plain Python, on random made-up rows."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from podium.llm import quality, revisits


def resolved(revisit, captures):
    """(outcome, payload_id) of a revisit, from looking at every capture."""
    _, page, at, _, headers = revisit
    full = [c for c in captures if c[3] == 200 and c[1] == page and c[2] is not None and at is not None and c[2] < at]
    if not full or page is None:
        return "missing", None
    payload, _, _, _, stored = max(full, key=lambda c: (c[2], c[0]))
    name = "etag" if "etag" in headers else "last-modified"
    if name not in headers or name not in stored:
        return "unverified", None
    return ("resolved", payload) if headers[name] == stored[name] else ("changed", None)


@pytest.mark.parametrize("slice_seconds", [7, 3600])
def test_revisits_resolve_as_by_looking_at_every_capture(spark, slice_seconds):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        page = rng.choice(["site.example/a"] * 5 + ["site.example/b", "other.example/a", None])  # one page holds most rows
        at = rng.choice([None] + [datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(200))] * 20)
        headers = {k: rng.choice("xy") for k in ("etag", "last-modified") if rng.random() < 0.6}
        rows.append((i, page, at, rng.choice([200, 304, 304, 404]), headers))
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    found = {r.capture_id: (r.outcome, r.payload_id) for r in revisits.resolve_revisits(captures.union(captures.limit(50)), slice_seconds).collect()}
    assert found == {row[0]: resolved(row, rows) for row in rows if row[3] == 304}
    assert {outcome for outcome, _ in found.values()} == {"resolved", "changed", "unverified", "missing"}


def base_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_are_those_of_plain_python(spark):
    rng = random.Random(2)
    pool = ["a", "b", "ab", "é", "中文", "#1", "<b>", "x y", "$"]
    texts = ["".join(rng.choice(pool[: rng.randint(2, 9)]) + rng.choice([" ", " ", " ", "\n", "\t", "\r\n", "\n\n", "\x0b"]) for _ in range(rng.randint(0, 120))) for _ in range(200)]
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(80)) for _ in range(50)] + [None, "", " \n ", "\n"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = quality.QualityModel(np.zeros(3 * quality.BUCKETS + 4), 0.0)
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality.score_quality(documents, model).collect()}
    assert found == {i: base_counts(text) for i, text in enumerate(texts)}
    assert {row[-1] for row in found.values()} == {True, False}
