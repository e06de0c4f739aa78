"""Number rows survive line deduplication; quality scores don't depend on the texts around."""

import random

import numpy as np
import pyarrow as pa

from podium.llm import quality, templates
from podium.llm.text import chunks

SCHEMA = "doc_id long, text string"


def test_rows_of_numbers_stay_unless_the_same_row_recurs(spark):
    rng = random.Random(1)
    rows = []
    for i in range(20):
        table = [" ".join(str(i * 1000 + rng.randrange(1000)) for _ in range(4)) for _ in range(5)]
        table += [f"| {i} | {i * 7} | {i * 11} |", f"Total {i} {i + 3} {i * 5} {i * 9}", "1 2 3 4 5", f"Page {i + 1} of {i + 30}"]
        rows.append((i, "\n".join(table)))
    found = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text in rows:
        kept = text.split("\n")
        assert found[doc_id].split("\n") == (kept if doc_id == 0 else kept[:-2])


def test_quality_features_are_those_of_a_text_on_its_own():
    texts = ["", "abc", "a", "some longer text, with words", None, "abcd", "ünï", "more text here\nand here", ""]
    model = quality.QualityModel(np.random.default_rng(0).normal(size=3 * quality.BUCKETS + 4), 0.1)

    def margins(part):
        return [
            m
            for chunk in chunks(iter([pa.record_batch({"doc_id": list(range(len(part))), "text": pa.array(part, pa.string())})]))
            for m in quality.margins(model, *quality._read(chunk)[1:])
        ]

    alone = [margins([t])[0] for t in texts]
    assert np.allclose(margins(texts), alone) and np.allclose(margins(texts[::-1]), alone[::-1])
    grams = [t.encode()[k : k + 4] for t in texts if t for k in range(len(t.encode()) - 3)]
    chunk = next(chunks(iter([pa.record_batch({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})])))
    assert len(quality._read(chunk)[1][2][0]) == len(grams)
