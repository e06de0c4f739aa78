"""Quality filter: base counts and a trained classifier over hashed n-grams.

Every text gets exact counts (words, symbols, repeated lines, repeated passages).
Texts that fail the fixed base rules are rejected. For the others a logistic
regression over hashed word and character n-grams, trained on labelled rows and
calibrated to a probability, decides against a fixed threshold.

The classifier is fitted on a bounded sample of labelled rows (`FIT_ROWS`); every
text is scored whole. A null text counts as empty and fails the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import BLANK, Chunk, Words, byte_hash, byte_table, chunks, mix, ngram_starts, sum_by

FIT_ROWS = 2_500
BUCKETS = 1 << 16
#: Least probability of good quality with which a text stays.
THRESHOLD = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = byte_table(b"#*$%&|<>")
NEWLINE = byte_table(b"\n")
_CHARACTERS = 4
_RATIOS = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCORE_SCHEMA = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean", "probability double"])


@dataclass
class QualityModel:
    """Weights of the hashed features, then of the ratios; the calibration is slope and shift."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether an equal one comes earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def base_counts(chunk: Chunk, words: Words, hashed: np.ndarray, spans) -> dict[str, np.ndarray]:
    """The exact counts of `COUNTS` for every text of a chunk."""
    n = len(words.first) - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps equal passages of different texts apart
    owner = words.owner()
    leading = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    lines = chunk.words(NEWLINE)
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    _, again = repeated(spans(lines.starts, lines.ends) ^ salt[lines.owner()])
    at = ngram_starts(words, 3)
    triples = hashed[at] * np.uint64(3) + mix(hashed[at + 1]) * np.uint64(5) + mix(hashed[at + 2] + np.uint64(1)) if len(at) else hashed[:0]
    twice, _ = repeated(triples ^ salt[owner[at]])
    covered = np.zeros(len(hashed), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return {
        "n_words": words.counts,
        "word_chars": sum_by(leading[words.ends] - leading[words.starts], words.first),
        "n_symbols": sum_by(SYMBOLS[chunk.data], chunk.offsets),
        "n_dup_lines": sum_by(again & (line_words > 0), lines.first),
        "n_repeat_words": sum_by(covered, words.first),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or mostly repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def features(chunk: Chunk, words: Words, hashed: np.ndarray, counts: dict[str, np.ndarray]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hashed features by family, as (bucket of each n-gram, group bounds), and dense ratios.

    Families: single words, word pairs (an immediately repeated word has one bucket of
    its own) and character n-grams over the UTF-8 bytes.
    """
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    pairs = ngram_starts(words, 2)
    joined = mix(hashed[pairs] * np.uint64(7) + hashed[pairs + 1]) if len(pairs) else hashed[:0]
    buckets = (joined >> shift).astype(np.int64)
    buckets[hashed[pairs] == hashed[pairs + 1] if len(pairs) else slice(0)] = 0
    size = len(chunk.data)
    code = np.zeros(max(0, size - _CHARACTERS + 1), np.uint32)
    for k in range(_CHARACTERS):
        code |= chunk.data[k : k + len(code)].astype(np.uint32) << np.uint32(8 * k)
    inside = np.ones(size, bool)
    for k in range(1, _CHARACTERS):
        inside[np.maximum(chunk.offsets[1:] - k, chunk.offsets[:-1])[np.diff(chunk.offsets) > 0]] = False  # would reach into the next text
    inside = np.flatnonzero(inside[: len(code)])
    code = code[inside] * np.uint32(0x9E3779B1)
    code >>= np.uint32(32 - BUCKETS.bit_length() + 1)
    n = np.maximum(counts["n_words"], 1)
    ratios = np.stack([counts["n_symbols"] / n, counts["n_dup_lines"] / n, counts["n_repeat_words"] / n, counts["word_chars"] / n / 10], axis=1)
    return [
        ((hashed >> shift).astype(np.int64), words.first),
        (buckets, np.searchsorted(pairs, words.first)),
        (code, np.searchsorted(inside, chunk.offsets)),
    ], np.minimum(ratios, 3)


def _read(chunk: Chunk):
    words = chunk.words()
    spans = byte_hash(chunk.data)
    hashed = spans(words.starts, words.ends)
    counts = base_counts(chunk, words, hashed, spans)
    return counts, *features(chunk, words, hashed, counts)


def margins(model: QualityModel, families, ratios: np.ndarray) -> np.ndarray:
    """The linear score: mean weight of each family's n-grams plus the weighted ratios."""
    out = model.bias + ratios @ model.weights[-_RATIOS:]
    for k, (buckets, first) in enumerate(families):
        weights = model.weights[k * BUCKETS : (k + 1) * BUCKETS]
        out += sum_by(weights[buckets], first) / np.maximum(np.diff(first), 1)
    return out


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as feature numbers and relative frequencies."""
    for chunk in chunks(batches):
        _, families, ratios = _read(chunk)
        columns, values = [], []
        for i in range(chunk.rows.num_rows):
            parts = [np.unique(buckets[first[i] : first[i + 1]], return_counts=True) for buckets, first in families]
            columns.append(np.concatenate([ids.astype(np.int32) + k * BUCKETS for k, (ids, _) in enumerate(parts)] + [np.arange(_RATIOS, dtype=np.int32) + 3 * BUCKETS]))
            values.append(np.concatenate([n / max(n.sum(), 1) for _, n in parts] + [ratios[i]]).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column(0), chunk.rows.column(1), pa.array([c.tobytes() for c in columns], pa.binary()), pa.array([v.tobytes() for v in values], pa.binary())],
            names=["doc_id", "label", "columns", "values"],
        )


def fit_logistic(columns: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int, steps: int = 80, rate: float = 0.5, decay: float = 1e-7) -> tuple[np.ndarray, float]:
    """Full-batch Adam on sparse rows; returns weights and bias."""
    first = np.concatenate([[0], np.cumsum([len(c) for c in columns])])
    column, value = np.concatenate(columns), np.concatenate(values)
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = sum_by(weights[column] * value, first) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels) / len(labels)
        gradient = np.append(np.bincount(column, error[owner] * value, size), error.sum()) + decay * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most `rows` labelled texts, chosen by a hash of their number.

    Four fifths train the weights; the last fifth calibrates the probability
    (Platt scaling). Rows without a number, label or text are left out. With fewer than
    two classes the model answers the share of good rows.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("doc_id"), F.col("quality").alias("label"))
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    found = sample.mapInArrow(_sparse_rows, "doc_id long, label int, columns binary, values binary").toArrow().sort_by("doc_id")
    target = (found["label"].to_numpy() > 0).astype(float)
    size = 3 * BUCKETS + _RATIOS
    if len(set(target)) < 2:
        share = (target.sum() + 0.5) / (len(target) + 1)
        return QualityModel(np.zeros(size), float(np.log(share / (1 - share))))
    columns = [np.frombuffer(b.as_py(), np.int32) for b in found["columns"]]
    values = [np.frombuffer(b.as_py(), np.float32) for b in found["values"]]
    held = np.arange(len(target)) % 5 == 4
    weights, bias = fit_logistic([c for c, h in zip(columns, held) if not h], [v for v, h in zip(values, held) if not h], target[~held], size)
    model = QualityModel(weights, bias)
    scores = np.array([weights[c] @ v + bias for c, v, h in zip(columns, values, held) if h])
    if len(set(target[held])) == 2:
        model.slope, model.shift = platt(scores, target[held])
    return model


def platt(scores: np.ndarray, target: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out scores, by Newton steps.

    Targets are drawn in slightly from 0 and 1, so that separable scores stay finite.
    """
    good = target.sum()
    wanted = np.where(target > 0, (good + 1) / (good + 2), 1 / (len(target) - good + 2))
    scale = scores.std() or 1.0
    x = np.stack([scores / scale, np.ones(len(scores))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, x.T @ (p - wanted)), -2, 2)
    return float(max(line[0], 1e-6) / scale), float(line[1])


def _verdicts(model: QualityModel, threshold: float, chunk: Chunk):
    counts, families, ratios = _read(chunk)
    failed = base_failed(counts)
    probability = model.probability(margins(model, families, ratios))
    return counts, failed, probability, ~failed & (probability >= threshold)


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: base counts, base verdict, probability and final verdict."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts, failed, probability, kept = _verdicts(model, threshold, chunk)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(kept), pa.array(probability)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "probability"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORE_SCHEMA)


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text passes, with all their columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield chunk.rows.filter(pa.array(_verdicts(model, threshold, chunk)[3]))

    return documents.mapInArrow(keep, documents.schema)
