"""Toxicity scores from two class-conditional Kneser-Ney models.

One model learns how words of toxic texts are spelled, the other those of ordinary texts:
interpolated Kneser-Ney models over a word's bytes. Both back off to one model of all
texts, so a rare expression is judged by the spelling it shares with known ones, a word
unknown to both says nothing, and a class needs several occurrences to say much. A word's
evidence is the difference of its two log-likelihoods.

A text is judged by evidence normalised for length: the mean over the text and over its
most toxic passages, and the share of words with strong evidence. A logistic curve, fitted
on labelled rows that the models haven't seen, turns these into a probability.

The models are fitted on at most `FIT_ROWS` labelled rows of each class; every text is
scored whole. A null, empty or wordless text has no evidence and gets the curve's answer
to that. Labels, language and source are no inputs of a score.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import chunks, sum_by

FIT_ROWS = 6_000
#: Bytes of the longest n-gram; a 64-bit number holds eight.
ORDER = 8
DISCOUNT = 0.75
#: Occurrences of a context in one class that weigh as much as the model of all texts.
PRIOR = 16
PASSAGES = (1, 4, 16)
STRONG = (1.5, 2.5, 3.5)
CACHED_WORDS = 500_000
LONGEST_WORD = 40

#: Words are runs of letters, digits and anything outside ASCII, in small letters.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_known: dict[str, dict[bytes, float]] = {}


def _parts(word: bytes) -> Iterator[bytes]:
    """The whole word in parts of at most `LONGEST_WORD` bytes, cut between characters."""
    start = 0
    while start < len(word):
        end = start + LONGEST_WORD
        while end < len(word) and word[end] & 0xC0 == 0x80 and end > start + LONGEST_WORD - 3:
            end -= 1
        yield word[start:end]
        start = end


def words_of(text: bytes) -> list[bytes]:
    """The words of a text; a longer run, as in scripts without blanks, counts as several words."""
    words = text.translate(_WORD_BYTES).split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in _parts(word)]


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words with a blank after each, their place in the word, and word bounds."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    first = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
    return data, np.arange(len(data)) - np.repeat(first[:-1], np.diff(first)), first


def _grams(data: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
    """For each byte, the number of the n-gram of `order` bytes that it ends; blanks stand before a word."""
    out = np.zeros(len(data), np.uint64)
    for back in reversed(range(order)):
        byte = np.full(len(data), 32, np.uint64)
        byte[back:] = data[: len(data) - back]
        out = out << np.uint64(8) | np.where(place >= back, byte, np.uint64(32))
    return out


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """The rows of `values` at the wanted keys (sorted `keys`)."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], default)


@dataclass
class Level:
    """The n-grams of one length: discounted shares, and what each context leaves to shorter ones."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, prior: float = 0) -> Level:
        """`counts`: a column for each model; `prior` is added to what a context leaves."""
        contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
        sums, kinds = (np.stack([np.bincount(which, c, len(contexts)) for c in table.T], axis=1) for table in (counts, counts > 0))
        sums += prior
        return cls(grams, np.maximum(counts - DISCOUNT, 0) / sums[which], contexts, (DISCOUNT * kinds + prior) / sums)

    def refine(self, chance: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The probability of each n-gram's last byte, given that by the next shorter n-grams."""
        return _look_up(self.grams, self.shares, wanted, 0) + _look_up(self.contexts, self.rest, wanted >> np.uint64(8), 1) * chance


@dataclass
class SpellingModels:
    """A Kneser-Ney model of all texts by length of n-gram, and the ordinary and toxic class above it."""

    shared: list[Level] = field(default_factory=list)
    classes: Level | None = None
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def fit(cls, words: list[bytes], counts: np.ndarray) -> SpellingModels:
        """`counts`: how often each word occurs in each class.

        Shorter n-grams count the different bytes before them, not their occurrences, unless
        they begin a word.
        """
        model = cls()
        data, place, first = _spelled(words)
        weight = np.repeat(counts.astype(float), np.diff(first), axis=0)
        longer = np.empty(0, np.uint64)
        for order in range(ORDER, 0, -1):
            grams, which = np.unique(_grams(data, place, order), return_inverse=True)
            by_class = np.stack([np.bincount(which, w, len(grams)) for w in weight.T], axis=1)
            total = by_class.sum(1)
            if order == ORDER:
                model.classes = Level.of(grams, by_class, PRIOR)
            else:
                before = np.unique(longer & np.uint64((1 << 8 * order) - 1), return_counts=True)[1]
                begins_word = (grams >> np.uint64(8 * order - 8) == 32) & (order > 1)
                total = np.where(begins_word, total, before)
            model.shared.insert(0, Level.of(grams, total[:, None]))
            longer = grams
        return model

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word as toxic less that as ordinary."""
        if not words or self.classes is None:
            return np.zeros(len(words))
        data, place, first = _spelled(words)
        chance = np.full((len(data), 1), 1 / 256)
        for order, level in enumerate(self.shared, 1):
            wanted = _grams(data, place, order)
            chance = level.refine(chance, wanted)
        chance = self.classes.refine(chance, wanted)
        return sum_by(np.log(chance[:, 1]) - np.log(chance[:, 0]), first)


def text_evidence(evidence: np.ndarray) -> list[float]:
    """Mean evidence of a text and of its most toxic passage of each size in `PASSAGES`, and
    the share of words with more evidence than each value in `STRONG`."""
    if not len(evidence):
        return [0.0] * (1 + len(PASSAGES) + len(STRONG))
    sums = np.concatenate([[0], np.cumsum(evidence)])
    passages = [float((sums[n:] - sums[:-n]).max()) / n for n in (min(n, len(evidence)) for n in PASSAGES)]
    return [sums[-1] / len(evidence), *passages, *(float((evidence > least).mean()) for least in STRONG)]


@dataclass
class ToxicityModel:
    spelling: SpellingModels
    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _features(spelling: SpellingModels, texts: list[bytes]) -> np.ndarray:
    """`text_evidence` of each text; a word is judged once per worker while memory allows."""
    if spelling.name not in _known:
        _known.clear()
        _known[spelling.name] = {}
    known = _known[spelling.name]
    split = [words_of(text) for text in texts]
    new = sorted(set().union(*split).difference(known))
    fresh = dict(zip(new, spelling.evidence(new).tolist()))
    if len(known) + len(fresh) <= CACHED_WORDS:
        known.update(fresh)
        judged = ([known[w] for w in words] for words in split)
    else:
        judged = ([known[w] if w in known else fresh[w] for w in words] for words in split)
    return np.array([text_evidence(np.array(e)) for e in judged]).reshape(len(texts), -1)


def fit_curve(features: np.ndarray, target: np.ndarray, steps: int = 40) -> np.ndarray:
    """Weights and bias of a logistic regression on a few dense features, by Newton steps."""
    middle, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([(features - middle) / scale, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights -= np.clip(np.linalg.solve(curve, x.T @ (p - target) + penalty @ weights), -3, 3)
    return np.append(weights[:-1] / scale, weights[-1] - (weights[:-1] * middle / scale).sum())


def _evidence_of(texts: DataFrame, spelling: SpellingModels) -> pa.Table:
    """(label, features) of labelled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = _features(spelling, [chunk.text(i) for i in range(chunk.rows.num_rows)])
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "features"])

    return texts.select("label", "text").mapInArrow(run, "label int, features array<double>").toArrow()


def train_toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most `rows` labelled texts of each class, chosen by a hash of their number.

    Three quarters train the spelling models, one quarter the curve. Rows without a number,
    label or text are left out. With fewer than two classes every text gets the share of
    toxic rows.
    """
    known = labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in (0, 1)]
    texts = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    texts = texts.withColumn("fit", F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(4)) > 0).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for i, label in enumerate(chunk.rows.column(0).to_pylist()):
                words = words_of(chunk.text(i))
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(words), pa.int32()), pa.array(words, pa.binary())], names=["label", "word"])

    words = texts.where("fit").select("label", "text").mapInArrow(count, "label int, word binary")
    found = words.groupBy("word").agg(F.sum(1 - F.col("label")).alias("ordinary"), F.sum("label").alias("toxic")).toArrow().sort_by("word")
    counts = np.column_stack([found["ordinary"].to_numpy(), found["toxic"].to_numpy()]) if found.num_rows else np.zeros((0, 2))
    spelling = SpellingModels.fit(found["word"].to_pylist(), counts) if (counts.sum(0) > 0).all() else SpellingModels()
    seen = _evidence_of(texts.where("NOT fit"), spelling)
    target = seen["label"].to_numpy().astype(float)
    if len(set(target)) < 2:
        share = (target.sum() + 0.5) / (len(target) + 1)
        return ToxicityModel(spelling, np.append(np.zeros(1 + len(PASSAGES) + len(STRONG)), np.log(share / (1 - share))))
    return ToxicityModel(spelling, fit_curve(np.array(seen["features"].to_pylist()), target))


def score_toxicity(documents: DataFrame, model: ToxicityModel, held_out: Column | None = None) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; `held_out` is copied from the given condition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            score = model.probability(_features(model.spelling, [chunk.text(i) for i in range(chunk.rows.num_rows)]))
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns[:2], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    held = F.lit(False) if held_out is None else held_out
    return documents.select(F.col("doc_id").cast("long"), held.alias("held_out"), "text").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
