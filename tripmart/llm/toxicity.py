"""Toxicity scores of texts by a subsequence string kernel.

The kernel of two words sums over their common subsequences of three
characters, each weighted by how far it is stretched; so ``idiot`` is close to
``idi.ot`` and ``idiiot``.  A support vector machine is trained on words of
labelled sentences in the Nyström space of landmark words.  Its decision for a
word is linear in the word's subsequences, so training leaves one table of
weights by subsequence, and a text of any length is scored by array lookups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import id_and_text, read_texts

#: Labelled documents of each class that a model is trained on at most.
MAX_TRAINING_ROWS = 2000
LANDMARKS = 300
#: The largest step between neighbouring characters of a subsequence, and the weight of each character skipped.
MAX_STEP, DECAY = 3, 0.6
#: Scores of the most toxic words of a text that its own score rests on.
TOP = 4
THRESHOLD = 0.7
STEPS = [(a, a + b, DECAY ** (a + b - 2)) for a in range(1, MAX_STEP + 1) for b in range(1, MAX_STEP + 1)]

# Classes of UTF-8 bytes: 0 white space, which also starts the next word; 1-26
# letters in either case; 27 digits; 28 signs; above, parts of other letters.
_CLASS = np.full(256, 28, np.int32)
_CLASS[[32, *range(9, 14)]] = 0
_CLASS[48:58] = 27
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[128:192] = 29 + np.arange(64) % 32
_CLASS[192:] = 61 + np.arange(64) % 3
SIZE = 64 ** 3


def subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(positions, codes, weight) of the subsequences of each shape inside the words of ``data``.

    ``data`` holds bytes, one white-space byte before each word.
    """
    codes = _CLASS[data]
    space = np.cumsum(codes == 0)
    for second, third, weight in STEPS:
        if third < len(codes):
            at = np.flatnonzero(space[third:] == space[:-third])
            yield at, (codes[at] * 64 + codes[at + second]) * 64 + codes[at + third], weight


def word_scores(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Decision for each word: the weighted table entries over the length of its subsequence vector."""
    starts = np.flatnonzero(_CLASS[data] == 0)
    total, squares = np.zeros(len(data)), np.zeros(len(data))
    for at, codes, weight in subsequences(data):
        total[at] += weight * table[codes]
        squares[at] += weight * weight
    return np.add.reduceat(total, starts) / np.sqrt(np.add.reduceat(squares, starts) + 1)


def _vector(word: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values of a word's subsequence vector."""
    found = [(codes, np.full(len(codes), weight)) for _, codes, weight in subsequences(np.frombuffer(b" " + word.encode(), np.uint8))]
    codes, values = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0))
    return codes, values / np.sqrt((values ** 2).sum() + 1)


def _packed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``texts``, one white-space byte before each, and the number of the text each is from."""
    parts = [b" ".join([b"", *text.encode().split()]) or b" " for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    return data, np.repeat(np.arange(len(parts)), [max(1, p.count(b" ")) for p in parts])


def _features(texts: list[str], table: np.ndarray) -> np.ndarray:
    """For each text its ``TOP`` highest word scores, and how long it is; worked out by the megabyte."""
    parts, size = [[]], 0
    for text in texts:
        if size > 500_000:
            parts.append([])
            size = 0
        parts[-1].append(text)
        size += len(text)
    return np.concatenate([_features_at_once(part, table) for part in parts])


def _features_at_once(texts: list[str], table: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), TOP + 1))
    if texts:
        data, owner = _packed(texts)
        scores = word_scores(data, table)
        order = np.lexsort((-scores, owner))
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        for k in range(TOP):
            has = first[:-1] + k < first[1:]
            out[has, k] = scores[order[first[:-1][has] + k]]
        out[:, TOP] = np.log1p(np.diff(first)) / 10
    return out


@dataclass
class ToxicityModel:
    table: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(_features(texts, self.table) @ self.weights[:-1] + self.weights[-1])))


def _newton(x: np.ndarray, y: np.ndarray, loss: str, penalty: float, weights: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear classifier with squared hinge or logistic loss; ``y`` is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        margin = y * (x @ w)
        if loss == "hinge":
            gradient, curve = -2 * weights * y * np.maximum(0, 1 - margin), 2 * weights * (margin < 1)
        else:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            gradient, curve = -weights * y * p, weights * p * (1 - p)
        step = np.linalg.solve((x * curve[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ gradient + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Train on labelled texts.

    A sentence carries its document's label, though most sentences of a toxic
    document are harmless.  So the words that toxic documents have clearly
    more often than others stand for the toxic side, and frequent and random
    words of clean documents for the other.  A last step fits the score of a
    text to its highest word scores.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    counts = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        sentences = re.split(r"[.!?\n]+", text.lower())
        counts[bool(label)].update({w.strip(",;:|#*$%&") for s in sentences for w in s.split()})
    many = {label: max(1, int((toxic == label).sum())) for label in counts}
    bad = sorted(w for w, n in counts[True].items() if n >= 4 and len(w) > 2
                 and n / many[True] > max(0.015, 8 * counts[False][w] / many[False]))
    clean = sorted(w for w in counts[False] if len(w) > 2 and w not in set(bad))
    if not bad or not clean:
        return ToxicityModel(np.zeros(SIZE, np.float32), np.append(np.zeros(TOP + 1), -3.0))
    common = [w for w, _ in counts[False].most_common(2000) if len(w) > 2 and w not in set(bad)]
    good = sorted({*common, *rng.choice(clean, min(len(clean), 6000), replace=False)})
    words = [*bad, *good]
    vectors = [_vector(w) for w in words]
    chosen = [*rng.choice(len(bad), min(len(bad), LANDMARKS // 2), replace=False),
              *(len(bad) + rng.choice(len(good), min(len(good), LANDMARKS // 2), replace=False))]

    def dense(i: int) -> np.ndarray:
        return np.bincount(vectors[i][0], vectors[i][1], SIZE)

    kernel = np.empty((len(words), len(chosen)))
    for k, landmark in enumerate(chosen):
        table = dense(landmark)
        kernel[:, k] = [table[codes] @ values for codes, values in vectors]
    own, axes = np.linalg.eigh(kernel[chosen])
    usable = own > 1e-6
    root = axes[:, usable] / np.sqrt(own[usable])
    y = np.where(np.arange(len(words)) < len(bad), 1.0, -1.0)
    balance = np.where(y > 0, len(good) / len(bad), 1.0)
    w = _newton(kernel @ root, y, "hinge", 1.0, balance)
    table = np.zeros(SIZE)
    for k, share in zip(chosen, root @ w[:-1], strict=True):
        table += share * dense(k)
    # The bias of the machine goes into the last step, as do its scores' units.
    features = _features(texts, table)
    weights = _newton(features, np.where(toxic, 1.0, -1.0), "logistic", 1e-2, np.ones(len(texts)))
    return ToxicityModel(table.astype(np.float32), weights)


def train_on(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``limit`` labelled rows of each class, picked by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    sample = None
    for label in (0, 1):
        own = labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        sample = own if sample is None else sample.union(own)
    rows = id_and_text(docs).join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) of each row of ``docs``.

    Only the text counts; NULL ones score as empty.  Nothing is shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    texts = id_and_text(docs)
    scored = texts.mapInArrow(score, f"doc_id {dict(texts.dtypes)['doc_id']}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of the ids, by checksum, is held out of training."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_texts(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, train_on(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
