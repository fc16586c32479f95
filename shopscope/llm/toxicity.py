"""Score texts for toxicity with a factorization machine over hashed terms.

Beside a weight per term, each term has a short vector, and the dot product of two vectors
weighs their meeting in one text: an insult together with the mention of a group counts for more
than either alone. Terms are the text's distinct words and the beginnings of longer words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.words import ALPHANUMERIC, Words, span_hashes, words_of

TERM_BITS = 20
FACTORS = 4
#: Bytes at a word's beginning that are a term of their own.
STEM_BYTES = (6, 7)
#: At most this many labelled texts of each class are learned from, chosen by a hash of their ids.
SAMPLE_PER_CLASS = 8_000
#: Terms have a weight if they are in so many of the sampled texts and their shares in the two
#: classes differ by so many standard errors,
MIN_TEXTS = 4
MIN_DIFFERENCE = 3.5
#: or if this holds for their meetings with another term, in at most so many texts of each class. There
#: are far more pairs than terms, so chance differences are larger.
PAIR_TEXTS_PER_CLASS = 2_000
MIN_PAIR_TEXTS = 20
MIN_PAIR_DIFFERENCE = 7


@dataclass
class Model:
    bias: float
    weights: np.ndarray  # per term
    vectors: np.ndarray  # per term and factor
    known: np.ndarray  # terms that have a weight


def _terms(words: Words, known: np.ndarray | None = None, bits: int = TERM_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text of a slice: the texts' places and the terms' numbers, by text."""
    found = [words.hashes]
    owners = [words.owner()]
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        found.append(span_hashes(words.data, words.starts[longer], words.starts[longer] + size) + np.uint64(size))
        owners.append(owners[0][longer])
    terms = np.concatenate(found) >> np.uint64(64 - bits)
    owner = np.concatenate(owners).astype(np.uint64)
    if known is not None:
        inside = known[terms]
        terms, owner = terms[inside], owner[inside]
    pairs = np.unique(owner << np.uint64(bits) | terms)
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64((1 << bits) - 1)).astype(np.int64)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows; ``first`` are the bounds of each sum."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def _margins(model: Model, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
    vectors = model.vectors[terms]
    pairs = (_per_text(vectors, first) ** 2 - _per_text(vectors**2, first)).sum(axis=1) / 2
    return model.bias + _per_text(model.weights[terms], first) + pairs


def _difference(positive: np.ndarray, negative: np.ndarray, of_positive: int, of_negative: int) -> np.ndarray:
    """How many standard errors two shares are apart, from the counts in both classes."""
    if not of_positive or not of_negative:
        return np.zeros(len(positive))
    share = (positive + negative) / (of_positive + of_negative)
    error = np.sqrt(share * (1 - share) * (1 / of_positive + 1 / of_negative)) + 1e-12
    return np.abs(positive / of_positive - negative / of_negative) / error


def _meeting_terms(terms: np.ndarray, owner: np.ndarray, labels: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Terms that tell the classes apart by meeting another one, though not alone.

    Two terms that are not in ``alone`` count together over all texts; with one that is, the other
    counts within its texts. Texts are bits, so the meetings of a term with all others are a few operations.
    """
    chosen = [np.flatnonzero(labels == label)[:PAIR_TEXTS_PER_CLASS] for label in (1, 0)]
    number = np.full(len(labels), -1)
    for own in chosen:
        number[own] = np.arange(len(own))
    kept = number[owner] >= 0
    terms, owner = terms[kept], owner[kept]
    # With fewer texts, a difference can't be large enough even if all are of one class.
    least = max(MIN_PAIR_TEXTS, int(MIN_PAIR_DIFFERENCE**2 * min(map(len, chosen)) / max(map(len, chosen))))
    frequent = np.flatnonzero(np.bincount(terms, minlength=len(alone)) >= least)
    place = np.full(len(alone), -1)
    place[frequent] = np.arange(len(frequent))
    bits = []
    for label, own in zip((1, 0), chosen):
        held = (labels[owner] == label) & (place[terms] >= 0)
        text = number[owner[held]]
        members = np.zeros((len(frequent), len(own) // 64 + 1), np.uint64)
        np.bitwise_or.at(members, (place[terms[held]], text // 64), np.uint64(1) << (text % 64).astype(np.uint64))
        bits.append(members)
    found = np.zeros(len(alone), bool)
    others = np.flatnonzero(~alone[frequent])
    bits_of_others = [members[others] for members in bits]
    for term in range(len(frequent)):
        known = alone[frequent[term]]
        since = 0 if known else int(np.searchsorted(others, term, side="right"))
        positive, negative = (np.bitwise_count(own[since:] & members[term]).sum(1, dtype=np.int64) for own, members in zip(bits_of_others, bits))
        of = [int(np.bitwise_count(members[term]).sum()) if known else len(own) for members, own in zip(bits, chosen)]
        telling = (positive + negative >= least) & (_difference(positive, negative, *of) >= MIN_PAIR_DIFFERENCE)
        found[frequent[others[since:][telling]]] = True
        found[frequent[term]] |= telling.any()
    return found


def fit(texts: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS, rounds: int = 150, rate: float = 0.05, decay: float = 2e-4, seed: int = 7) -> Model:
    """Fit by full-batch Adam steps on the logistic loss.

    ``texts`` holds each text's distinct terms. Both classes weigh the same, so a score of a half
    means that the text would fit either equally well.
    """
    size = 1 << TERM_BITS
    terms = np.concatenate([np.zeros(0, np.int64), *texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    in_texts, in_positive = np.bincount(terms, minlength=size), np.bincount(terms[labels[owner] == 1], minlength=size)
    positive, negative = int((labels == 1).sum()), int((labels == 0).sum())
    known = (in_texts >= MIN_TEXTS) & (_difference(in_positive, in_texts - in_positive, positive, negative) >= MIN_DIFFERENCE)
    known |= _meeting_terms(terms, owner, labels, known)
    kept = known[terms]
    used, columns = np.unique(terms[kept], return_inverse=True)
    owner = owner[kept]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    by_term = np.argsort(columns, kind="stable")
    term_first = np.searchsorted(columns[by_term], np.arange(len(used) + 1))
    rng = np.random.default_rng(seed)
    small = Model(0.0, np.zeros(len(used)), rng.normal(0, 0.01, (len(used), factors)), known)
    state = [np.zeros(len(used)), np.zeros(len(used)), np.zeros((len(used), factors)), np.zeros((len(used), factors)), 0.0, 0.0]
    balance = np.where(labels == 1, 0.5 / positive, 0.5 / negative)
    for step in range(1, rounds + 1):
        sums = _per_text(small.vectors[columns], first)
        error = (1 / (1 + np.exp(-np.clip(_margins(small, columns, first), -30, 30))) - labels) * balance
        each = error[owner][by_term]
        weight_gradient = _per_text(each, term_first)
        vector_gradient = _per_text(each[:, None] * sums[owner][by_term], term_first) - weight_gradient[:, None] * small.vectors
        gradients = (weight_gradient + decay * small.weights, vector_gradient + decay * small.vectors, error.sum())
        moves = []
        for k, gradient in enumerate(gradients):
            state[2 * k] = 0.9 * state[2 * k] + 0.1 * gradient
            state[2 * k + 1] = 0.99 * state[2 * k + 1] + 0.01 * gradient**2
            moves.append(rate * (state[2 * k] / (1 - 0.9**step)) / (np.sqrt(state[2 * k + 1] / (1 - 0.99**step)) + 1e-6))
        small.weights -= moves[0]
        small.vectors -= moves[1]
        small.bias -= float(moves[2])
    weights, vectors = np.zeros(size, np.float32), np.zeros((size, factors), np.float32)
    weights[used], vectors[used] = small.weights, small.vectors
    return Model(small.bias, weights, vectors, known)


def _sampled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms: list[np.ndarray] = []
        for words in words_of(batch.column("text"), ALPHANUMERIC):
            owner, found = _terms(words)
            terms.extend(np.split(found, np.searchsorted(owner, np.arange(1, len(words.counts())))))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([t.astype("<u4").tobytes() for t in terms], pa.binary())], names=["label", "terms"])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Learn from a bounded sample of the labelled texts.

    Rows of ``labels`` without an id or a label of 0 or 1 are ignored, as are labels whose
    document is missing; null texts count as empty. Without labelled texts of both classes every
    score is a half.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).filter(F.col("_id").isNotNull() & F.col("label").isin(0, 1)).dropDuplicates(["_id"])
    order = F.xxhash64("_id")
    chosen = [known.filter(F.col("label") == value).orderBy(order, "_id").limit(sample_per_class) for value in (0, 1)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen[0].unionAll(chosen[1])), "_id")
    rows = texts.select("label", "text").mapInArrow(_sampled_terms, "label int, terms binary").orderBy(F.crc32("terms"), "terms").toPandas()
    targets = rows["label"].to_numpy()
    if len(set(targets.tolist())) < 2:
        size = 1 << TERM_BITS
        return Model(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32), np.zeros(size, bool))
    return fit([np.frombuffer(t, "<u4").astype(np.int64) for t in rows["terms"]], targets)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row; empty and null texts score by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = np.zeros(len(batch))
            for words in words_of(batch.column(1), ALPHANUMERIC):
                owner, terms = _terms(words, model.known)
                margins = _margins(model, terms, np.searchsorted(owner, np.arange(len(words.counts()) + 1)))
                out[words.rows] = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scores, "id long, score double").withColumnRenamed("id", id_col)
