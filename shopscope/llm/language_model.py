"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word before it, how
often it occurs at all, and a uniform one. The weights depend on how often the word before was
seen, in buckets of doubling frequency, and are learned by expectation-maximisation on counts of
training texts that the estimates leave out.

Every distinct word and word pair is counted, so tables grow with the corpus and are never
broadcast. Texts are dealt into chunks; a chunk sends its sorted distinct keys to the fragments of the
key space, which add up the counts of all chunks and answer each chunk in its own key order. Answers
therefore need no keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.words import SPACED, mix, words_of
from shopscope.session import run_folder

#: Text per chunk, and keys per fragment, both bounded in memory.
CHUNK_BYTES = 8 << 20
FRAGMENT_KEYS = 1 << 20
#: One training text in so many is left out of the estimates while the weights are learned.
LEFT_OUT = 10
BUCKETS = 32
ROUNDS = 60
LEAST_WEIGHT = 1e-4

_END = np.uint64(0x5851F42D4C957F2D)
_KEYS = "part int, chunk int, keys binary, counts binary"
_ANSWERS = "chunk int, part int, counts binary, without binary, distinct long, total long, distinct_without long, total_without long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight together; those of small numbers are zeros, which compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end behind each text, the token before each, and the texts' bounds."""
    tokens, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for words in words_of(texts, SPACED):
        row = np.full(len(words.hashes) + len(words.counts()), _END)
        row[np.arange(len(words.hashes)) + words.owner()] = words.hashes
        tokens.append(row)
        lengths.append(words.counts() + 1)
    joined = np.concatenate(tokens)
    # A text's first word follows an end.
    return joined, np.concatenate([[_END], joined[:-1]])[: len(joined)], np.concatenate([[0], np.cumsum(np.concatenate(lengths))])


def _keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words and of pairs; the lowest bit tells them apart."""
    pairs = mix(before * np.uint64(0xBF58476D1CE4E5B9) + tokens)
    return tokens & ~np.uint64(1), pairs | np.uint64(1)


def _send(table: pa.Table, bits: int) -> pa.Table:
    tokens, before, bounds = _tokens(table["text"])
    train = np.repeat(~table["held_out"].to_numpy().astype(bool), np.diff(bounds))
    keys, inverse = np.unique(np.concatenate(_keys(tokens, before)), return_inverse=True)
    counts = np.bincount(inverse, weights=np.concatenate([train, train]), minlength=len(keys)).astype(np.uint32)
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.searchsorted(parts, np.arange((1 << bits) + 1))
    filled = np.flatnonzero(np.diff(edges))
    own = [slice(edges[p], edges[p + 1]) for p in filled]
    return pa.table({
        "part": pa.array(filled, pa.int32()),
        "chunk": pa.array([table["chunk"][0].as_py()] * len(filled), pa.int32()),
        "keys": pa.array([_planes(np.diff(keys[s], prepend=np.uint64(0))) for s in own], pa.binary()),
        "counts": pa.array([_planes(counts[s]) for s in own], pa.binary()),
    })


def _answer(table: pa.Table) -> pa.Table:
    """Counts over all chunks for each chunk's keys, with and without the chunks left out (below 0)."""
    chunks = table["chunk"].to_pylist()
    own = [np.cumsum(_from_planes(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    counts = np.concatenate([_from_planes(c.as_py(), np.uint32) for c in table["counts"]])
    keys, inverse = np.unique(np.concatenate(own), return_inverse=True)
    left_out = np.repeat(np.array(chunks) < 0, [len(k) for k in own])
    totals = np.bincount(inverse, weights=counts, minlength=len(keys)).astype(np.uint32)
    without = totals - np.bincount(inverse, weights=counts * left_out, minlength=len(keys)).astype(np.uint32)
    places = np.split(inverse, np.cumsum([len(k) for k in own])[:-1])
    words = keys & np.uint64(1) == 0
    stats = [int((totals[words] > 0).sum()), int(totals[words].sum(dtype=np.int64)), int((without[words] > 0).sum()), int(without[words].sum(dtype=np.int64))]
    rows = len(chunks)
    return pa.table({
        "chunk": pa.array(chunks, pa.int32()),
        "part": table["part"],
        "counts": pa.array([_planes(totals[p]) for p in places], pa.binary()),
        "without": pa.array([_planes(without[p]) if c < 0 else b"" for c, p in zip(chunks, places)], pa.binary()),
        **{name: pa.array([value] + [0] * (rows - 1), pa.int64()) for name, value in zip(("distinct", "total", "distinct_without", "total_without"), stats)},
    })


def _counted(docs: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, ...]:
    """Per token of a chunk: counts of the word, the word before and the pair; the texts' bounds."""
    tokens, before, bounds = _tokens(docs["text"])
    words, pairs = _keys(tokens, before)
    keys, inverse = np.unique(np.concatenate([words, pairs, [_END & ~np.uint64(1)]]), return_inverse=True)
    order = np.argsort(answers["part"].to_numpy())
    counts = np.concatenate([_from_planes(answers[column][int(i)].as_py(), np.uint32) for i in order]).astype(np.float64)
    assert len(counts) == len(keys)
    of_words, of_pairs = counts[inverse[: len(words)]], counts[inverse[len(words) : -1]]
    return of_words, np.concatenate([[counts[inverse[-1]]], of_words[:-1]])[: len(of_words)], of_pairs, bounds


def _estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, distinct: int, total: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    bucket = np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)
    return pair / np.maximum(before, 1), word / max(total, 1), 1 / (distinct + 1), bucket


def _held_out_events(docs: pa.Table, answers: pa.Table, distinct: int, total: int) -> pa.Table:
    """How often each bucket meets each pair of estimates, both in steps of a quarter of a doubling."""
    if not docs.num_rows or not answers.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in ("bucket", "pair", "word", "n")})
    word, before, pair, _ = _counted(docs, answers, "without")
    by_pair, by_word, uniform, bucket = _estimates(word, before, pair, distinct, total)
    with np.errstate(divide="ignore"):
        steps = [np.where(p > 0, np.round(4 * np.log2(p / uniform)), -999).astype(np.int64) for p in (by_pair, by_word)]
    events, n = np.unique(np.stack([bucket, *steps], axis=1), axis=0, return_counts=True)
    return pa.table({"bucket": events[:, 0], "pair": events[:, 1], "word": events[:, 2], "n": n})


def learn_weights(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, n: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the pair, word and uniform estimates per bucket, by expectation-maximisation.

    A bucket without events takes the weights of the next lower one. Words that never preceded
    another have no pair estimate, so bucket 0 gives it no weight.
    """
    weights = np.zeros((BUCKETS, 3))
    weights[0] = 0, 0.5, 0.5
    for b in range(BUCKETS):
        own = bucket == b
        start = np.array([0, 0.5, 0.5]) if b == 0 else np.full(3, 1 / 3)
        if not own.any():
            weights[b] = start if b < 2 else weights[b - 1]
            continue
        estimates = np.stack([np.where(v[own] > -999, 2.0 ** (v[own] / 4), 0) for v in (pair, word)] + [np.ones(own.sum())], axis=1)
        for _ in range(rounds):
            shares = estimates * start
            start = (shares / shares.sum(axis=1, keepdims=True) * n[own][:, None]).sum(axis=0) / n[own].sum()
        start = np.maximum(start, [0 if b == 0 else LEAST_WEIGHT, LEAST_WEIGHT, LEAST_WEIGHT])
        weights[b] = start / start.sum()
    return weights


def _score(docs: pa.Table, answers: pa.Table, weights: np.ndarray, distinct: int, total: int) -> pa.Table:
    names = [column.split()[0] for column in _SCORES.split(", ")]
    if not docs.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=names)
    word, before, pair, bounds = _counted(docs, answers, "counts")
    by_pair, by_word, uniform, bucket = _estimates(word, before, pair, distinct, total)
    own = weights[bucket]
    model = np.log10(own[:, 0] * by_pair + own[:, 1] * by_word + own[:, 2] * uniform)
    base = np.log10((word + 1) / (total + distinct + 1))
    per_text = lambda values: np.add.reduceat(values, bounds[:-1])
    return pa.table([
        docs["doc_id"], docs["held_out"], pa.array(np.diff(bounds)), pa.array(per_text((word > 0).astype(np.int64))),
        pa.array(np.full(docs.num_rows, total)), pa.array(per_text(base)), pa.array(per_text(model)),
    ], names=names)


def chunk_of(doc_id: Column, held_out: Column, chunks: int, left: int) -> Column:
    """The chunk of a text; the ``left`` chunks below 0 hold the training texts that the weights are learned on."""
    deal = F.xxhash64(doc_id)
    # In whole numbers: as a double, a hash loses its lowest bits, and few chunks would be filled.
    quotient = F.call_function("div", deal, F.lit(LEFT_OUT))
    return F.when(~held_out & (F.pmod(deal, F.lit(LEFT_OUT)) == 0), -1 - F.pmod(quotient, F.lit(left))).otherwise(F.pmod(deal, F.lit(chunks))).cast("int")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out") -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``held_out_col`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the lower-case
    words between white space and one end per text; a null text is its end alone. ``base_score`` is
    the text's probability under add-one word frequencies, ``n_known`` counts tokens seen in training.
    Rows that repeat an id are scored each, and all count for training.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'language_model')}/counts"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(held_out_col).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    left = size // (CHUNK_BYTES * LEFT_OUT) + 1
    bits = max(1, int(np.ceil(np.log2(size / 6 / FRAGMENT_KEYS + 2))))
    chunked = rows.withColumn("chunk", chunk_of(F.col("doc_id"), F.col("held_out"), chunks, left))
    sent = chunked.groupBy("chunk").applyInArrow(lambda table: _send(table, bits), _KEYS)
    sent.groupBy("part").applyInArrow(_answer, _ANSWERS).write.parquet(path)
    counts = spark.read.parquet(path)
    distinct, total, distinct_without, total_without = (v or 0 for v in counts.agg(*[F.sum(c) for c in ("distinct", "total", "distinct_without", "total_without")]).first())

    answers = lambda column, low: counts.filter((F.col("chunk") < 0) if low else F.lit(True)).select("chunk", "part", column).groupBy("chunk")
    events = (
        chunked.filter("chunk < 0").groupBy("chunk").cogroup(answers("without", True))
        .applyInArrow(lambda left, right: _held_out_events(left, right, distinct_without, total_without), "bucket long, pair long, word long, n long")
        .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    )
    weights = learn_weights(*(events[c].to_numpy() for c in ("bucket", "pair", "word", "n")))
    return chunked.groupBy("chunk").cogroup(answers("counts", False)).applyInArrow(lambda left, right: _score(left, right, weights, distinct, total), _SCORES)
