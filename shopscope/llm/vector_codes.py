"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position learns its own codebook by k-means in
whole numbers, so results do not depend on the order of sums. The distinct parts of a position, in
lexicographic order, form a trie: parts that begin with the same components share the distances
summed over them. Spark sorts the distinct parts by range, so each task holds one stretch of that
order; only the sums per codebook entry leave the tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import run_folder

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component becomes a whole number of this many steps per unit.
STEPS = 4096
#: Trie nodes whose distances are held together while descending.
NODES = 1 << 13


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row of ``parts`` and its squared distance; ties go to the lower number.

    Walks the trie of the rows depth first, a block of siblings at a time. Rows in lexicographic
    order share most; any other order gives the same result.
    """
    n, width = parts.shape
    nearest, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return nearest, error
    changed = parts[1:] != parts[:-1]
    shared = np.concatenate([[0], np.where(changed.any(1), changed.argmax(1), width)])  # components in common with the row before
    waiting = [(0, np.array([0, n]), np.zeros((1, len(entries)), np.int64))]  # depth, rows where the nodes begin, distances so far
    while waiting:
        depth, begins, distances = waiting.pop()
        if depth == width:
            sizes = np.diff(begins)
            rows = slice(begins[0], begins[-1])
            nearest[rows], error[rows] = np.repeat(distances.argmin(1), sizes), np.repeat(distances.min(1), sizes)
            continue
        first = shared[begins[0] : begins[-1]] <= depth
        first[begins[:-1] - begins[0]] = True
        children = np.flatnonzero(first) + begins[0]
        parents = np.searchsorted(begins, children, side="right") - 1
        for k in range(0, len(children), NODES):
            block = children[k : k + NODES]
            end = children[k + NODES] if k + NODES < len(children) else begins[-1]
            steps = parts[block, depth][:, None] - entries[:, depth]
            waiting.append((depth + 1, np.append(block, end), distances[parents[k : k + NODES]] + steps * steps))
    return nearest, error


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _distinct_parts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            for position, part in enumerate(np.split(_matrix(batch.column(0)), parts, axis=1)):
                own, counts = np.unique(part, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), position)), _lists(own), pa.array(counts)], names=["position", "part", "n"])


def _sums(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Weighted sums of the parts nearest to each entry; the last column of an entry counts them."""
    width = codebooks[0].shape[1]
    sums = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
    for batch in batches:
        positions, parts, counts = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy()
        for position in np.unique(positions):
            own = positions == position
            nearest, _ = nearest_entries(parts[own], codebooks[position])
            weighted = np.column_stack([parts[own], np.ones(own.sum(), np.int64)]) * counts[own, None]
            np.add.at(sums[position], nearest, weighted)
    cells = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "total"])


def _codes(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, errors = np.zeros((len(batch), len(codebooks)), np.uint8), np.zeros(len(batch), np.int64)
        for position, part in enumerate(np.split(_matrix(batch.column(2)), len(codebooks), axis=1) if len(batch) else []):
            own, where = np.unique(part, axis=0, return_inverse=True)
            nearest, error = nearest_entries(own, codebooks[position])
            codes[:, position] = nearest[where.ravel()]
            errors += error[where.ravel()]
        listed = pa.array([row.tobytes().hex() for row in codes], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), listed, pa.array(errors)], names=["id", "label", "code", "error"])


def _whole(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors as ``size`` whole numbers each."""
    # Squared distances over all components fit in 64 bits up to this value.
    limit = math.isqrt((2**63 - 1) // (4 * size))
    for batch in batches:
        vectors = batch.column(2)
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(len(batch)), lengths)
        place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        usable = lengths > 0
        usable[row[~np.isfinite(values)]] = False
        inside = (place < size) & usable[row]
        whole = np.zeros((len(batch), size), np.int64)
        whole[row[inside], place[inside]] = np.floor(np.clip(values[inside] * STEPS, -limit, limit))
        kept = pa.array(usable)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept), _lists(whole[usable])], names=["id", "label", "vector"])


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> DataFrame:
    """Usable vectors as whole numbers: ``id, label, vector``."""
    own = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = own.filter(F.size("vector") > 0).select("id", F.size("vector").alias("size")).orderBy(F.asc_nulls_last("id"), "size").first()
    size = math.ceil(first["size"] / parts) * parts if first else parts
    types = dict(own.dtypes)
    return own.mapInArrow(partial(_whole, size=size), f"id {types['id']}, label {types['label']}, vector array<long>")


def learn_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part position, from ``id, vector`` of whole numbers.

    A codebook starts as the parts of the rows with the smallest ids, missing ids last. With fewer
    rows it has fewer entries; without any there are no codebooks. The driver holds the codebooks
    and their sums only.
    """
    start = whole.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not start:
        return []
    codebooks = np.split(np.array([r["vector"] for r in start], np.int64), parts, axis=1)
    width = codebooks[0].shape[1]
    path = f"{run_folder(whole.sparkSession, 'vector_codes')}/parts"
    (
        whole.select("vector")
        .mapInArrow(partial(_distinct_parts, parts=parts), "position long, part array<long>, n long")
        .repartitionByRange("position", "part")
        .groupBy("position", "part")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("position", "part")
        .write.parquet(path)
    )
    distinct = whole.sparkSession.read.parquet(path).select("position", "part", "n")
    for _ in range(rounds):
        sums = np.zeros((parts, len(start), width + 1), object)
        totals = distinct.mapInArrow(partial(_sums, codebooks=codebooks), "cell long, total long").groupBy("cell")
        for cell, total in totals.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            sums.flat[cell] = int(total)
        for position, own in enumerate(sums):
            used = own[:, -1] > 0
            codebooks[position] = codebooks[position].copy()
            codebooks[position][used] = (own[used, :-1] // own[used, -1:]).astype(np.int64)
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position within the part, comma-joined."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, ``id, label, code, error``, and the codebooks.

    ``code`` has two hex digits per part; ``error`` is the squared distance to the coded vector, in
    steps of 1/4096. Null and empty vectors, and those with null or non-finite components, are left
    out. Vectors take the length of the first non-empty one by id, rounded up to whole parts: zeros
    fill short ones and longer ones lose their end. Components too large for exact distances in 64
    bits (beyond 46,000 at 64 components) count as the largest that is not. Repeated ids each keep a row.
    """
    whole = _whole_vectors(vectors, id_col, vector_col, label_col, parts)
    codebooks = learn_codebooks(whole, parts, entries, rounds)
    types = dict(whole.dtypes)
    schema = f"id {types['id']}, label {types['label']}, code string, error long"
    if not codebooks:
        return whole.sparkSession.createDataFrame([], schema), codebooks
    return whole.select("id", "label", "vector").mapInArrow(partial(_codes, codebooks=codebooks), schema), codebooks


def with_label_error(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``: the error summed over all rows of the same label, nulls together.

    The codes and the sums are written first, so that the sums are only broadcast if they are
    small; a label may hold any share of the rows.
    """
    spark = coded.sparkSession
    folder = run_folder(spark, "vector_codes")
    coded.write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")
    coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    sums = spark.read.parquet(f"{folder}/labels")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
