"""Write documents as packed matrices of token ids for training without padding waste.

Best-fit decreasing: pieces are placed longest first, each into the fullest sequence that
still has room, found by a search down a segment tree over free capacities. Documents longer
than a sequence are split into full sequences and a rest, so no token is lost. Each packed sequence
carries the cumulative lengths of its pieces and its positions, which restart at each piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 50256
#: Tokens packed together; more of them leave fewer gaps and take more memory.
BLOCK_TOKENS = 4 << 20

_SCHEMA = "sequence_id long, n_tokens int, input_ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, doc_starts array<long>"
_ARROW = pa.schema([
    ("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("input_ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())),
    ("positions", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
])


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers, each of at most ``size`` in all; ties go to the earlier item.

    The segment tree's leaves are the capacities 1 to ``size``; a leaf counts the open bins with
    exactly that much room, and the search finds the smallest sufficient one.
    """
    leaves = 1 << size.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    bins: list[list[int]] = []

    def count(room: int, change: int) -> None:
        node = room + leaves
        while node:
            tree[node] += change
            node >>= 1

    def smallest_room(needed: int) -> int:
        node = needed + leaves
        if tree[node]:
            return needed
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return -1

    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = smallest_room(lengths[item])
        if room < 0:
            bins.append([])
            target, room = len(bins) - 1, size
        else:
            target = open_bins[room].pop()
            count(room, -1)
        bins[target].append(item)
        room -= lengths[item]
        if room:
            open_bins[room].append(target)
            count(room, 1)
    return bins


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], size: int, first_sequence: int, kind: str) -> pa.RecordBatch:
    bins = best_fit_decreasing([len(ids) for _, _, ids in pieces], size)
    columns: list[list] = [[] for _ in _ARROW]
    positions = np.arange(size, dtype=kind)
    for k, members in enumerate(bins):
        lengths = [len(pieces[i][2]) for i in members]
        values = (
            first_sequence + k, sum(lengths), np.concatenate([pieces[i][2] for i in members]).astype(kind).tobytes(),
            np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), np.concatenate([positions[:n] for n in lengths]).tobytes(),
            [pieces[i][0] for i in members], [pieces[i][1] for i in members],
        )
        for column, value in zip(columns, values):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int, block: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encode = encoder(tokenizer, spell_special=True)
    sequence = TaskContext.get().partitionId() << 33
    kind = "<u2" if max(encode.tokenizer.get_vocab_size() - 1, end_id, size - 1) < 1 << 16 else "<u4"
    pieces: list[tuple[int | None, int, np.ndarray]] = []
    waiting = 0
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for rows, ids, first in encode.encode(batch.column(1)):
            for row in range(len(first) - 1):
                own = np.append(ids[first[row] : first[row + 1]], np.uint32(end_id))
                pieces.extend((doc_ids[rows.start + row], at, own[at : at + size]) for at in range(0, len(own), size))
                waiting += len(own)
            if waiting >= block:
                packed = _rows(pieces, size, sequence, kind)
                sequence += len(packed)
                pieces, waiting = [], 0
                yield packed
    yield _rows(pieces, size, sequence, kind)


def packed_matrices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_OF_TEXT,
    size: int = SEQUENCE_TOKENS,
    block: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per packed sequence.

    ``input_ids`` and ``positions`` are little-endian unsigned numbers, joined, of 16 bits where the
    vocabulary and ``size`` fit into them and of 32 bits otherwise;
    ``cumulative_lengths`` starts at 0 and ends at ``n_tokens``; ``doc_ids`` and ``doc_starts`` name
    each piece's document and its first token there. A null or empty text is its end token alone;
    repeated rows are packed as often as they occur. Partitions are packed on their own, without a
    shuffle.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_pack, tokenizer=tokenizer or default_tokenizer(), end_id=end_id, size=size, block=block), _SCHEMA)


def write_matrices(packed: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, whose rows a data loader reads as id matrices."""
    packed.write.mode("errorifexists").parquet(path)


def read_documents(packed: DataFrame) -> DataFrame:
    """The documents' ids again, ``doc_id, start, ids`` per piece, from packed sequences."""
    piece = F.explode(F.arrays_zip("doc_ids", "doc_starts", F.slice("cumulative_lengths", F.lit(1), F.size("doc_ids")).alias("a"), F.slice("cumulative_lengths", F.lit(2), F.size("doc_ids")).alias("b"))).alias("piece")
    cut = packed.select("input_ids", (F.octet_length("input_ids") / F.col("n_tokens")).cast("int").alias("width"), piece)
    return cut.select(
        F.col("piece.doc_ids").alias("doc_id"), F.col("piece.doc_starts").alias("start"),
        F.substring("input_ids", F.col("width") * F.col("piece.a") + 1, F.col("width") * (F.col("piece.b") - F.col("piece.a"))).alias("ids"),
    )
