"""Pack token streams into training sequences in document order with little padding.

Documents follow one another in the order of their rows. Dynamic programming over the
boundaries of documents, sentences and words chooses the cuts that minimise padding plus a
penalty for cutting inside a document or a sentence. The best predecessor of a boundary lies in a
window of one sequence length behind it, so its minimum comes from a monotone queue and the
whole search is linear.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: Cost of a cut in padding tokens: between documents, behind a sentence, inside a sentence.
CUT_COSTS = (0, 6, 24)
#: A sequence of a shorter power of two needs no padding, but costs this share of what it leaves unused.
SHORT_SHARE = 1 / 16
#: Tokens gathered before the search runs over them; only whole documents are gathered.
SEGMENT_TOKENS = 1 << 20

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cut_points(is_sentence_end: np.ndarray, document_ends: np.ndarray, size: int, costs=CUT_COSTS) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and what ending there costs.

    These are the ends of documents and sentences, and a place every ``size / 16`` tokens so
    that longer sentences can be split.
    """
    total = len(is_sentence_end)
    cost = np.full(total + 1, -1, np.int64)
    cost[np.arange(0, total, max(1, size // 16))] = costs[2]
    cost[np.flatnonzero(is_sentence_end) + 1] = costs[1]
    cost[document_ends] = costs[0]
    cost[0] = cost[total] = 0
    points = np.flatnonzero(cost >= 0)
    return points, cost[points]


def choose_cuts(points: np.ndarray, costs: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[int]:
    """The cuts, first and last point included, with the least padding plus cut costs.

    Sequences are padded to ``size``, except those whose length is a power of two; these cost
    ``SHORT_SHARE`` of the tokens that they leave unused. Of equal choices the earliest cut wins. Neighbouring points must be at most ``size`` apart.
    """
    where, price = points.tolist(), costs.tolist()
    exact: dict[int, list[tuple[int, float]]] = {}
    length = size // 2
    while length:
        before = np.searchsorted(points, points - length)
        for i in np.flatnonzero(points[before] == points - length).tolist():
            exact.setdefault(i, []).append((int(before[i]), SHORT_SHARE * (size - length)))
        length //= 2
    best, back = [0.0] * len(where), [0] * len(where)
    queue: deque[tuple[float, int]] = deque([(where[0], 0)])  # best + position, rising; padding to here is size more, less the position
    for i in range(1, len(where)):
        here = where[i]
        while where[queue[0][1]] < here - size:
            queue.popleft()
        value, source = queue[0]
        value += size - here
        for j, unused in exact.get(i, ()):
            if best[j] + unused < value:
                value, source = best[j] + unused, j
        best[i], back[i] = value + price[i], source
        key = best[i] + here
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, i))
    cuts = [len(where) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [where[i] for i in reversed(cuts)]


class _Packer:
    """Packs the documents of one partition, a segment at a time."""

    def __init__(self, sequences_from: int, size: int, sentence_ids: np.ndarray):
        self.size, self.sequence, self.sentence_ids = size, sequences_from, sentence_ids
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start, tokens in all, ids left
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.waiting += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Write what is waiting; all but the last time, the end stays for the next segment."""
        ids = np.concatenate([d[3] for d in self.docs]) if self.docs else np.zeros(0, np.uint32)
        ends = np.cumsum([len(d[3]) for d in self.docs]).astype(np.int64)
        rows: list[tuple] = []
        if len(ids):
            cuts = choose_cuts(*cut_points(self.sentence_ids[ids], ends, self.size), self.size)
            if not last and len(cuts) > 2:
                cuts.pop()
            raw = ids.astype("<u4")
            begins = ends - [len(d[3]) for d in self.docs]
            d = 0
            for a, b in zip(cuts, cuts[1:]):
                at = a
                while at < b:
                    until = min(b, int(ends[d]))
                    doc_id, start, tokens, _ = self.docs[d]
                    rows.append((doc_id, start + at - int(begins[d]), until - at, zlib.crc32(raw[at:until]), tokens, self.sequence, at - a))
                    at = until
                    d += at == ends[d]
                self.sequence += 1
            rest = self.docs[d:]
            if rest:
                doc_id, start, tokens, left = rest[0]
                cut = cuts[-1] - int(begins[d])
                rest[0] = (doc_id, start + cut, tokens, left[cut:])
            self.docs, self.waiting = rest, len(ids) - cuts[-1]
        names = [column.split()[0] for column in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int, segment: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encode = encoder(tokenizer)
    vocabulary = encode.tokenizer.get_vocab()
    sentence_ids = np.zeros(max(max(vocabulary.values()), end_id) + 1, bool)
    sentence_ids[[i for token, i in vocabulary.items() if token[-1:] in ".!?" or token == "Ċ"]] = True
    packer = _Packer(TaskContext.get().partitionId() << 33, size, sentence_ids)
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for rows, ids, first in encode.encode(batch.column(1)):
            for row in range(len(first) - 1):
                packer.add(doc_ids[rows.start + row], np.append(ids[first[row] : first[row + 1]], np.uint32(end_id)))
                if packer.waiting >= segment:
                    yield packer.pack(last=False)
    yield packer.pack(last=True)


def pack_in_order(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_OF_TEXT,
    size: int = SEQUENCE_TOKENS,
    segment: int = SEGMENT_TOKENS,
) -> DataFrame:
    """One row per piece of a document in a sequence: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every token lies in exactly one piece. A null or empty text is its end token alone; repeated
    rows are packed as often as they occur. Each partition of ``docs`` is packed on its own, in
    the order of its rows, without a shuffle, and leaves at most one short sequence. ``size`` must be
    a power of two.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_pack, tokenizer=tokenizer or default_tokenizer(), end_id=end_id, size=size, segment=segment), PIECES)
