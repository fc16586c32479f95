"""Find and remove passages of benchmark items in training documents.

Texts are normalised to lower-case words of letters and digits. The benchmark's n-gram
windows are broadcast as sorted hash sets; each document's windows are looked up, every hit is
verified word by word, and the words it covers are marked. Benchmarks of any size work: they
are cut into blocks of bounded size, each broadcast and scanned for in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.words import ALPHANUMERIC, Words, windows, words_of

WINDOW = 10
#: Largest number of benchmark characters broadcast at once.
BLOCK_CHARS = 8_000_000


class _Block:
    """Windows of some benchmark items by length in words: hashes, the items, and the words."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.size = size
        self.names = sorted({name for name, _ in items})
        place = {name: i for i, name in enumerate(self.names)}
        found: dict[int, dict[int, dict[bytes, set[int]]]] = {}
        texts = pa.array([text for _, text in items], pa.string())
        for words in words_of(texts, ALPHANUMERIC):
            counts = words.counts()
            hashes, begins = windows(words, size)
            owner = words.owner()
            for h, b in zip(hashes.tolist(), begins.tolist()):
                row = int(owner[b])
                n = min(size, int(counts[row]))
                text = _key(words, b, n)
                found.setdefault(n, {}).setdefault(h, {}).setdefault(text, set()).add(place[items[words.rows.start + row][0]])
        self.windows = {n: (np.array(sorted(by_hash), np.uint64), by_hash) for n, by_hash in found.items()}


def _key(words: Words, first: int, n: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes().lower() for a, b in zip(words.starts[first : first + n], words.ends[first : first + n]))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int, block_chars: int) -> Iterator[_Block]:
    block: list[tuple[str, str]] = []
    chars = 0
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    for row in rows.filter(F.col("item").isNotNull() & F.col("text").isNotNull()).toLocalIterator():
        if block and chars + len(row["text"]) > block_chars:
            yield _Block(block, size)
            block, chars = [], 0
        block.append((row["item"], row["text"]))
        chars += len(row["text"])
    yield _Block(block, size)


def _scan(block: _Block, words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Marks each word inside a hit; the items hit per text."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for n, (known, by_hash) in block.windows.items():
        hashes, begins = windows(words, n, whole=False)
        if not len(hashes) or not len(known):
            continue
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        for i in np.flatnonzero(known[at] == hashes).tolist():
            first = int(begins[i])
            hit = by_hash[int(hashes[i])].get(_key(words, first, n))
            if hit:
                change[first] += 1
                change[first + n] -= 1
                items.setdefault(int(np.searchsorted(words.first, first, side="right")) - 1, set()).update(hit)
    return np.cumsum(change[:-1]) > 0, items


def _spans(marked: np.ndarray, words: Words, row: int) -> list[dict]:
    a, b, text = int(words.first[row]), int(words.first[row + 1]), int(words.bounds[row])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked[a:b], [False]]).astype(np.int8)))
    return [
        {"first_word": s, "end_word": e, "start": int(words.starts[a + s]) - text, "end": int(words.ends[a + e - 1]) - text}
        for s, e in zip(edges[::2].tolist(), edges[1::2].tolist())
    ]


def merged_spans(spans: list[dict]) -> list[dict]:
    """Sorted spans without overlaps; spans that touch in words are joined."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first_word"]):
        if out and span["first_word"] <= out[-1]["end_word"]:
            if span["end_word"] > out[-1]["end_word"]:
                out[-1] = out[-1] | {"end_word": span["end_word"], "end": span["end"]}
        else:
            out.append(span)
    return out


_SPAN = "array<struct<first_word:long,end_word:long,start:long,end:long>>"
_ARROW_SPAN = pa.list_(pa.struct([(k, pa.int64()) for k in ("first_word", "end_word", "start", "end")]))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Per document: its words, the word and byte spans that benchmark windows cover, and the items.

    Returns ``id_col, n_words, spans, items, text_sha256``; the last is the hash of the text that the
    spans are places in, null for a null text. A window is ``size`` consecutive words of an
    item; an item of fewer words, but not none, is one window. Null and empty texts have no
    words; null items or item ids are ignored; repeated items count once; repeated documents
    each get a row. Byte positions are within the document's UTF-8 text.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPAN).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = found.schema
    for block in _blocks(benchmark, item_col, item_text_col, size, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches, shared=shared):
            block = shared.value
            for batch in batches:
                counts = np.zeros(len(batch), np.int64)
                spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for words in words_of(batch.column("text"), ALPHANUMERIC):
                    counts[words.rows] = words.counts()
                    marked, hit = _scan(block, words)
                    for row, names in hit.items():
                        at = words.rows.start + row
                        spans[at] = merged_spans(spans[at] + _spans(marked, words, row))
                        items[at] = sorted({*items[at], *(block.names[i] for i in names)})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text"), pa.array(counts), pa.array(spans, _ARROW_SPAN), pa.array(items, pa.list_(pa.string()))],
                    names=["id", "text", "n_words", "spans", "items"],
                )

        found = found.mapInArrow(scan, schema)
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items", F.sha2("text", 256).alias("text_sha256"))


def remove_passages(docs: DataFrame, found: DataFrame, text_col: str = "text", max_share: float = 0.5) -> DataFrame:
    """Cut the found spans out of the texts; drop documents that consist mostly of them.

    ``docs`` keeps its columns. A document goes when more than ``max_share`` of its words are
    inside spans. Documents without spans, null texts included, stay as they are. Spans are matched
    to texts and not to ids, which may be missing or repeat.
    """
    hits = (
        found.filter(F.size("spans") > 0)
        .select(F.col("text_sha256").alias("_sha256"), F.col("spans").alias("_spans"), F.col("n_words").alias("_words"))
        .dropDuplicates(["_sha256"])
    )
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    raw = F.encode(F.col(text_col), "UTF-8")
    until = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.octet_length(F.col(text_col)).cast("long")))
    since = F.concat(F.array(F.lit(0).cast("long")), F.transform("_spans", lambda s: s["end"]))
    kept = F.zip_with(since, until, lambda a, b: F.decode(F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    return (
        docs.join(hits, F.sha2(F.col(text_col), 256) == F.col("_sha256"), "left")
        .filter(F.col("_sha256").isNull() | (n_hit <= max_share * F.col("_words")))
        .withColumn(text_col, F.when(F.col("_sha256").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "")))
        .select(*docs.columns)
    )
