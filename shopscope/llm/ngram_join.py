"""Group near-duplicate documents by an exact Jaccard join on their sets of word n-grams.

Vertical partitioning: all n-grams have one global order, rare ones first, which is cut into
fragments. Documents that reach the similarity share an n-gram among their rarest fifth, so only these
are sent to the fragments. Each fragment counts on its own how many n-grams two documents share, the
counts are summed per pair, and a pair whose sum cannot reach the similarity any more is dropped.
What remains falls into small clusters, in which full sets decide about the links.

Identical sets stand for one another throughout. An n-gram that very many documents share yields a
star instead of all pairs, and the clusters then decide. Clusters of any size are compared in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.words import SPACED, mix, windows, words_of
from shopscope.operators.identity import connected_components
from shopscope.session import run_folder

SHINGLE_WORDS = 5
#: N-grams are counted in this many cells to tell frequent ones; the order needs no exact counts.
CELL_BITS = 22
#: N-grams per fragment.
FRAGMENT_ROWS = 500_000
#: An n-gram of more documents than this gives a star instead of all pairs.
LARGE = 128
#: Documents compared with one another in one block.
BLOCK_DOCS = 1_000
_ALWAYS = 1 << 30


def _sets(batch_texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct n-gram hashes of each text, with its place in the batch."""
    for words in words_of(batch_texts, SPACED):
        hashes, begins = windows(words, size)
        bounds = np.searchsorted(begins, words.first)
        for row in range(len(words.first) - 1):
            yield words.rows.start + row, np.unique(hashes[bounds[row] : bounds[row + 1]])


def _count_cells(batches: Iterator[pa.RecordBatch], size: int, bits: int, parts: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.uint32)
    for batch in batches:
        for _, found in _sets(batch.column(0), size):
            counts[found >> np.uint64(64 - bits)] += 1  # two n-grams of a text in one cell may count once
    # Byte planes of small numbers are mostly zeros, which the shuffle compresses.
    planes = [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in np.split(counts, parts)]
    yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(planes, pa.binary())], names=["part", "counts"])


def _frequent(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64) for c in table["counts"])
    mean = float(np.median(total))
    frequent = np.flatnonzero(total > mean + 6 * np.sqrt(mean) + 16)
    cells = frequent + table["part"][0].as_py() * len(total)
    return pa.table({"cell": pa.array(cells, pa.int64())})


def frequent_cells(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = CELL_BITS) -> np.ndarray:
    """A flag per cell of the hash range: whether n-grams in it occur in clearly more texts than usual.

    The flags are 2^bits bits whatever the input's size.
    """
    parts = 64
    counted = docs.select("text").mapInArrow(partial(_count_cells, size=size, bits=bits, parts=parts), "part int, counts binary")
    cells = counted.groupBy("part").applyInArrow(_frequent, "cell long").toPandas()["cell"].to_numpy()
    flags = np.zeros(1 << bits, bool)
    flags[cells] = True
    return np.packbits(flags)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int, shared, bits: int) -> Iterator[pa.RecordBatch]:
    frequent = np.unpackbits(shared.value).astype(bool)
    for batch in batches:
        n, keys, last, prefixes = [], ([], []), [], []
        for _, found in _sets(batch.column(1), size):
            order = np.sort((found >> np.uint64(1)) | (frequent[found >> np.uint64(64 - bits)].astype(np.uint64) << np.uint64(63)))
            prefix = order[: len(order) - (percent * len(order) + 99) // 100 + 1]
            n.append(len(found))
            keys[0].append(int(found.sum(dtype=np.uint64).view(np.int64)))
            keys[1].append(int(mix(found + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
            last.append(int(prefix[-1] >> np.uint64(1)) if len(prefix) else 0)
            prefixes.append(prefix.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(keys[0], pa.int64()), pa.array(keys[1], pa.int64()), pa.array(last, pa.int64()), pa.array(prefixes, pa.binary())],
            names=["doc_id", "n", "key1", "key2", "last", "prefix"],
        )


def _to_fragments(batches: Iterator[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [np.frombuffer(p.as_py(), np.uint64) for p in batch.column(1)]
        grams = np.concatenate([np.zeros(0, np.uint64), *own])
        docs = np.repeat(batch.column(0).to_numpy(), [len(p) for p in own])
        # Of an n-gram that is large within this batch already, the star is sent in its place.
        order = np.lexsort((docs, grams))
        grams, docs = grams[order], docs[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(grams)))
        large = np.repeat(counts > LARGE, counts)
        hubs = np.repeat(docs[first], counts)
        spokes = large & (docs != hubs)
        again = first[counts > LARGE]
        keep = ~large
        grams_out = np.concatenate([grams[keep], np.repeat(grams[again], LARGE + 1)])
        docs_out = np.concatenate([docs[keep], np.repeat(docs[again], LARGE + 1)])
        target = (mix(grams_out) % np.uint64(fragments)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        target, grams_out, docs_out = target[order], grams_out[order], docs_out[order]
        bounds = np.searchsorted(target, np.arange(fragments + 1))
        filled = np.flatnonzero(np.diff(bounds))
        stars = np.unique(np.stack([hubs[spokes], docs[spokes]], axis=1), axis=0) if spokes.any() else np.zeros((0, 2), np.int64)
        rows = [(int(f), grams_out[bounds[f] : bounds[f + 1]].tobytes(), docs_out[bounds[f] : bounds[f + 1]].astype(np.int64).tobytes(), b"") for f in filled]
        if len(stars):
            rows.append((int(stars[0, 0] % fragments), b"", b"", stars.astype(np.int64).tobytes()))
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["fragment", "grams", "docs", "stars"])


def _shared_counts(table: pa.Table) -> pa.Table:
    """How many of one fragment's n-grams two documents share; a star's pairs count as enough."""
    join = lambda name, kind: np.frombuffer(b"".join(v.as_py() for v in table[name]), kind)
    grams, docs, stars = join("grams", np.uint64), join("docs", np.int64), join("stars", np.int64).reshape(-1, 2)
    order = np.lexsort((docs, grams))
    grams, docs = grams[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(grams)))
    pairs, always = [np.zeros((0, 2), np.int64)], [stars]
    for m in np.unique(counts[counts > 1]).tolist():
        members = docs[first[counts == m][:, None] + np.arange(m)]
        if m > LARGE:
            always.append(np.stack([np.repeat(members[:, 0], m), members.ravel()], axis=1))
        else:
            a, b = np.triu_indices(m, 1)
            pairs.append(np.stack([members[:, a].ravel(), members[:, b].ravel()], axis=1))
    shared, times = _distinct(np.concatenate(pairs))
    star, _ = _distinct(np.concatenate(always))
    both = np.concatenate([shared, star])
    both_counts = np.concatenate([times, np.full(len(star), _ALWAYS)])
    real = both[:, 0] != both[:, 1]
    return pa.table({"a": both[real, 0], "b": both[real, 1], "shared": pa.array(both_counts[real], pa.int64())})


def _distinct(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])) if len(pairs) else np.zeros(0, np.int64)
    return pairs[new], np.diff(np.append(new, len(pairs)))


def candidate_pairs(signatures: DataFrame, percent: int, fragments: int) -> DataFrame:
    """Pairs of documents whose shared n-grams, summed over the fragments, leave the similarity possible."""
    sent = signatures.select("doc_id", "prefix").mapInArrow(partial(_to_fragments, fragments=fragments), "fragment int, grams binary, docs binary, stars binary")
    partial_counts = sent.groupBy("fragment").applyInArrow(_shared_counts, "a long, b long, shared long")
    summed = partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    side = lambda name: signatures.select(
        F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("last").alias(f"last_{name}"), (F.col("n") - F.octet_length("prefix") / 8).cast("long").alias(f"rest_{name}")
    )
    # Behind the earlier end of the two prefixes, one document has only its rest to share.
    most = F.col("shared") + F.when(F.col("last_a") < F.col("last_b"), F.col("rest_a")).when(F.col("last_a") > F.col("last_b"), F.col("rest_b")).otherwise(F.greatest("rest_a", "rest_b"))
    most = F.least(most, F.col("n_a"), F.col("n_b"))
    possible = (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))
    return summed.join(side("a"), "a").join(side("b"), "b").filter(possible | (F.col("shared") >= _ALWAYS)).select("a", "b")


def _links_within(sets: list[np.ndarray], percent: int) -> list[int]:
    """The first member of each set's component; links are decided on full sets.

    The parities of the n-grams' cells differ in at most as many places as two sets do, which rules out
    most pairs before their sets are compared. Pairs that are connected already are not compared.
    """
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    parity = np.zeros((len(sets), 2048), np.uint8)
    for i, s in enumerate(sets):
        parity[i] = np.bincount((s >> np.uint64(40)).astype(np.int64) & 2047, minlength=2048) & 1
    sketch = np.packbits(parity, axis=1).view(np.uint64)
    for i in range(len(sets) - 1):
        others = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])
        for j in others[near][np.argsort(apart[near], kind="stable")].tolist():
            if root[j] != root[i]:
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    return root.tolist()


def _resolve(table: pa.Table, percent: int) -> pa.Table:
    clusters, docs = table["cluster"].to_numpy(), table["doc_id"].to_numpy()
    order = np.lexsort((docs, clusters))
    bounds = np.flatnonzero(np.concatenate([[True], clusters[order][1:] != clusters[order][:-1], [True]]))
    grams = table["grams"]
    a, b = [], []
    for begin, end in zip(bounds, bounds[1:]):
        own = order[begin:end]
        roots = _links_within([np.frombuffer(grams[int(i)].as_py(), np.uint64) for i in own], percent)
        a.extend(docs[own].tolist())
        b.extend(docs[own[roots]].tolist())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "sliced": pa.array([table["slices"][0].as_py() > 1] * len(a), pa.bool_())})


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id that links lead to, its own included. A text of
    fewer words is one n-gram; empty and null texts have none and link with nothing. Ids must be unique:
    rows that share one are compared as if they had ids of their own. Rows without an id stay alone, with a
    null component.
    """
    spark = docs.sparkSession
    run = run_folder(spark, "ngram_join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shared = spark.sparkContext.broadcast(frequent_cells(rows, size))
    signatures = stored(
        rows.mapInArrow(partial(_signatures, size=size, percent=percent, shared=shared, bits=CELL_BITS), "doc_id long, n long, key1 long, key2 long, last long, prefix binary"),
        "signatures",
    )
    filled = signatures.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    classes = stored(filled.groupBy("key1", "key2").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id"), "key1", "key2"), ["doc_id", "key1", "key2"], "left_semi").dropDuplicates(["doc_id", "key1", "key2"])
    total = firsts.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    pairs = stored(candidate_pairs(firsts, percent, max(8, total // 8 // FRAGMENT_ROWS)), "pairs")

    members = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    clusters = stored(connected_components(members, pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "clusters")
    sizes = clusters.groupBy("label").agg(F.count("*").alias("docs"))
    # A small cluster lies in one block with others; a large one is cut into slices, and each pair of slices is a block.
    slices = F.when(F.col("docs") <= BLOCK_DOCS, 1).otherwise(F.ceil(2 * F.col("docs") / BLOCK_DOCS)).cast("int")
    n_blocks = max(1, members.count() // BLOCK_DOCS)
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    blocks = clusters.join(sizes, "label").withColumn("slices", slices).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        F.col("node").alias("doc_id"), F.col("label").alias("cluster"), "slices",
        F.when(F.col("slices") == 1, F.concat(F.lit("s"), F.pmod(F.xxhash64("label"), F.lit(n_blocks)).cast("string")))
        .otherwise(F.concat_ws("-", "label", F.least(own, "other"), F.greatest(own, "other"))).alias("block"),
    )
    in_clusters = rows.join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInArrow(_only_sets(size), "doc_id long, grams binary")
    compared = in_clusters.join(blocks, "doc_id").groupBy("block").applyInArrow(lambda table: _resolve(table, percent), "a long, b long, sliced boolean")
    links = stored(compared.filter("a != b").select("a", "b", "sliced").distinct(), "links")
    # A cluster within one block has its final labels; slices of a large one are joined by their links.
    groups = links.filter("NOT sliced").select(F.col("a").alias("node"), F.col("b").alias("label"))
    sliced = links.filter("sliced").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    if not sliced.isEmpty():
        linked = sliced.select(F.col("src").alias("node")).union(sliced.select("dst")).distinct()
        groups = groups.union(connected_components(linked, sliced))
    labelled = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select("key1", "key2", F.coalesce("label", "first_id").alias("component"))
    found = signatures.join(labelled, ["key1", "key2"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id")).alias("component_id"))


def _only_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for _, s in _sets(batch.column("text"), size)], pa.binary())], names=["doc_id", "grams"])

    return sets
