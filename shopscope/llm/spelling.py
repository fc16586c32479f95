"""Group spelling variants: words that differ by one letter, the rarer one led back to the more frequent.

The vocabulary is indexed in bits: for each position and letter, one bit per word says whether the
word has that letter there. Reading a query letter by letter, a few operations on these bits track for
all words at once which ones agree so far and which ones differ by one letter replaced, added or
left out.

One index holds words of one length and the next. A larger vocabulary is split by where two words
first differ: inside a range of positions, all letters outside it are the same, so words are dealt by
these. Ranges are halved until every index is small; each pair of words meets in exactly one.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import run_folder

MIN_LETTERS = 5
MIN_COUNT = 3
#: A more frequent word leads a variant if it occurs at least this many times as often.
LEAD = 2
#: Words in one index.
INDEX_WORDS = 1 << 13
#: Queries that are followed together.
QUERIES = 256

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NEAR = "word string, n_near long, form_n long, form string"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word``: every run of Latin letters, A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: words of enough letters that occur often enough."""
    counts = words.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _bits(members: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, the first member in the lowest bit."""
    packed = np.packbits(members, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view("<u8")


def near_words(index: np.ndarray, queries: np.ndarray, first: int, last: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query, bits of the words with one letter replaced, one more and one less than it.

    ``index`` is by position, letter and 64 words; its last position is past the queries' end.
    Only words count that first differ from the query at ``first`` or later and before ``last``.
    The caller keeps those of the right length.
    """
    same = np.full((len(queries), index.shape[2]), ~np.uint64(0))
    within = same
    replaced, less, more = np.zeros_like(same), np.zeros_like(same), same
    for i, letters in enumerate(queries.T):
        if i == first:
            within = same
        if i == last:
            within = within & ~same
        here = index[i, letters]
        less = less & index[i - 1, letters] | same if i else same
        replaced = replaced & here | same & ~here
        same = same & here
        more = more & index[i + 1, letters] | same
    return replaced & within, more & within, less & within


def _near_in_index(table: pa.Table) -> pa.Table:
    """Near words among those of one index: how many each word has, and the most frequent."""
    base, first, last = (table.column(c)[0].as_py() for c in ("base", "first", "last"))
    words = np.array(table.column("word").to_pylist(), f"<U{base + 1}")
    n = table.column("n").to_numpy()
    order = np.lexsort((words, -n))  # the best form of any word is its lowest bit
    words, n = words[order], n[order]
    known, letters = np.unique(words.view("<u4"), return_inverse=True)
    letters = letters.reshape(len(words), base + 1)
    index = np.stack([_bits(column == np.arange(len(known))[:, None]) for column in letters.T] + [np.zeros((len(known), -(-len(words) // 64)), "<u8")])
    longer = np.char.str_len(words) > base
    short, long = _bits(~longer), _bits(longer)
    found = []
    for role in (False, True):
        members = np.flatnonzero(longer == role)
        for k in range(0, len(members), QUERIES):
            own = members[k : k + QUERIES]
            replaced, more, less = near_words(index, letters[own, : base + role], first, last if last < base else None)
            near = less & short if role else replaced & short | more & long
            count = np.bitwise_count(near).sum(1, dtype=np.int64)
            some = count > 0
            near, own = near[some], own[some]
            at = (near != 0).argmax(1)
            lowest = near[np.arange(len(near)), at]
            form = at * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
            found.append((words[own], count[some], n[form], words[form]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["word", "n_near", "form_n", "form"])


def _dealt_words(words: DataFrame, index_words: int) -> DataFrame:
    """Every word with the indexes that it belongs to: ``word, n, base, first, last, deal``.

    ``base`` is the shorter of an index's two lengths; its words first differ in positions
    ``first`` to ``last``. ``deal`` tells indexes of the same range apart.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")
    key = ["base", "first", "last", "deal"]
    length = F.char_length("word")
    lengths = words.select(length.alias("base")).distinct()
    open_words = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("base")).join(lengths, "base", "left_semi").select(
        "word", "n", "base", F.lit(0).alias("first"), F.col("base").alias("last"), F.lit(0).cast("long").alias("deal")
    )
    dealt = None
    level = 0
    while True:
        open_words.write.parquet(f"{folder}/{level}")
        open_words = spark.read.parquet(f"{folder}/{level}")
        # At most one crowded index per index_words rows.
        open_words.groupBy(*key).count().filter((F.col("count") > index_words) & (F.col("last") - F.col("first") > 1)).write.parquet(f"{folder}/crowded-{level}")
        crowded = spark.read.parquet(f"{folder}/crowded-{level}")
        settled = open_words.join(crowded, key, "left_anti")
        dealt = settled if dealt is None else dealt.unionAll(settled)
        if crowded.isEmpty():
            return dealt
        half = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        halves = F.array(F.struct(F.col("first").alias("a"), half.alias("b")), F.struct(half.alias("a"), F.col("last").alias("b")))
        split = open_words.join(crowded, key).withColumn("half", F.explode(halves))
        after = F.col("half.b") + length - F.col("base")
        outside = F.xxhash64(F.substring("word", F.lit(1), F.col("half.a")), F.substring("word", after + 1, length))
        deals = F.ceil(F.col("count") * 2 / index_words)
        open_words = split.select(
            "word", "n", "base", F.col("half.a").alias("first"), F.col("half.b").alias("last"), F.xxhash64("deal", F.pmod(outside, deals)).alias("deal")
        )
        level += 1


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of the words that have a form: the last one reached by following forms.

    Each step doubles the way that is followed. Forms grow at least twofold, so ways are short.
    """
    spark = forms.sparkSession
    folder = run_folder(spark, "spelling")
    roots = forms.select("word", F.col("form").alias("root"))
    step = 0
    while True:
        roots.write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1


def variant_forms(counts: DataFrame, lead: int = LEAD, index_words: int = INDEX_WORDS) -> DataFrame:
    """Every word of ``word, n`` with its near words and the spelling that it is a variant of.

    Returns ``word, n, n_near, form, form_n, root``. Near words differ by one letter replaced, added
    or left out. ``form`` is the most frequent near word (of equals the first in code-point
    order) if it occurs at least ``lead`` times as often as the word, else null; ``root`` is the last
    word reached by following forms. ``word`` must be unique and not null. An empty vocabulary gives no rows.
    """
    spark = counts.sparkSession
    folder = run_folder(spark, "spelling")
    counts.select("word", "n").write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    near = _dealt_words(counts, index_words).groupBy("base", "first", "last", "deal").applyInArrow(_near_in_index, _NEAR)
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    joined = counts.join(best.select("word", "n_near", F.col("best.form").alias("near"), (-F.col("best.order")).alias("near_n")), "word", "left")
    leads = F.col("near_n") >= lead * F.col("n")
    joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("near")).alias("form"), F.when(leads, F.col("near_n")).alias("form_n")
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _with_roots(forms.filter(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
