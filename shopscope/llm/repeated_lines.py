"""Remove lines that several documents share, such as menus, footers and notices.

Lines are compared by a 128-bit hash of their text without outer white space, in lower case. The
documents of each hash are counted; a line that enough of them hold stays in the first one only.
Texts are never shuffled by line: only hashes and positions are, and a line that a large share of
all documents holds is dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.session import run_folder

MIN_CHARS = 10
MIN_DOCUMENTS = 2
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line is dealt over this many tasks if it has more than one such share of the places to check.
DEALS = 1000


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``doc, text_hash, position, hash, hash2`` of each line of at least ``min_chars`` characters.

    They are written once, as they are counted first and then looked up.
    """
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.split(text_col, "\n")).alias("position", "line")
    )
    line = F.btrim("line", F.lit(WHITE_SPACE))
    key = F.translate("line", UPPER, LOWER)
    keyed = lines.withColumn("line", line).filter(F.char_length("line") >= min_chars).withColumn("line", key)
    path = f"{run_folder(docs.sparkSession, 'repeated_lines')}/lines"
    keyed.select("doc", "text_hash", "position", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def lines_to_drop(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_documents: int) -> DataFrame:
    """``doc, text_hash, positions`` of the lines that an earlier document holds already."""
    spark = docs.sparkSession
    lines = hashed_lines(docs, id_col, text_col, min_chars)
    path = f"{run_folder(spark, 'repeated_lines')}/hashes"
    counts = lines.groupBy("hash", "hash2").agg(F.count_distinct("doc").alias("n"), F.min("doc").alias("first"))
    counts.filter(F.col("n") >= min_documents).write.parquet(path)
    repeated = spark.read.parquet(path)
    places = repeated.agg(F.sum("n")).first()[0] or 0
    # Fewer than DEALS lines can each hold more than 1 / DEALS of the places.
    hot = repeated.filter(F.col("n") > places / DEALS).select("hash", "hash2", F.lit(True).alias("hot"))
    deals = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))
    repeated = repeated.join(F.broadcast(hot), ["hash", "hash2"], "left").select("hash", "hash2", "first", F.explode(deals).alias("deal"))
    deal = F.when(F.col("hot"), F.pmod(F.xxhash64("doc"), F.lit(DEALS))).otherwise(0).cast("int")
    dealt = lines.join(F.broadcast(hot), ["hash", "hash2"], "left").withColumn("deal", deal).drop("hot")
    later = dealt.join(repeated, ["hash", "hash2", "deal"]).filter(F.col("doc") != F.col("first"))
    return later.groupBy("doc", "text_hash").agg(F.collect_set("position").alias("positions"))


def _without_lines(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = [], []
        for text, positions in zip(batch.column(text_col).to_pylist(), batch.column("_positions").to_pylist()):
            lines = (text or "").split("\n")
            gone = set(positions or ())
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
            dropped.append((len(lines), len(gone)))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_positions"}
        columns[text_col] = pa.array(texts, batch.column(text_col).type)
        columns["n_lines"], columns["n_dropped"] = (pa.array(c, pa.int64()) for c in (zip(*dropped) if dropped else ([], [])))
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with each repeated line left in the document of the smallest id only.

    Adds ``n_lines``, the lines before, and ``n_dropped``; columns of these names are replaced. A
    line repeats if ``min_documents`` documents hold it and it has ``min_chars`` characters
    without outer white space. Rows that share an id count as one document. Documents without an id
    keep all their lines and do not count for others. Null texts stay null and count as one
    line, as do empty ones; a document may lose all its lines and then has an empty text.
    """
    gone = lines_to_drop(docs, id_col, text_col, min_chars, min_documents)
    kept = docs.drop("n_lines", "n_dropped")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    gone = gone.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash"), F.col("positions").alias("_positions"))
    found = kept.join(gone, (F.col(id_col) == F.col("_doc")) & (F.xxhash64(text_col) == F.col("_text_hash")), "left")
    return found.drop("_doc", "_text_hash").mapInArrow(lambda batches: _without_lines(batches, text_col), schema)
