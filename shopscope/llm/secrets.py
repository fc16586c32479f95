"""Find secrets in every version of every text, scanning each distinct content once.

Contents are addressed by their SHA-256. A ledger remembers which contents were scanned with
which version of the rules; only unseen pairs are scanned, and the findings are joined back to
every row that holds the content. Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in their order, each with its pattern, the group whose length counts, and its least length.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
)
#: Changes with RULES, so that contents are scanned again.
RULES_VERSION = "1"

LEDGER = "blob string, rules string, spans array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule in characters, in order; leftmost matches that do not overlap.

    What lies between the matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.zip_with(F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))), sized, lambda m, value: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), F.length(value).alias("counts")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(m["counts"] >= least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def secret_spans(text: Column) -> Column:
    """All spans of all rules, sorted by start, then by the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, rank, *rule) for rank, rule in enumerate(RULES)]))


def scan_versions(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: str = RULES_VERSION) -> DataFrame:
    """``id_col, blob, spans`` for every row of ``versions``, scanning only contents new to the ledger.

    ``ledger`` is a folder shared by all executors; it is created at the first run and appended to
    at later ones. Null counts as an empty text. Rows that repeat an id each get a row.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = versions.select(F.col(id_col).alias("_id"), F.sha2(text, 256).alias("blob"), text.alias("_text"))
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == rules)
    # One row stands for each content; the texts are shuffled by row, so copies do not meet in one task.
    keepers = rows.groupBy("blob").agg(F.min(F.coalesce(F.col("_id").cast("string"), F.lit(""))).alias("_keeper")).join(seen, "blob", "left_anti")
    unseen = rows.withColumn("_keeper", F.coalesce(F.col("_id").cast("string"), F.lit(""))).join(keepers, ["_keeper", "blob"], "left_semi")
    scanned = unseen.select("blob", F.lit(rules).alias("rules"), secret_spans(F.col("_text")).alias("spans")).dropDuplicates(["blob"])
    scanned.write.mode("append").parquet(ledger)
    found = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == rules).dropDuplicates(["blob"]).select("blob", "spans")
    return rows.select("_id", "blob").join(found, "blob").select(F.col("_id").alias(id_col), "blob", "spans")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    return F.aggregate(spans, start, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def redact_documents(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the found spans redacted; rows without findings stay as they are."""
    hits = found.filter(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"])
    joined = docs.join(hits, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256) == F.col("_blob"), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col("_spans")))).select(*docs.columns)
