"""Corpus jobs: each reads its tables from a folder, applies one operator and returns a digest per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm import binary_output, decontaminate, language_model, licenses, ngram_join, packing, quality, repeated_lines, secrets, toxicity, vector_codes, warc
from shopscope.session import run_folder


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents packed in order into sequences of 2048 tokens, one row per piece."""
    return packing.pack_in_order(_table(spark, location, "documents"))


def packed_token_matrices(spark: SparkSession, location: str) -> DataFrame:
    """Packed id matrices written as a table and read back: ids, segment lengths and positions."""
    path = f"{run_folder(spark, 'token_matrices')}/matrices"
    binary_output.write_matrices(binary_output.packed_matrices(_table(spark, location, "documents")), path)
    return spark.read.parquet(path)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how many of its words benchmark passages cover, and which items they are from."""
    found = decontaminate.find_benchmark_passages(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """Per document, its license phrases, labels and a confidence."""
    return licenses.license_summary(licenses.find_notices(_table(spark, location, "documents")))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Pages written as WARC archives and read back through their index."""
    folder = f"{run_folder(spark, 'archives')}/pages"
    index = warc.write_archives(_table(spark, location, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Per document, its counts, the share of text that its failing lines hold, and the verdict."""
    return quality.judge_lines(_table(spark, location, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Per document, the secrets found in its text."""
    found = secrets.scan_versions(_table(spark, location, "documents"), f"{run_folder(spark, 'secrets')}/ledger")
    base = F.filter("spans", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity scores of all documents; a third of the labels is held out from learning."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, location, "documents")
    model = toxicity.learn(docs, _table(spark, location, "labels").filter(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Per document, the size of its set of word 5-grams and the smallest id of its near-duplicate group."""
    return ngram_join.near_duplicate_groups(_table(spark, location, "documents"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log probabilities of all documents under a bigram model; a seventh of them is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score_texts(_table(spark, location, "documents").withColumn("held_out", held_out))


def compressed_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Codes of all usable embeddings, with what they lose, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, location, "embeddings"))
    return vector_codes.with_label_error(coded).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how many of its lines an earlier document holds already, and a hash of the rest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, location, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
