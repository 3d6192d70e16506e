"""Jobs over the corpus tables of a data folder; each takes (spark, data_dir) and returns a DataFrame.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodelearn.llm import personal_data, secrets
from nodelearn.llm.decontamination import benchmark_overlap
from nodelearn.llm.licenses import scan_licenses
from nodelearn.llm.line_dedup import remove_boilerplate
from nodelearn.llm.near_duplicates import near_duplicate_groups
from nodelearn.llm.neighbours import nearest_vectors
from nodelearn.llm.packing import pack_sequences
from nodelearn.llm.quality import GOOD, fit_quality, score_quality
from nodelearn.llm.spans import count_of, describe
from nodelearn.llm.storage import table
from nodelearn.llm.token_counts import count_tokens
from nodelearn.llm.token_index import index_corpus
from nodelearn.llm.vector_codes import compress_vectors, with_label_error


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as searchable token files; return each document's place and checksum, read from them."""
    return index_corpus(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats benchmark items; the items found are given by a checksum."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a checksum of the spans of ``kinds``, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [count_of(F.col("spans"), k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data, and words that would disclose it, in every document."""
    return _span_digest(personal_data.find_disclosures(table(spark, data_dir, "documents")), personal_data.KINDS)


def sanitised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask personal data in every document, and generalise or remove the words that would disclose it."""
    return personal_data.sanitise_documents(table(spark, data_dir, "documents")).select("doc_id", "text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document, by format and by the names they are assigned to."""
    return _span_digest(secrets.scan_secrets(table(spark, data_dir, "documents")), secrets.KINDS[:3])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens; one row per piece, without its ids."""
    return pack_sequences(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json")).drop("ids")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that many sites share; return every document's remaining text and its count of removed lines."""
    return remove_boilerplate(table(spark, data_dir, "documents")).select("doc_id", "removed_lines", "text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out from learning, to measure the scores on."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens of every document."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it names, or whose wording it repeats."""
    names = F.filter("matches", lambda m: m["name_only"])
    starts = F.transform(names, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("matches")).alias("labels"), F.col("share").alias("score"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every vector to 16 codebook indexes, with the error this makes for it and for its label."""
    coded, books = compress_vectors(table(spark, data_dir, "embeddings"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    digest = F.lit(books.digest() if books else None).cast("string")
    return with_label_error(coded).select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
