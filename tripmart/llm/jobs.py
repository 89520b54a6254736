"""The corpus jobs: each reads landed tables and returns one table of results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decontamination, packing, repeats, toxicity
from tripmart.llm.html_text import extracted
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.quality_model import quality_scores
from tripmart.llm.quality_rules import judged
from tripmart.llm.token_alignment import aligned_tokens, link_counts
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.url_filter import judged_urls
from tripmart.llm.whitening import whitened
from tripmart.session import new_work_dir
from tripmart.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark items, and whether they make it contaminated."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 50-byte string an earlier document has, and what is left."""
    cut = repeats.without_repeats(read_table(spark, data_dir, "documents"), min_length=50)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of each document, and which document of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules, weighed by their accuracy, keep it."""
    return judged(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document by the convolutional classifier."""
    scored = toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")


def quality_by_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by the quadratic discriminant."""
    scored = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the host rules or else by its host's standing in the link graph."""
    return judged_urls(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page, without menus, adverts, forms and comments."""
    texts = extracted(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the files written for training."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-pair tokens of each document match its sentencepiece tokens, and how usual its links are in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    groups = aligned_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return link_counts(groups.withColumn("groups_sha256", digest).drop("groups"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading principal components of each embedding, with unit variance."""
    return whitened(read_table(spark, data_dir, "embeddings"), components=8)
