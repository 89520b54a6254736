"""From landed documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps. :func:`run` writes
every result as Parquet and reads it back as the next stage's input, so a stage is
never computed twice and can be looked at afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import contamination
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.packing import pack_documents
from tripmart.llm.repeats import without_repeats
from tripmart.llm.storage import written
from tripmart.llm.toxicity import toxicity
from tripmart.sources.tables import read_table

# Any passage of over 50 words is as long as this, even if every word is one letter.
PASSAGE_BYTES = 101


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the toxicity classifier rejects."""
    scored = toxicity(docs, read_table(spark, data_dir, "labels"), with_row=True)
    return scored.where(~F.col("rejected")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Documents without id stay."""
    groups = near_duplicate_groups(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without the long passages that an earlier one has."""
    cut = without_repeats(docs, PASSAGE_BYTES, whole_characters=True, with_row=True)
    text = F.decode("kept", "UTF-8")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents of which a twentieth or more is benchmark text, and without such text in the others."""
    judged = contamination(docs, read_table(spark, data_dir, "benchmark"), with_row=True)
    text = F.coalesce("cut", F.col("row.text"))
    new = {"text": text, "n_chars": F.when(F.col("cut").isNull(), F.col("row.n_chars")).otherwise(F.char_length("cut").cast("long"))}
    return judged.where(~F.col("contaminated")).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
