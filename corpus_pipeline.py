"""Prepare a document corpus for training: filter, remove copies, redact, pack.

Each stage takes the session, the documents its predecessor kept and the folder of the stored
tables. All but the last return the columns of the documents; the last returns packed pieces
with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import stage, table
from fleetsync.llm.packing import pack_documents
from fleetsync.llm.paragraphs import without_repeats
from fleetsync.llm.quality import keep_good, quality_labels
from fleetsync.llm.secret_scan import redact
from fleetsync.llm.simhash import keep_one_per_group


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject."""
    return keep_good(docs, quality_labels(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same SimHash fingerprint."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    return without_repeats(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets replaced by a mark."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, as pieces of documents with their token ids."""
    kept = docs.where(F.length("text") > 0)  # earlier stages may have cut a whole text away
    return pack_documents(kept, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES = [("quality", quality), ("near_duplicates", near_duplicates),
          ("repeated_passages", repeated_passages), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus_{name}")
    return docs
