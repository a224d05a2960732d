"""A corpus from raw documents: good ones in a known language, without near-copies, packed into sequences.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is
stored and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import language_id, minhash_dedup, packing, quality
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are as likely as not to be marked as good, judged by those that have labels."""
    model = quality.fit(documents, read_table(spark, folder, "labels"))
    return documents.where(quality.quality_of(F.col("text"), model) >= 0.5)


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, those in languages that no label names, and those in which no language reaches a mean probability of 0.4."""
    found = language_id.language_of(F.col("text"), language_id.fit(documents, others=True))
    return documents.where((found["lang"] != language_id.UNDETERMINED) & (found["score"] >= 0.4))


def keep_one_of_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 0.8 or more of their runs of five words, directly or in steps, keep the smallest id."""
    copies = minhash_dedup.near_duplicates(documents).where(~F.col("kept")).select("doc_id")
    return documents.join(copies, "doc_id", "left_anti")


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of at most 4096 tokens."""
    return packing.pack(packing.token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each returns is stored in the shared folder."""
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{target}/{name}")
        documents = spark.read.parquet(f"{target}/{name}")
    return documents
