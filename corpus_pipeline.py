"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept. Between stages the
documents lie as Parquet in the cluster's shared folder, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from waferscope.llm.mixing import mixed_texts
from waferscope.llm.near_duplicates import near_duplicates
from waferscope.llm.packing import pack_documents
from waferscope.llm.quality import keep_good, learn_quality
from waferscope.llm.secrets import mask_secrets
from waferscope.llm.tables import saved


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier, learned from the table ``labels``, finds good."""
    return keep_good(docs, learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id. Documents without an id stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and random strings in the texts; every document stays."""
    return mask_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and choose documents so that each source reaches its target; a document taken twice has two rows."""
    return mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
