"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packing, quality, repeats, simhash, surrogates
from tidewater.llm.encoding import tokenizer_path
from tidewater.session import materialize
from tidewater.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs)
    others = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; a character cut in half goes too."""
    return repeats.replace_text(docs)


def hide_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with made-up data in place of personal data, drawn by the secret in the setting ``tidewater.surrogates.key``."""
    key = spark.conf.get("tidewater.surrogates.key", "tidewater")
    return surrogates.replace_private(docs, key).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 2,048."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("personal data", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
