"""From raw documents to training windows: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. All but the last return
the columns of ``documents``; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import near_duplicates, packing, private_data, quality, toxicity
from footfall.llm.tables import read_documents, shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents not predicted toxic by a classifier fitted on the folder's labels."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def remove_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.drop_poor(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, on shingles of five words."""
    return near_duplicates.drop_copies(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return private_data.redact(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 ids."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("near duplicates", remove_copies),
    ("private data", mask_private_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; what each returns is written to the
    session's shared checkpoint folder and read again."""
    path = shared_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        out = f"{path}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
