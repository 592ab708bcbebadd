"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.warehouse import ensure_checkpoint_dir


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the folder ``root``; a null text stays null."""
    return spark.read.parquet(f"{root}/documents.parquet")


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the session's shared checkpoint folder,
    so that a lost executor never repeats the work before it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_finished(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and checkpoints of finished steps now. It does so
    when the driver's memory is collected, which long loops would otherwise put off."""
    spark.sparkContext._jvm.System.gc()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def content_key(docs: DataFrame) -> Column:
    """A number for each document that tells apart rows with equal or null ``doc_id``."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def by_content(docs: DataFrame) -> DataFrame:
    """``docs`` with :func:`content_key` for a ``doc_id``, for verdicts that are joined back."""
    return docs.withColumn("doc_id", content_key(docs))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those that ``rejected`` (from :func:`by_content`) names; all columns stay."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(ids, content_key(docs) == ids["rejected_id"], "left_anti")
