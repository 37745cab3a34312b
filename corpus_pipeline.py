"""From raw documents to packed training sequences, stage by stage.

Each stage reads all that the one before it kept, written as a table in the
cluster's shared folder, so a lost executor costs no more than its own tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import keep_good
from ledgerline.llm.scratch import stored
from ledgerline.llm.secret_scan import mask_secrets
from ledgerline.llm.similar import one_of_each


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_of_each(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("similar", distinct_documents),
    ("secrets", safe_documents),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
