"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which
:func:`run` writes as Parquet and reads again as the next stage's documents.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.boilerplate import without_widespread_lines
from trendscan.llm.decontamination import without_benchmark_text
from trendscan.llm.packing import pack_documents
from trendscan.llm.quality import good_documents
from trendscan.llm.simhash import keep_one_of_each_group
from trendscan.llm.tables import read_table, tokenizer_file
from trendscan.session import new_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text the quality classifier rejects."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that many sources repeat; every document stays."""
    return without_widespread_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the remaining documents and packs them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_boilerplate_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of ``folder``. What each
    stage returns stays in the shared work folder."""
    docs = read_table(spark, folder, "documents")
    root = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
