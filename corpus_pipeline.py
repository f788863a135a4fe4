"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written to the
session's shared folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import remove_contaminated
from strata.llm.language import UNDETERMINED, identify_language, train_language_model
from strata.llm.packing import pack_with_ids
from strata.llm.ranks import saved
from strata.llm.similarity_join import drop_near_duplicates
from strata.llm.toxicity import score_toxicity, train_toxicity_model


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that columns a judgement adds never meet the row's own."""
    return docs.select("text", F.struct("*").alias("row"))


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without letters, of which no language can be told; name the language of others that lack it.

    If no document names its language there is none to learn, and texts with letters stay as well.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_language(_whole_rows(docs), model)
    named = F.coalesce("row.lang", "lang_pred").alias("lang")
    kept = judged.where(F.col("lang_pred") != UNDETERMINED)
    return kept.select(*(named if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learnt from the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(_whole_rows(docs), train_toxicity_model(docs, labels))
    return scored.where("predicted = 0").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all remaining documents with their ids, placed in sequences."""
    return pack_with_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", with_known_language),
    ("toxicity", not_toxic),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
