"""Corpus jobs: each applies one operator of this package to the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    collocations,
    decontamination,
    language,
    packing,
    similarity_join,
    token_store,
    toxicity,
    url_filter,
    warc,
    window_packing,
)
from strata.llm.linear import held_out
from strata.session import new_run_dir


# Host, start of the path and verdict of the URLs that the page filter lists.
LISTED_URLS = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    documents = _table(spark, sf_dir, "documents")
    model = language.train_language_model(documents.where(~held_out(F.col("doc_id"))))
    judged = language.identify_language(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces, packed into as few sequences of 2048 ids as best fit gives."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    packed = packing.pack_documents(documents, _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and sum up each record as read back from them."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(warc.plan_records(_table(spark, sf_dir, "pages")), folder)
    records = warc.read_archives(spark, folder).where("payload_digest is not null")
    return records.selectExpr("record_id as page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to a compact store and sum up each document as read back from it."""
    folder = new_run_dir(spark, "tokens")
    token_store.write_token_store(_table(spark, sf_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    stored = token_store.read_token_store(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page by the listed URLs; unlisted ones are allowed."""
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    judged = url_filter.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), listed)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return decontamination.find_benchmark_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return similarity_join.near_duplicates(_table(spark, sf_dir, "documents"))


def best_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, sf_dir, "documents"))


def windowed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 ids while they are read."""
    pieces = window_packing.pack_windows(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
