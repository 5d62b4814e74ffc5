"""The text operators applied to the tables of a data folder with their usual settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalpanel.llm import (
    byte_tokens,
    coded_ids,
    compression_quality,
    importance_resampling,
    near_duplicates,
    packing,
    quality_rules,
    ranked_search,
    repeated_passages,
    repeated_words,
    secret_scan,
    url_templates,
)
from fiscalpanel.llm.common import shared_folder


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids with the multilingual ranks, encoded and decoded, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    return byte_tokens.encode_texts(_documents(spark, data_dir), ranks, keep_ids=False)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, stored in Huffman-coded files and read back."""
    path = f"{shared_folder(spark)}/coded-ids-{uuid.uuid4().hex}"
    coded_ids.write_coded(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), path)
    return coded_ids.read_coded(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"))


def _trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, likeness to trusted text and verdict of every document."""
    judged = quality_rules.judge(_documents(spark, data_dir), _trusted(spark, data_dir))
    return judged.select("row.doc_id", "verdict.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and positions."""
    return secret_scan.scan(_documents(spark, data_dir))


#: Sites that are always allowed or blocked.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` of pages whose document is labelled, and whether it is ``bad``: of low quality or toxic.

    The path of a page ends in the id of its document.
    """
    doc_id = F.regexp_extract(url_templates.address(F.col("url"))[1], r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    named = pages.select("page_id", doc_id.try_cast("long").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return named.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("page_id", "bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return url_templates.judge(pages, URL_RULES, page_labels(pages, labels))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the fifth that is held out."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = compression_quality.score(docs, compression_quality.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.classes(_documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return repeated_passages.removal_digests(_documents(spark, data_dir))


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of 20 words that occur earlier, as counts and a digest."""
    kept = repeated_words.without_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those that read like the benchmark."""
    docs, target = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    drawn = importance_resampling.draw(importance_resampling.weigh(docs, importance_resampling.fit(docs, target)))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_ranked_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark text best."""
    return ranked_search.search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
