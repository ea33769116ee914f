"""Corpus queries over a data folder: each takes (spark, data_folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import decontamination, main_text, near_duplicates, personal_data, phrases, quality_classifier, quality_rules, repeated_passages, sentencepiece, toxicity, warc
from tallybook.llm.storage import stored
from tallybook.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.similar_documents(_table(spark, root, "documents"))


def piece_ids(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids. model defaults to the 32k vocabulary in the folder TOKENIZER_DIR."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.encode(_table(spark, root, "documents"), sentencepiece.Pieces.load(path))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, _table(spark, root, "labels")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives hold for every page after writing and reading them."""
    path = run_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of the rest."""
    return repeated_passages.remove_repeats(_table(spark, root, "documents")).drop("kept")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_rules(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    measured = stored(quality_classifier.document_statistics(_table(spark, root, "documents")), "statistics")
    return quality_classifier.score_quality(measured, quality_classifier.fit(measured, _table(spark, root, "labels")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, root, "pages"))


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of what exact rules find, and all spans."""
    docs = _table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_patterns(docs))
    exact = F.filter("spans", lambda s: ~s["learned"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
