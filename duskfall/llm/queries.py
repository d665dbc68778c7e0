"""The corpus operators over a folder of tables, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskfall.llm import (chat, embedding_duplicates, filter_interactions, html_text, mixing,
                          near_duplicates, packing, piece_tokenizer, quality_classifier,
                          quality_rules, source_divergence, url_filter, warc)
from duskfall.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make every record readable on its own, and read them back."""
    pages = _table(spark, folder, "pages")
    whole, split = new_folder(spark, "archives"), new_folder(spark, "records")
    warc.write_archives(pages, whole)
    records = warc.read_records(warc.normalise(spark, whole, split), split)
    page = lambda name: F.regexp_extract(name, "<urn:page:(.*)>", 1).try_cast("bigint")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality posterior of every document and whether it is kept."""
    return quality_classifier.score(_table(spark, folder, "documents"),
                                    _table(spark, folder, "labels"))


def quality_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, which fail, and the verdict."""
    rows = quality_rules.ledger(_table(spark, folder, "documents"))
    failed = F.col("failed_rules")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected(failed, "base").alias("base_failed"),
        (~quality_rules.rejected(failed, "2")).alias("kept"), "failed_rules")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences."""
    return packing.pack(_table(spark, folder, "documents")).drop("ids")


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with the number of vectors near it and the group it belongs to."""
    return embedding_duplicates.duplicates(_table(spark, folder, "embeddings"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the formatted texts."""
    return chat.digests(chat.format_conversations(turns))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its url. A page's url ends in the id of the document it
    shows, whose labels say whether it is bad: of low quality or toxic."""
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    bad = labels.groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    path = url_filter.path_of(F.col("url"))
    labelled = pages.select(url_filter.host_of(F.col("url")).alias("host"), path.alias("path"),
                            F.regexp_extract(path, r"([0-9]+)[^0-9]*$", 1).try_cast("bigint")
                            .alias("doc_id")).join(bad, "doc_id")
    return url_filter.judge(pages, labelled)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes of every document; plain prose is preferred."""
    documents = _table(spark, folder, "documents")
    return mixing.mix(documents, preference=mixing.plainness(documents["text"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates by pairs of words."""
    return near_duplicates.duplicates(_table(spark, folder, "documents"), shingle_words=2)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to ids and decoded again: digests of the ids and of the text."""
    encoded = _table(spark, folder, "documents").select(
        "doc_id", piece_tokenizer.encode(F.col("text")).alias("ids"))
    digest = lambda text: F.sha2(text, 256)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(piece_tokenizer.decode(F.col("ids"))).alias("decoded_sha256"))


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return source_divergence.divergence(_table(spark, folder, "documents"))


def filter_interaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each step of each order of the quality filters removes, by source."""
    return filter_interactions.interactions(_table(spark, folder, "documents"),
                                            _table(spark, folder, "labels"))
