"""The operators applied to whole tables of a corpus folder.

Each function takes a session and the folder that holds the tables, one
``<name>.parquet`` each, and returns one row per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.bpe import encode_text, id_digests, load_ranks
from emporium.llm.chat import format_conversations, read_conversations
from emporium.llm.language import identify_languages
from emporium.llm.lexical_search import search_items
from emporium.llm.mixing import mix_sources
from emporium.llm.pivot_index import link_near_vectors
from emporium.llm.quality import score_quality, train_quality
from emporium.llm.shingle_join import group_similar_texts
from emporium.llm.source_divergence import audit_sources
from emporium.llm.toxicity import score_toxicity, train_toxicity
from emporium.llm.url_templates import filter_urls, longest_rule, url_host, url_path
from emporium.llm.vantage_tree import nearest_vectors
from emporium.llm.warc import read_archive, write_archive
from emporium.sources.tables import fresh_dir, materialize, scan_parquet, table_path


# What the crawl's owners have decided on, by host and start of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, name))


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, by the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out from learning."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity(documents, labels.filter(_fold("doc_id", 5) != 0))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in four is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    found = identify_languages(documents.select("doc_id", "text"), documents.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return group_similar_texts(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, ... takes from every document."""
    return mix_sources(_table(spark, folder, "documents"))


def _ranks(spark: SparkSession, vocabulary: str | None):
    """Ranks from the given file; by default the multilingual ones in the folder TOKENIZER_DIR."""
    return load_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    ranks = _ranks(spark, vocabulary)
    digests = id_digests(encode_text(F.col("text"), ranks), ranks)
    return _table(spark, folder, "documents").select("doc_id", digests.alias("found")).select(
        "doc_id", F.col("found.n").alias("n_tokens"), F.col("found.ids").alias("ids_sha256"),
        F.col("found.decoded").alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by the longest rule that fits, else by what rules say of similar paths."""
    pages = _table(spark, folder, "pages").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), URL_RULES))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in URL_RULES.items()])
    judged = filter_urls(ruled.withColumn("unwanted", decided == "block"))
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce(decided, F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return link_near_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def chat_round_trip(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format conversations as tokens and describe what can be read back from them.

    One row per conversation: its turns and the text under the loss mask, as counts and digests.
    """
    ranks = _ranks(conversations.sparkSession, vocabulary)
    back = read_conversations(format_conversations(conversations, ranks), ranks)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("rendered").cast("long").alias("formatted_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then look each one up and describe the record found."""
    pages = _table(spark, folder, "pages")
    records = read_archive(pages, write_archive(pages, fresh_dir(spark, "archive")))
    read = materialize(records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to"), "records")
    # A revisit's payload is that of the response it refers to.
    stored = read.filter("refers_to IS NULL").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = read.filter("refers_to IS NOT NULL").drop("payload_bytes", "payload_digest").join(stored, "refers_to")
    return read.filter("refers_to IS NULL").unionByName(revisits)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in four is held out from learning."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_quality(documents, labels.filter(_fold("doc_id", 4) != 2))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from that of others of its language, and the words that show it."""
    return audit_sources(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
