"""Runnable jobs over the stored text tables: ``job(spark, tables_dir)`` returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import chat, curve_packing, exact_dedup, lexical_search, licenses, main_text, near_duplicates, piece_bpe, sharding, target_sampling, token_files, toxicity
from flightdeck.llm.stored import new_folder
from flightdeck.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A file of the folder of public tokenizers that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents, each ended by id 0, as packed pages, and describe each document as read back."""
    path = new_folder(spark, "token-pages")
    token_files.write_token_pages(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_pages(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents, each ended by id 1, into sequences of at most 2048 tokens, similar documents together."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = curve_packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rank_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents by a rank file and decode the ids again, with digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", piece_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", piece_bpe.decode_ids(F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.mark_duplicates(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal bytes."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their runs of five words, with each document's number of links."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), n=5, similarity=0.8)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as token ids with a loss mask, read them back, and digest what they say."""
    tokenizer, template = tokenizer_path("byte_bpe_50k.json"), chat.ChatTemplate(first_marker_id=50257)
    said = chat.read_conversations(chat.format_conversations(turns, tokenizer, template), tokenizer, template)
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return said.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned_text").cast("bigint").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a classifier trained on the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    toxic = F.col("score") >= toxicity.threshold(F.col("lang"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), toxic.alias("toxic_for_language"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices in all documents, with their differences from the known wordings."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.fit(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark texts likelier."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return target_sampling.draw_like_target(docs, target, percent=5, min_words=20, seed=42)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most words with each benchmark item."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.best_documents(docs, items, k=10)
