"""The text operators applied to whole tables of a source folder, one function for each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.alignment import align_tokens, count_links, rate_links, read_byte_vocabulary, read_piece_vocabulary
from tidewater.llm.archives import payload_summary, read_archives, write_archives
from tidewater.llm.benchmarks import benchmark_overlaps, hit_words
from tidewater.llm.divergence import source_divergence
from tidewater.llm.embeddings import near_copy_vectors
from tidewater.llm.frames import stored
from tidewater.llm.languages import fit_languages, identify_languages
from tidewater.llm.licenses import find_licenses
from tidewater.llm.near_copies import near_copy_groups
from tidewater.llm.pieces import decode_pieces, encode_pieces, read_vocabulary
from tidewater.llm.repeats import remove_repeated_passages
from tidewater.llm.secrets import KINDS, find_secrets, fit_tagger
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.session import new_lake_root

#: One document in five is kept from all training, to measure models on.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many different five-word runs it has, and the group of near copies it is in."""
    return near_copy_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in passages found elsewhere too, and a digest of the rest."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in ten-word passages of benchmark items, and of which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlaps(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words(found).alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.size("hit_from") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language its text is written in, by models that never saw the held-out fifth."""
    docs = table(spark, folder, "documents")
    models = fit_languages(docs.where(f"not ({HELD_OUT})"))
    return identify_languages(docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text"), models) \
        .select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def piece_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the vocabulary pieces of its text, and a digest of the text they decode to."""
    vocabulary = read_vocabulary()
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode_pieces(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licenses that its text names, and where."""
    return find_licenses(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is toxic, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(*(x.where(f"not ({HELD_OUT})") for x in (docs, table(spark, folder, "labels"))))
    return score_toxicity(docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "score", "predicted")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: passwords, tokens and keys in its text, by kind and place."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_tagger(docs))
    base = F.filter("secrets", lambda x: x["kind"] != KINDS[-1])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:-1]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def near_copy_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: how many others are nearly the same, its group, and whether it stands for the group."""
    return near_copy_vectors(table(spark, folder, "embeddings"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of two vocabularies divide its text, and how common their links are."""
    one, other = read_byte_vocabulary(), read_piece_vocabulary()
    aligned = stored(align_tokens(table(spark, folder, "documents").select("doc_id", "text"), one, other), "alignment")
    rated = rate_links(aligned, count_links(aligned, one, other), one, other)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source: how far its wording is from each other source's, and the terms that mark it."""
    return source_divergence(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: size and digest of its payload as read back from web archives, and the page it repeats."""
    path = new_lake_root(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return payload_summary(read_archives(spark, path)).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
