"""From raw documents to the token sequences of a training corpus.

Each stage takes the documents that the one before it kept, and all but the last return the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.benchmarks import cut_benchmark_passages
from tidewater.llm.frames import stored
from tidewater.llm.languages import UNDETERMINED, fit_languages, identify_languages
from tidewater.llm.near_copies import near_copy_groups
from tidewater.llm.pieces import encode_pieces, read_vocabulary
from tidewater.llm.secrets import fit_tagger, without_secrets

#: Bits that a byte takes when all symbols are alike; a text that needs as many is in no known language.
CHANCE = 6.0


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters whose text some language's model explains better than chance."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < CHANCE)).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id, and one row of each document.

    Of rows with one doc_id the first by their columns stays; rows without a doc_id all do.
    """
    others = near_copy_groups(docs).where("doc_id <> component_id").select("doc_id")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(*(F.col(f"`{c}`") for c in docs.columns)))
    kept = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").select(docs.columns)
    return kept.withColumn("_nth", first).where("_nth = 1").drop("_nth").unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their passages of benchmark items, n_chars counted anew; none that mostly consist of these."""
    cut = cut_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def secrets_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, tokens and keys replaced by a mark and n_chars counted anew."""
    return without_secrets(docs, fit_tagger(docs)).withColumn("n_chars", F.length("text").cast("long"))


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), read_vocabulary()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", in_known_language),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", secrets_masked),
    ("piece encoding", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on the documents of a folder; each stage's output is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
