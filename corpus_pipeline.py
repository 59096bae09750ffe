"""From raw documents to packed training sequences: the stages of the corpus pipeline, in order.

Each stage takes the session, the documents that its predecessor left, and the
folder of the stored tables.  All but the last return documents with their
columns unchanged; the last returns the pieces that fill the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import curve_packing, exact_dedup, jobs, near_duplicates, toxicity
from flightdeck.llm.stored import stored
from flightdeck.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't call toxic in their language."""
    labels = read_table(spark, sf_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that hangs together by shared runs of five words."""
    return near_duplicates.drop_near_duplicates(docs, n=5, similarity=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids that fill sequences of 2048."""
    return curve_packing.pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"), end_id=1, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each stage's result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
