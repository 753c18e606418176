"""From raw documents to token ids for training, in five stages.

Each stage takes a session, the documents that its predecessor kept and the
folder of the other tables.  All but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import queries
from tidemark.llm.lineage import stored
from tidemark.llm.mixture import mixed_documents, mixing_rates
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.passage_dedup import remove_repeated_passages
from tidemark.llm.piece_codec import encode_documents
from tidemark.llm.toxicity import score_column


#: Share of common shingles from which documents are copies of each other.
COPY_SIMILARITY = 0.8


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text scores as toxic.  Null and empty texts stay; repeated rows share their fate."""
    machine = queries.toxicity_machine(docs, spark, sf_dir)
    return docs.where(score_column(machine, F.col("text")) < queries.TOXIC_FROM)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of 50 words or more that another document holds.

    Near copies keep what only they share, so that the next stage still finds
    them alike and no scraps are left.  Null and blank texts stay; repeated rows
    stay alike.
    """
    copies = near_duplicates(docs, similarity=COPY_SIMILARITY).groupBy("doc_id").agg(F.min("component_id").alias("copies_of"))
    rest = remove_repeated_passages(docs.join(copies, "doc_id", "left"), group_col="copies_of")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, linked by 80 % of their shingles or more.

    Rows repeated whole are one document.  Rows without an id can't be named
    in a group and stay.
    """
    kept = near_duplicates(docs, similarity=COPY_SIMILARITY).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id IS NULL"))


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of rarer languages until the wanted shares are met.

    Every document stays at least once, those without text or id included.
    """
    labelled = queries.labelled_languages(docs, spark, sf_dir)
    return mixed_documents(docs, mixing_rates(docs, labelled, queries.LANGUAGE_SHARES, least=1.0, size=None))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text as ids of vocabulary pieces; null and empty texts have none."""
    return encode_documents(docs, queries.piece_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("passages", without_repeated_passages),
    ("near-copies", one_of_near_copies),
    ("mixture", mixed_languages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each but the last is written as Parquet and read again."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
