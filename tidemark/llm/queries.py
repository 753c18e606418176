"""Jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.mixture import mixing_rates
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.passage_dedup import remove_repeated_passages
from tidemark.llm.personal_data import KINDS as PERSONAL_KINDS
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.piece_codec import Vocabulary, encode_documents
from tidemark.llm.secret_scan import KINDS as SECRET_KINDS
from tidemark.llm.secret_scan import find_secrets
from tidemark.llm.spans import count_of_kind, span_list
from tidemark.llm.suffix_dedup import remove_earlier_strings
from tidemark.llm.toxicity import FactorizationMachine, score_documents, train
from tidemark.llm.url_reputation import judge_urls
from tidemark.llm.vector_search import nearest_vectors
from tidemark.llm.whitening import fixed_point, whiten
from tidemark.sources.tables import read_table

#: Explicit url rules: verdict and host with the start of the path.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per known kind, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [count_of_kind("secrets", kind).alias(f"n_{kind}") for kind in SECRET_KINDS[:3]]
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_machine(docs: DataFrame, spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """A machine trained on the labelled documents that are not held out."""
    return train(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, toxicity_machine(docs, spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def piece_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 32,000-piece vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as ids of vocabulary pieces, with their number and whether they decode to the same text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), piece_vocabulary(tokenizer_dir), read_back=True)
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "comes_back")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the 32 leading components of their covariance, in steps of 1/64."""
    return whiten(read_table(spark, data_dir, "embeddings").withColumn("embedding", fixed_point("embedding", 64, 1_000_000)))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and a digest of every document without the 50-byte strings that earlier ones hold."""
    rest = remove_earlier_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rest.select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one of each that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages of 50 words or more that another one holds."""
    rest = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return rest.withColumn("n_chars", F.length("text").cast("long"))


#: Wanted shares of tokens by language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "es": 0.15, "fr": 0.15}


def labelled_languages(docs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of the documents that people have labelled."""
    checked = read_table(spark, data_dir, "labels").select("doc_id").distinct()
    return docs.select("doc_id", F.col("lang").alias("domain")).join(checked, "doc_id")


def language_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document for the wanted shares of languages at the corpus's size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing_rates(docs, labelled_languages(docs, spark, data_dir), LANGUAGE_SHARES)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of those spans, and all spans with the revealing words."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [count_of_kind("found", kind).alias(f"n_{kind}") for kind in PERSONAL_KINDS[:4]]
    entities = F.filter("found", lambda s: s["kind_no"] < 4)
    return found.select("doc_id", *counts, F.sha2(span_list(entities), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
