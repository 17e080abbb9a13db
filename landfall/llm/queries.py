"""The corpus operators as jobs over a folder of named Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (bpe, exact_dedup, jaccard_join, language, line_dedup, manifest, mixing, packing, pseudonyms, quality, sharding,
                          token_links, vector_links)
from landfall.sources.tables import table

SHARDS = 8
#: Key of the pseudonyms in the demonstration job; a real run passes its own secret.
KEY = "demonstration"
#: Share of the words that each kind of text should have in the mix.
WEIGHTS = {"clean": 0.98, "poor": 0.015, "toxic": 0.005}
#: The probability from which a text counts as good.
GOOD = 0.7
#: Tokens of a training sequence, and the id that ends each document.
SEQUENCE, END_ID = 2048, 1


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ranks_path() -> str:
    """The ranks of the same vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, at a cosine of 0.98 or more."""
    return vector_links.vector_links(table(spark, tables_dir, "embeddings")).select("vec_id", "n_links", "component_id", "kept")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents of nearly equal bytes; equal texts share a shard."""
    docs = table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("group"))
    return sharding.shard_by_size(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of good quality; a quarter of the labels is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit_quality(docs.where(~held_out), table(spark, tables_dir, "labels").select("doc_id", "quality"))
    scored = quality.score_quality(docs, model, "doc_id", held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a third of the labels is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs, model, "doc_id", held_out.alias("held_out"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and of the decoded documents."""
    return bpe.round_trip_digests(table(spark, tables_dir, "documents"), tokenizer_path())


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(table(spark, tables_dir, "documents").select("doc_id", "text"), KEY)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that occur earlier in the same or nearly the same words."""
    return line_dedup.dedup_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def kinds_of_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` (toxic, poor or clean) of the labelled documents."""
    return table(spark, tables_dir, "labels").select(
        "doc_id", F.expr("CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'poor' WHEN quality = 1 THEN 'clean' END").alias("domain"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that the kinds of text reach their weights."""
    return mixing.mix_domains(table(spark, tables_dir, "documents"), kinds_of_text(spark, tables_dir), WEIGHTS)


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 0.8 of their runs of five words."""
    return jaccard_join.jaccard_links(table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts; the largest id of a group stays."""
    return exact_dedup.exact_copies(table(spark, tables_dir, "documents"))


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_links.link_statistics(table(spark, tables_dir, "documents"), ranks_path(), pieces)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), ranks_path(), END_ID, SEQUENCE)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of the documents by language, and for each document the digest of its
    proof. One document in three is checked with its text in lower case, which must fail
    unless the text had no capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    leaf = lambda text: manifest.digest(*(manifest.framed(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), manifest.framed(text))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "lang", leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(F.translate("text", capitals, capitals.lower()))).alias("changed_leaf"))
    proven = manifest.merkle_manifest(rows, "leaf", "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return (proven.withColumn("folded_root", manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
