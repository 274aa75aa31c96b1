"""Ready-made jobs over a folder of tables: each applies one operator to a whole table.

All functions take (spark, tables_dir) and read ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_history.llm import (language, licenses, mixing, near_duplicates, neighbours, packing, personal_data, quality,
                                 sharding, token_counts, toxicity)
from catalog_history.session import read_table


def tokenizer_path() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int):
    """A document's fold by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path(), 4096, end_id=1)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts of fixed formats, their digest, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording per document: places of known phrases and labels of whole notices."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    labels = F.transform("places", lambda p: p["label"])
    notices = F.transform("notices", lambda p: p["label"])
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    words = F.transform("places", lambda p: p["word"])
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                        joined(labels).alias("base_labels"), joined(F.concat(labels, notices)).alias("labels"), "score")


def token_counts_after_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per document before and after masking its personal data."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return token_counts.count_edited(found, tokenizer_path())


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weights 5, 2, 1 takes."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of the current policy per document."""
    book = quality.ledger(quality.measure(read_table(spark, tables_dir, "documents")))
    failed = F.col("failed").bitwiseAND(F.lit(quality.mask(quality.POLICIES["base"]))) != 0
    return quality.apply_policy(book, quality.POLICIES["v1"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept", "failed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity per document, by a lexicon learned from four of five folds of the labels."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(5) == 0
    lexicon = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned from three of four folds."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(4) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of equal row counts; few of them move when a shard is added."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "home_shard")
