"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the one before kept.
All but the last return the columns of ``documents`` and ROW. The first stage numbers
the rows, and the others tell them apart by that number alone, so a doc_id may be missing
or repeated. Other columns of the input come through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_history.llm import language, mixing, near_duplicates, packing, personal_data
from catalog_history.llm.queries import tokenizer_path
from catalog_history.llm.storage import stored
from catalog_history.session import read_table

#: The column with the rows' own numbers.
ROW = "pipeline_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """The columns that operators read, with the row's number in place of doc_id, which has to be unique for them."""
    return docs.select(F.col(ROW).alias("doc_id"), "text", "lang", "source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set every document's language from its text; documents without any letter go.

    Languages are learned from the documents that have one. Where that leaves a text's
    language open, it is null.
    """
    docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    model = language.fit(_by_row(docs))
    # The operator adds columns, so those of the input get other names meanwhile.
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    known = F.col("lang_pred") != language.UNKNOWN
    kept = language.identify_languages(docs.withColumnsRenamed(own), model).where(known | F.col("text").rlike(r"\p{L}"))
    return (kept.withColumn(own["lang"], F.when(known, F.col("lang_pred"))).drop("lang_pred", "score")
            .withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    dropped = near_duplicates.near_duplicates(_by_row(docs)).where(~F.col("kept")).select(F.col("doc_id").alias(ROW))
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    times = mixing.mix_sources(_by_row(docs)).where("copies > 0").select(F.col("doc_id").alias(ROW), F.col("copies").alias("pipeline_copies"))
    every = F.explode(F.sequence(F.lit(1), "pipeline_copies")).alias("pipeline_copy")
    return docs.join(times, ROW).select(*docs.columns, every).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids packed into sequences of 4096."""
    pieces = packing.token_pieces(docs, tokenizer_path(), 4096, end_id=1, carried=(ROW,))
    return packing.pack(pieces, 4096, by=(ROW, "piece")).drop(ROW)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
