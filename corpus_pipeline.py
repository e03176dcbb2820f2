"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the documents schema, with ``n_chars`` updated when the text changes.

In every stage, null text is treated as empty, IDs may be null or duplicated, other nulls pass
through, extra columns are dropped, long texts are not truncated, and empty input gives empty
output. Ties are broken by lowest ID. Duplicate rows are treated alike until near-duplicate
removal keeps one of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm import queries
from chargelake.llm.line_dedup import remove_repeated_lines
from chargelake.llm.quality import classify_quality
from chargelake.llm.runtime import ensure_parallelism, working_tables
from chargelake.llm.simhash import drop_near_duplicates
from chargelake.llm.suffix_dedup import remove_repeated_substrings
from chargelake.operators.frames import with_columns_evaluated_once
from chargelake.sources.scratch import stored
from chargelake.sources.tables import load_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Sized for 50 three-letter words, so any repeated passage of over 50 typical words is detected.
PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    scored_df = classify_quality(
        ensure_parallelism(docs), queries.load_training_labels(spark, sf_dir)
    )
    return scored_df.filter("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left blank."""
    deduplicated_df = remove_repeated_lines(ensure_parallelism(docs))
    return _with_new_text(deduplicated_df, F.col("text"), F.size("removed_lines") > 0)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(
        ensure_parallelism(docs.select(DOCUMENT_COLUMNS)), queries.NEAR_COPIES
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, and drop documents left blank."""
    deduplicated_df = remove_repeated_substrings(
        ensure_parallelism(docs), PASSAGE_BYTES, whole_characters=True
    )
    return _with_new_text(
        deduplicated_df, F.col("kept_bytes").cast("string"), F.size("removed_spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences, returning one row per piece."""
    return queries.compute_piece_placements(ensure_parallelism(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)


def _with_new_text(docs: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    rewritten_df = with_columns_evaluated_once(
        docs.drop("new_text"), new_text=F.when(is_changed, text)
    )
    return rewritten_df.filter(
        F.isnull("new_text") | F.col("new_text").rlike(r"\S")
    ).select(
        "doc_id",
        F.coalesce("new_text", "text").alias("text"),
        "lang",
        "source",
        F.coalesce(F.length("new_text"), "n_chars").alias("n_chars"),
    )
