"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Rows with null or duplicate ids get no special handling, null text is treated as
empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from recoup.llm import language, simhash, substrings, toxicity
from recoup.llm.documents import is_held_out
from recoup.llm.queries import pack_document_chunks, read_corpus_table
from recoup.sources.workspace import frugally, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on ``labels``. Keeps all rows if no label is toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = toxicity.train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    return toxicity.drop_toxic(docs, model)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any language labelled in the corpus."""
    return language.filter_by_language(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier spans, recompute ``n_chars``, and drop documents whose words were all removed."""
    other_columns = struct("*").withField("text", lit(""))
    deduplicated = substrings.remove_duplicate_spans(
        docs.select("doc_id", "text", other_columns.alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their token ``ids``, into sequences of at most 2048 tokens."""
    return pack_document_chunks(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with frugally(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
