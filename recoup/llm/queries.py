"""Corpus processing jobs over a data directory. Jobs with large outputs return checksums for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from recoup.llm import (
    language,
    neighbours,
    packing,
    pieces,
    simhash,
    substrings,
    toxicity,
)
from recoup.llm.documents import is_held_out
from recoup.llm.segments import ID_TYPE
from recoup.llm.tokens import resolve_tokenizer_path, with_token_ids
from recoup.sources.tables import get_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUERY_ID_DIVISOR = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def pack_document_chunks(
    documents: DataFrame, keep_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's sequence, offset and CRC-32 of its token ids."""
    tokenized = with_token_ids(
        documents.select("doc_id", "text"),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    chunks = packing.split_into_chunks(tokenized).withColumn("ids_crc32", crc32("ids"))
    packed = packing.pack_chunks(chunks if keep_ids else chunks.drop("ids"))
    return packed.select(sorted(packed.columns, key=lambda name: name == "ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return pack_document_chunks(
        read_corpus_table(spark, data_dir, "documents"),
        keep_ids=False,
        tokenizer_dir=tokenizer_dir,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(
        documents,
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir),
        decode_again=True,
    )
    return encoded.selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash.simhash_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label from a model trained without the held-out labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        documents,
        toxicity.train_toxicity_model(documents, labels.filter(~is_held_out())),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier passages and return each document's word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(_normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def _normalize_whitespace(column: str) -> Column:
    return trim(regexp_replace(coalesce(column, lit("")), r"[ \x09-\x0D]+", " "))
