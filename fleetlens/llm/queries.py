"""Queries that run the corpus operators on a source's tables with production parameters."""

import math
import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from fleetlens.defaults import AS_OF
from fleetlens.llm.decontamination import measure_contamination
from fleetlens.llm.embedding_dedup import embedding_near_duplicates
from fleetlens.llm.extraction import extract_main_text, train_content_model
from fleetlens.llm.language_model import train_language_model
from fleetlens.llm.layouts import generate_example_pages
from fleetlens.llm.line_dedup import remove_repeated_lines
from fleetlens.llm.minhash import find_near_duplicates
from fleetlens.llm.packing import pack_pieces
from fleetlens.llm.postings import build_index
from fleetlens.llm.quality import (
    QualityModel,
    sample_training_examples,
    train_quality_model,
)
from fleetlens.llm.search import top_k_search
from fleetlens.llm.sharding import shard_by_bytes
from fleetlens.llm.signatures import MinHash
from fleetlens.llm.tokens import tokenize_into_pieces
from fleetlens.llm.warc import read_archives, write_archives
from fleetlens.session import resolve_output_folder
from fleetlens.sources.tables import Source, read_table, repartition_small_scan

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def document_shards(spark: SparkSession, source: Source, shards: int = 40) -> DataFrame:
    """Assign each document a slot in shards balanced by bytes, with a checksum of its text."""
    return shard_by_bytes(_read_documents(spark, source), shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, source), MinHash(shingle_words=4, threshold=0.8)
    )


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    score = fit_quality_model(spark, source).score("text")
    scored = repartition_small_scan(_read_documents(spark, source)).select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def documents_without_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    cleaned = remove_repeated_lines(_read_documents(spark, source))
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def document_likelihoods(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = _read_documents(spark, source).withColumn("held_out", _in_fold(2, of=7))
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def archived_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write pages as WARC files to ``output``, deduplicating large payloads, and read them back."""
    folder = resolve_output_folder(spark, output)
    write_archives(read_table(spark, source, "pages"), folder, as_of)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def vector_near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.9 and group them into clusters."""
    return embedding_near_duplicates(
        read_table(spark, source, "embeddings"), threshold=0.9
    )


def packed_documents(
    spark: SparkSession, source: Source, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's position."""
    pieces = document_pieces(_read_documents(spark, source), tokenizer_folder)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_contamination(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Measure each document's overlap with benchmark text, using an index written to ``output``."""
    index = build_index(_read_documents(spark, source), output)
    item_list = array_join(sort_array(col("items").cast("array<string>")), ",")
    return measure_contamination(index, read_table(spark, source, "benchmark")).select(
        col("document.id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main text with a model trained on labelled pages in varied layouts."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_content_model(generate_example_pages(spark))
    )
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def nearest_vectors(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Find the top ``k`` embeddings by inner product for every id divisible by 20.

    Components are first quantised to integers, in steps of 1/64.
    """

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(64 * value))

    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_k_search(vectors, vectors.filter(col("vec_id") % 20 == 0), k)


def fit_quality_model(spark: SparkSession, source: Source) -> QualityModel:
    """Train a classifier for ``labels.quality``, holding out one of five folds."""
    labels = read_table(spark, source, "labels").filter(~_in_fold(0, of=5))
    examples = sample_training_examples(
        _read_documents(spark, source), labels, label_column="quality"
    )
    return train_quality_model(examples)


def document_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit a training sequence.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    texts = docs.select("doc_id", "text")
    pieces = tokenize_into_pieces(
        texts, tokenizer_path, SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
