"""Queries that run each operator on a full table in a source folder, with production parameters.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. A ``.sql`` file named after
a query defines its expected result in plain DuckDB SQL.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    floor,
    octet_length,
    transform,
    when,
)

from quadmart.llm.fingerprints import cluster_by_edit_distance
from quadmart.llm.frames import read_table
from quadmart.llm.jaccard import similarity_components
from quadmart.llm.language_id import LanguageIdentifier
from quadmart.llm.line_dedup import deduplicate_lines
from quadmart.llm.mixing import Mixture, mix_sources
from quadmart.llm.nearest import top_k
from quadmart.llm.packing import pack, tokenize_into_pieces
from quadmart.llm.quality import QualityClassifier
from quadmart.llm.token_counts import count_tokens
from quadmart.llm.tokenizer import Tokenizer
from quadmart.llm.warc import (
    payload_digest,
    read_archives,
    resolve_revisits,
    write_archives,
)
from quadmart.model.period import PERIOD_CLOSE
from quadmart.runtime.scratch import materialize, resolve_output_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

_MAX_BROADCAST_IDS = 4_000_000


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents that are labeled high quality and not labeled toxic."""
    labels = read_table(spark, source, "labels")
    ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
    if ids.count() <= _MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return read_table(spark, source, "documents").join(ids, "doc_id", "left_semi")


def training_mix(documents: DataFrame) -> Mixture:
    """Plan a mix of 150% of the word count, cycling source weights 3, 1, 2, for up to 2 epochs."""
    return mix_sources(documents, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Classify each document by its perplexity under two models trained on trusted documents."""
    classifier = QualityClassifier.fit(trusted_documents(spark, source))
    classified = classifier.judge(read_table(spark, source, "documents"))
    score_cols = ["perplexity", "threshold", "word_perplexity", "word_threshold"]
    return classified.select("doc_id", "lang", *score_cols, "keep")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, source, "documents").withColumn("held_out", held_out)
    predictions = LanguageIdentifier.fit(documents.filter("NOT held_out")).predict(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def nearest_embeddings(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """For each id divisible by 100, find the top ``k`` neighbors by fixed-point inner product."""
    fixed_point = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(1024 * x)),
    )
    vectors = read_table(spark, source, "embeddings").withColumn(
        "embedding", fixed_point
    )
    return top_k(vectors, vectors.filter(col("vec_id") % 100 == 0), k=k)


def document_token_counts(
    spark: SparkSession,
    source: str,
    cache: str | None = None,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, source, "documents"), Tokenizer.load(tokenizer), cache
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def archive_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back and return record metadata."""
    folder = resolve_output_folder(spark, target)
    write_archives(read_table(spark, source, "pages"), folder, captured_at=as_of)
    records = read_archives(spark, folder).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "digest",
    )
    resolved = resolve_revisits(
        materialize(records), ["payload_bytes", "payload_digest"]
    )
    return resolved.drop("digest")


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove and report lines that differ from an earlier line by at most one word."""
    deduped = deduplicate_lines(read_table(spark, source, "documents"))
    return deduped.select("doc_id", "text", "removed_lines")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of documents at a Jaccard threshold of 0.8 on 5-word shingles."""
    components = similarity_components(read_table(spark, source, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return training_mix(read_table(spark, source, "documents")).usage()


def edit_duplicate_classes(
    spark: SparkSession, source: str, max_edits: int | None = None
) -> DataFrame:
    """Fingerprint each document and cluster near-duplicates by relative character edit distance."""
    return cluster_by_edit_distance(
        read_table(spark, source, "documents"), max_edits=max_edits
    )


def packed_pieces(
    spark: SparkSession,
    source: str,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = 2048,
) -> DataFrame:
    """Return each piece's placement in the packed sequences, with a checksum of its token ids."""
    documents = read_table(spark, source, "documents")
    pieces = tokenize_into_pieces(
        documents, Tokenizer.load(tokenizer), capacity=capacity
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack(checksummed, capacity=capacity).pieces
