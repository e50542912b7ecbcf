"""Count tokens using a persistent cache, so each distinct text is tokenized only once."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from quadmart.llm.frames import sanitize_text, workspace
from quadmart.llm.texts import compress_text, decompress, iter_chunks
from quadmart.llm.tokenizer import Tokenizer
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import materialize
from quadmart.sources.store import Store

CACHE_TABLE = "token_counts"

_COUNTS_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents_df: DataFrame, tokenizer: Tokenizer, cache_dir: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    ``cache_dir`` stores counts keyed by tokenizer version and the digest of the sanitised text.
    Only distinct cache misses are tokenized, and their counts are appended in a single commit.
    If no directory is given, a new one is created on shared storage.

    Sanitising replaces null text with an empty string (0 tokens) and repairs invalid UTF-8; any
    further normalisation would change the count. Rows with null or duplicate ids are counted like
    any other. Extra columns are ignored, and empty input produces empty output.
    """
    store = Store(documents_df.sparkSession, cache_dir)
    texts_df = documents_df.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    keys_df = materialize(
        texts_df.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
    )

    with workspace(documents_df.sparkSession) as scratch:
        digests_df = keys_df.select("digest").distinct()
        # Use a left join: Spark would push an anti-join below the deduplication of hot keys.
        lookup_df = digests_df.join(
            _read_cached_counts(store, tokenizer), "digest", "left"
        )
        misses_df, num_misses = scratch.keep_counted(
            lookup_df.filter("n_tokens IS NULL").select("digest")
        )
        if num_misses:
            compressed_df = texts_df.select(
                "digest", compress_text("text").alias("text")
            )
            deduplicated_df = compressed_df.dropDuplicates(["digest"])
            counts_df = _encode(
                deduplicated_df.join(misses_df, "digest", "left_semi"), tokenizer
            )
            versioned_df = counts_df.withColumn("tokenizer", lit(tokenizer.version))
            store.commit(append={CACHE_TABLE: versioned_df})

    counts_df = skew_join(keys_df, _read_cached_counts(store, tokenizer), "digest")
    return counts_df.select("doc_id", col("n_bytes").cast("long"), "n_tokens")


def _read_cached_counts(store: Store, tokenizer: Tokenizer) -> DataFrame:
    if CACHE_TABLE not in store:
        return store.spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
    cached_df = store.read(CACHE_TABLE).filter(col("tokenizer") == tokenizer.version)
    return cached_df.drop("tokenizer")


def _encode(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in iter_chunks(batches):
            encode = encode or tokenizer.encoder()
            n_tokens = pc.list_value_length(encode(decompress(chunk["text"])))
            yield pa.record_batch({"digest": chunk["digest"], "n_tokens": n_tokens})

    return texts_df.mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)
