"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last return the ``documents`` schema; extra columns are dropped to avoid name collisions.
Empty input produces empty output. See the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, size, struct

from quadmart.llm.frames import read_table, workspace
from quadmart.llm.jaccard import similarity_components
from quadmart.llm.line_dedup import deduplicate_lines
from quadmart.llm.packing import pack, tokenize_into_pieces
from quadmart.llm.quality import QualityClassifier
from quadmart.llm.queries import PACKING_TOKENIZER, training_mix, trusted_documents
from quadmart.llm.tokenizer import Tokenizer
from quadmart.runtime.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and blank documents, using a classifier fitted on the trusted documents."""
    classifier = QualityClassifier.fit(trusted_documents(spark, sf_dir))
    return classifier.judge(docs.select(COLUMNS)).filter("keep").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduped_df = deduplicate_lines(docs.select(COLUMNS))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    return _recompute_n_chars(deduped_df.filter(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with a null ID."""
    docs = docs.select(COLUMNS)
    canonical_ids = (
        similarity_components(docs).filter("doc_id = component_id").select("doc_id")
    )
    min_row = F.min(struct(*COLUMNS[1:])).alias("row")
    deduped_df = (
        docs.groupBy("doc_id").agg(min_row).join(canonical_ids, "doc_id", "left_semi")
    )
    return deduped_df.select("doc_id", "row.*").union(docs.filter("doc_id IS NULL"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. A document appears once per epoch that samples it."""
    return _recompute_n_chars(training_mix(docs.select(COLUMNS)).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack each piece's ``token_ids`` into a 2048-token sequence."""
    return pack(tokenize_into_pieces(docs, Tokenizer.load(PACKING_TOKENIZER))).pieces


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", char_length("text").cast("long")).select(COLUMNS)
