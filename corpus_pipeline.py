"""Build packed training sequences from raw documents: language filtering, two deduplication passes, mixing, packing.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns and drop any
others. Every stage handles null ids, duplicate rows and empty input, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from skyledger.llm.expressions import WORD
from skyledger.llm.language_id import keep_known_languages, train_language_model
from skyledger.llm.mixing import MixTarget, mix_sources
from skyledger.llm.packing import split_documents, pack_pieces
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.workspace import materialize_compressed

# Upsampling a source would reintroduce duplicates, so balance the mix by downsampling the large sources.
# Only as much as necessary is dropped, so a balanced corpus is unchanged. The budget is a lower bound on what is
# retained; without it, one tiny source would shrink all the others to about its size.
MIX = MixTarget(max_epochs=1.0, budget=0.8, grow_budget=True)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop null, empty and unknown-language texts.

    All other documents pass through unchanged, whether labelled or not.
    """
    return keep_known_languages(docs, train_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, including exact duplicate rows, keeping the document with the lowest id per group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. Drop a document only if this removes all its words."""
    cleaned_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    was_modified = F.col("n_removed") > 0
    n_chars = F.when(was_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        cleaned_df.withColumn("n_chars", n_chars)
        .filter(~was_modified | F.col("text").rlike(WORD))
        .select(*DOCUMENT_COLUMNS)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement according to ``MIX``. Texts with no words are excluded."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), MIX).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each to a sequence. A null or empty text yields only the end token.

    Each piece includes its ``ids`` and their checksum, so ``assemble_sequences`` can concatenate them for training.
    """
    return pack_pieces(split_documents(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_compressed(stage(spark, docs, sf_dir))
    return docs
