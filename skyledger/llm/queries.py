"""Queries that run each operator on a full table with default settings, reporting texts and token ids as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.embedding_dedup import near_duplicate_vectors
from skyledger.llm.expressions import words_of
from skyledger.llm.language_id import identify_languages, train_language_model
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_frequency import remove_frequent_lines
from skyledger.llm.mixing import mix_sources
from skyledger.llm.packing import split_documents, pack_pieces
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.text_measures import fails_basic_rules, measure_text
from skyledger.llm.token_shards import read_token_shards, write_token_shards
from skyledger.llm.warc import read_warc, resolve_revisits, write_warc
from skyledger.workspace import scratch_folder


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with rebalanced sources, returning one row each time a document is sampled."""
    mixture = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's representative."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = split_documents(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each sequence with a checksum of its token ids."""
    path = output_dir or scratch_folder(spark)
    write_token_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return (
        read_token_shards(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts, with a digest of the rest."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", words_of("text").alias("kept")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licence sentences and licences, and its most restrictive category."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    license_columns = [
        F.array_join(name, ",").alias(name)
        for name in ("license_sentences", "licenses")
    ]
    return scanned.select("doc_id", *license_columns, "license_category")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much source boilerplate was removed, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    cleaned = remove_frequent_lines(docs.withColumn("measures", measure_text("text")))
    base_failed = fails_basic_rules(F.col("measures"))
    flags = base_failed.alias("base_failed"), (~base_failed & ~F.col("depleted")).alias(
        "kept"
    )
    return cleaned.select(
        "doc_id", "measures.*", *flags, "n_lines_removed", "n_words_removed", "depleted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record type and resolved payload size and digest."""
    path = output_dir or scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    payload = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_warc(spark, path, strict=True).withColumns(payload)
    records = records.select(
        "page_id", "record_type", "record_id", "refers_to", *payload
    )
    return resolve_revisits(records, "page_id", *payload).select(
        "page_id",
        *[
            F.expr(f"if(record_type = 'revisit', original.{name}, {name})").alias(name)
            for name in payload
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )
