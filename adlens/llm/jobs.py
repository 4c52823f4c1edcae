"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each job reads whole tables and applies one operator of this package with its standard
parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decontamination, exact, fingerprints, licenses, mixing, pages, quality, scoring, secrets, sharding, simhash
from adlens.session import cut_lineage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _crc_remainder(divisor: int) -> Column:
    """The remainder that splits documents by id into those learnt from and those held out."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document; copies share a shard, texts with common lines are drawn together, and sizes differ by one row at most."""
    docs, text = _table(spark, data_dir, "documents"), F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    ))
    return rows.join(sharding.assign_shards(rows.select("row", "link"), ties=sharding.shared_lines(docs, text)), "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of all documents with small sources lifted, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def decontaminate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document benchmark passages cover, and from which items they are."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document by a language model that six sevenths of them train."""
    scored = scoring.score_texts(_table(spark, data_dir, "documents"), _crc_remainder(7) != 2)
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "code_length"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    grouped = simhash.group_documents(_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labels."""
    measured = cut_lineage(quality.measure(_table(spark, data_dir, "documents"), ["doc_id"]))
    model = quality.fit(measured, _table(spark, data_dir, "labels").filter(_crc_remainder(5) != 0))
    return quality.score(measured, model, ["doc_id"]).select(
        "doc_id", (_crc_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(_table(spark, data_dir, "pages"), keep=["page_id", "url"])


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), keep=["doc_id", "source"])


def scan_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents with its place and probability."""
    docs = _table(spark, data_dir, "documents")
    words = cut_lineage(secrets.dictionary(docs))
    model = secrets.train(secrets.labelled_findings(words), words)
    return secrets.find_secrets(docs, model, words, keep=["doc_id", "source"])


def fingerprint_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy with an edited tail, and how alike they are."""
    texts = fingerprints.with_next_text(_table(spark, data_dir, "documents"))
    return fingerprints.compare_fingerprints(fingerprints.with_edited_tail(texts))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text, and how many there are."""
    return exact.mark_copies(_table(spark, data_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
