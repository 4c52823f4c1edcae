import tempfile
import zlib

import pytest

import corpus_pipeline
from adlens.llm import jobs

COLUMNS = {
    jobs.shard_documents_job: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.mix_sources_job: "doc_id text lang source n_chars copy",
    jobs.extract_pages_job: "page_id url text n_chars",
    jobs.scan_licenses_job: "doc_id source licenses license",
    jobs.decontaminate_job: "doc_id n_words n_hit n_items items_sha256 contaminated",
    jobs.score_texts_job: "doc_id held_out n_tokens n_known train_tokens base_score score code_length",
    jobs.near_duplicates_job: "doc_id fingerprint component_id",
    jobs.quality_scores_job: "doc_id held_out score predicted",
    jobs.scan_secrets_job: "doc_id source secret position before after probability",
    jobs.fingerprint_documents_job: "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next",
    jobs.exact_copies_job: "doc_id keep_id group_size kept text_sha256",
    corpus_pipeline.run: "doc_id text lang source n_chars shard slot",
}
ONE_ROW_PER_DOCUMENT = [j for j in COLUMNS if j not in (jobs.mix_sources_job, jobs.extract_pages_job, jobs.scan_secrets_job, corpus_pipeline.run)]


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("documents", "pages", "benchmark", "labels"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_jobs_return_their_columns_with_and_without_rows(spark, odd_dir, empty_tables, job):
    rows = job(spark, odd_dir)
    assert set(COLUMNS[job].split()) <= set(rows.columns)
    rows = rows.collect()
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert len(rows) == n if job in ONE_ROW_PER_DOCUMENT else rows
    if "held_out" in COLUMNS[job]:
        divisor, held = (7, 2) if job is jobs.score_texts_job else (5, 0)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == held) for r in rows if r.doc_id is not None)
    assert job(spark, empty_tables).collect() == []


def test_stages_of_the_pipeline_take_effect(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, sf0001)
        assert left.columns == documents.columns and 0 < left.count() < docs.count(), name
        docs = left
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "near-duplicate removal", "benchmark decontamination", "source mixing", "sharding"
    ]
