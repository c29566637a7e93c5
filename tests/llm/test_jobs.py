"""Each corpus job runs over its whole table and returns its stated columns."""

from __future__ import annotations

import os

import pytest

from ledgerline.llm import jobs

COLUMNS = {
    jobs.mix_sources: "doc_id size source_size target taken",
    jobs.near_duplicates: "doc_id fingerprint component_id",
    jobs.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    jobs.token_file_report: "doc_id start n_tokens ids_crc32",
    jobs.assign_shards: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.quality_report: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    jobs.bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.align_tokenizers: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    jobs.count_tokens: "doc_id n_bytes n_tokens over_limit",
    jobs.archive_pages: "page_id payload_bytes payload_digest record_type refers_to",
    jobs.page_texts: "page_id url text n_chars",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_one_row_for_each_row(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = job(spark, folder)
    assert found.columns == COLUMNS[job].split()
    table = jobs.pages if found.columns[0] == "page_id" else jobs.documents
    assert found.select(found.columns[0]).exceptAll(table(spark, folder).select(found.columns[0])).count() == 0
    assert found.count() == table(spark, folder).count()


def test_shared_passages_name_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = jobs.shared_passages(spark, folder)
    assert found.where("doc_id is null or other_id is null or doc_id = other_id").count() == 0 < found.count()


def test_each_embedding_has_its_components(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = jobs.whiten_embeddings(spark, folder)
    assert found.columns == "vec_id component n deviation whitened explained identity_error".split()
    assert found.count() == jobs.COMPONENTS * jobs.embeddings(spark, folder).where("embedding is not null").count()
