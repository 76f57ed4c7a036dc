"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from foliomill.plans import documents, entities, features, forms, links, results, text
from tests.support.frames import assert_rows_equal, run_duckdb_query

SQL_BY_JOB = {
    links.url_prepare: links.PREPARED_URLS_SQL,
    links.pdf_fetch: links.DOWNLOADS_SQL,
    links.pdf_archive: links.ARCHIVE_LISTING_SQL,
    links.form_catalog: links.FORM_CATALOG_SQL,
    links.broken_links: links.BROKEN_LINKS_SQL,
    links.url_gate_audit: links.MISCLASSIFIED_LINKS_SQL,
    results.scrape_csv: results.EXPORTED_RECORDS_SQL,
    results.load_decoded_documents: results.DECODED_RECORDS_SQL,
    results.scrape_table_upsert: results.LATEST_RECORDS_SQL,
    results.run_label: results.RUN_LABELS_SQL,
    results.host_status_rollup: results.HOST_TOTALS_SQL,
    results.document_versions: results.VERSION_HISTORY_SQL,
    results.run_audit: results.RUN_AUDIT_SQL,
    documents.document_text: documents.DOCUMENT_TEXTS_SQL,
    documents.page_cap: documents.CAPPED_PAGES_SQL,
    documents.fillable_page: documents.PAGE_FLAGS_SQL,
    documents.fillable_document: documents.DOCUMENT_VERDICTS_SQL,
    documents.page_cap_tradeoff: documents.CAP_TRADEOFF_SQL,
    documents.page_cap_term_coverage: documents.TERM_COVERAGE_SQL,
    documents.document_profile: documents.DOCUMENT_PROFILES_SQL,
    entities.entity_mentions: entities.MENTIONS_SQL,
    entities.entity_first_sentence: entities.FIRST_SENTENCE_MENTIONS_SQL,
    entities.entity_index: entities.ENTITY_INDEX_SQL,
    entities.entity_cooccurrence: entities.COOCCURRENCES_SQL,
    entities.entity_pages: entities.MENTION_PAGES_SQL,
    text.tokenize: text.TOKENS_SQL,
    text.alpha_tokens: text.WORDS_SQL,
    text.remove_stopwords: text.FILTERED_WORDS_SQL,
    text.lemmatize: text.LEMMAS_SQL,
    text.substring_counts: text.FORM_CUE_COUNTS_SQL,
    text.ngrams: text.NGRAM_FREQUENCIES_SQL,
    text.corpus_text: text.RUN_TEXTS_SQL,
    text.corpus_parts: text.RUN_TEXT_PARTS_SQL,
    features.vocabulary: features.VOCABULARY_SQL,
    features.vectorize_counts: features.COUNT_VECTORS_SQL,
    features.vectorize_tfidf: features.TFIDF_VECTORS_SQL,
    features.vectorize_hashed: features.HASHED_VECTORS_SQL,
    features.vectorize_compat: features.LEGACY_VECTORS_SQL,
    features.vectorize_new_records: features.NEW_RECORD_VECTORS_SQL,
    features.vectorize_sparse: features.SPARSE_ROWS_SQL,
    features.term_matrix: features.TERM_MATRIX_SQL,
    features.top_terms: features.TOP_TERMS_SQL,
    features.keyword_search: features.SEARCH_HITS_SQL,
    features.form_terms: features.FORM_TERM_SCORES_SQL,
    forms.form_naive_bayes: forms.FORM_LOG_ODDS_SQL,
    forms.identify_forms: forms.FORM_DECISIONS_SQL,
    forms.form_review_queue: forms.LABELLING_QUEUE_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_duckdb_query(data_dir, SQL_BY_JOB[job])
    result_df = job(spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
