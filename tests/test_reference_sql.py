"""Every job with an exact definition equals its DuckDB reference SQL, on the
sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_with_tables, rows_of_duckdb, rows_of_spark
from verity.plans import corpus, feed, features, models, phrases, requests, selection, streams, text

JOBS = {
    "labelled_corpus": (corpus.labelled_corpus, corpus.LABELLED_CORPUS_SQL),
    "distinct_subjects": (corpus.distinct_subjects, corpus.DISTINCT_SUBJECTS_SQL),
    "corpus_count": (corpus.corpus_count, corpus.CORPUS_COUNT_SQL),
    "corpus_preview": (corpus.corpus_preview, corpus.CORPUS_PREVIEW_SQL),
    "train_test_split": (corpus.train_test_split, corpus.TRAIN_TEST_SPLIT_SQL),
    "subject_label_counts": (corpus.subject_label_counts, corpus.SUBJECT_LABEL_COUNTS_SQL),
    "corpus_profile": (corpus.corpus_profile, corpus.CORPUS_PROFILE_SQL),
    "token_length_by_label": (corpus.token_length_by_label, corpus.TOKEN_LENGTH_BY_LABEL_SQL),
    "class_term_stats": (corpus.class_term_stats, corpus.CLASS_TERM_STATS_SQL),
    "term_lift": (corpus.term_lift, corpus.TERM_LIFT_SQL),
    "reprint_groups": (corpus.reprint_groups, corpus.REPRINT_GROUPS_SQL),
    "tokenize": (text.tokenize, text.TOKENIZE_SQL),
    "remove_stop_words": (text.remove_stop_words, text.REMOVE_STOP_WORDS_SQL),
    "token_counts": (text.token_counts, text.TOKEN_COUNTS_SQL),
    "preprocess": (text.preprocess, text.PREPROCESS_SQL),
    "strip_urls": (text.strip_urls, text.STRIP_URLS_SQL),
    "strip_punctuation": (text.strip_punctuation, text.STRIP_PUNCTUATION_SQL),
    "clean_text": (text.clean_text, text.CLEAN_TEXT_SQL),
    "clean_then_tokenize": (text.clean_then_tokenize, text.CLEAN_THEN_TOKENIZE_SQL),
    "vocabulary": (features.vocabulary, features.VOCABULARY_SQL),
    "vocabulary_title": (features.vocabulary_title, features.VOCABULARY_TITLE_SQL),
    "vocabulary_large": (features.vocabulary_large, features.VOCABULARY_LARGE_SQL),
    "idf_weights": (features.idf_weights, features.IDF_WEIGHTS_SQL),
    "subject_index": (features.subject_index, features.SUBJECT_INDEX_SQL),
    "term_frequency": (features.term_frequency, features.TERM_FREQUENCY_SQL),
    "tfidf_text": (features.tfidf_text, features.TFIDF_TEXT_SQL),
    "tfidf_title": (features.tfidf_title, features.TFIDF_TITLE_SQL),
    "featurize_articles": (features.featurize_articles, features.FEATURIZE_ARTICLES_SQL),
    "assemble_text": (features.assemble_text, features.ASSEMBLE_TEXT_SQL),
    "assemble_title": (features.assemble_title, features.ASSEMBLE_TITLE_SQL),
    "assemble_subject": (features.assemble_subject, features.ASSEMBLE_SUBJECT_SQL),
    "nb_simple": (models.nb_simple, models.NB_SIMPLE_SQL),
    "nb_with_title": (models.nb_with_title, models.NB_WITH_TITLE_SQL),
    "nb_with_subject": (models.nb_with_subject, models.NB_WITH_SUBJECT_SQL),
    "accuracy": (models.accuracy, models.ACCURACY_SQL),
    "batch_score": (models.batch_score, models.BATCH_SCORE_SQL),
    "nb_parameters": (models.nb_parameters, models.NB_PARAMETERS_SQL),
    "nb_confusion_matrix": (models.nb_confusion_matrix, models.NB_CONFUSION_MATRIX_SQL),
    "nb_accuracy_by_subject": (models.nb_accuracy_by_subject, models.NB_ACCURACY_BY_SUBJECT_SQL),
    "model_roundtrip": (models.model_roundtrip, models.MODEL_ROUNDTRIP_SQL),
    "score_corpus_batch": (models.score_corpus_batch, models.SCORE_CORPUS_BATCH_SQL),
    "calibration_by_decile": (models.calibration_by_decile, models.CALIBRATION_BY_DECILE_SQL),
    "request_dedup": (requests.request_dedup, requests.REQUEST_DEDUP_SQL),
    "request_articles": (requests.request_articles, requests.REQUEST_ARTICLES_SQL),
    "request_union": (requests.request_union, requests.REQUEST_UNION_SQL),
    "request_filter": (requests.request_filter, requests.REQUEST_FILTER_SQL),
    "request_validation": (requests.request_validation, requests.REQUEST_VALIDATION_SQL),
    "request_routing": (requests.request_routing, requests.REQUEST_ROUTING_SQL),
    "reject_reason_counts": (requests.reject_reason_counts, requests.REJECT_REASON_COUNTS_SQL),
    "request_outcomes_by_day": (requests.request_outcomes_by_day, requests.REQUEST_OUTCOMES_BY_DAY_SQL),
    "viral_request_texts": (requests.viral_request_texts, requests.VIRAL_REQUEST_TEXTS_SQL),
    "explain_request_verdicts": (requests.explain_request_verdicts, requests.EXPLAIN_REQUEST_VERDICTS_SQL),
    "train_on_cleaned_text": (models.train_on_cleaned_text, models.TRAIN_ON_CLEANED_TEXT_SQL),
    "train_with_phrases": (phrases.train_with_phrases, phrases.TRAIN_WITH_PHRASES_SQL),
    "choose_flag_threshold": (selection.choose_flag_threshold, selection.CHOOSE_FLAG_THRESHOLD_SQL),
    "temporal_backtest": (models.temporal_backtest, models.TEMPORAL_BACKTEST_SQL),
    "request_background": (requests.request_background, requests.REQUEST_BACKGROUND_SQL),
    "subject_drift": (requests.subject_drift, requests.SUBJECT_DRIFT_SQL),
    "account_repost_share": (feed.account_repost_share, feed.ACCOUNT_REPOST_SHARE_SQL),
    "feed_flag_rate_by_hour": (feed.feed_flag_rate_by_hour, feed.FEED_FLAG_RATE_BY_HOUR_SQL),
    "repost_cascades": (feed.repost_cascades, feed.REPOST_CASCADES_SQL),
    "keyword_match_counts": (feed.keyword_match_counts, feed.KEYWORD_MATCH_COUNTS_SQL),
    "top_matched_accounts": (feed.top_matched_accounts, feed.TOP_MATCHED_ACCOUNTS_SQL),
    "top_flagged_accounts": (feed.top_flagged_accounts, feed.TOP_FLAGGED_ACCOUNTS_SQL),
    "stream_keyword_filter": (streams.stream_keyword_filter, streams.STREAM_KEYWORD_FILTER_SQL),
    "stream_keyword_forward": (streams.stream_keyword_forward, streams.STREAM_KEYWORD_FORWARD_SQL),
    "stream_topic_records": (streams.stream_topic_records, streams.STREAM_TOPIC_RECORDS_SQL),
    "stream_score": (streams.stream_score, streams.STREAM_SCORE_SQL),
    "stream_score_statuses": (streams.stream_score_statuses, streams.STREAM_SCORE_STATUSES_SQL),
    "stream_flag_rate_by_hour": (streams.stream_flag_rate_by_hour, streams.STREAM_FLAG_RATE_BY_HOUR_SQL),
    "stream_account_alerts": (streams.stream_account_alerts, streams.STREAM_ACCOUNT_ALERTS_SQL),
    "stream_repost_verdicts": (streams.stream_repost_verdicts, streams.STREAM_REPOST_VERDICTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, duckdb_with_tables(base)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, tables, name):
    base, con = tables
    job, sql = JOBS[name]
    cols, got = rows_of_spark(job(spark, base))
    ref_cols, want = rows_of_duckdb(con, sql)
    assert cols == ref_cols
    assert diff(got, want) == []
