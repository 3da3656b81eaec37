"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from fakesift.queries import (
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    photos_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    ingestion.ingest_listing_csv: ingestion_sql.ACCEPTED_RECORDS,
    ingestion.csv_reject_report: ingestion_sql.RECORD_OUTCOMES,
    ingestion.infer_csv_types: ingestion_sql.INFERRED_TYPES,
    ingestion.export_listings_csv: ingestion_sql.EXPORTED_LISTINGS,
    ingestion.column_type_profile: ingestion_sql.STORAGE_TYPES,
    ingestion.narrow_numeric_columns: ingestion_sql.NARROWED_NUMBERS,
    ingestion.upsert_listing_updates: ingestion_sql.CURRENT_LISTINGS,
    ingestion.refresh_scaler_state: ingestion_sql.REFRESHED_STATISTICS,
    text.normalize_brands: text_sql.NORMALIZED_BRANDS,
    text.strip_description_markup: text_sql.PLAIN_DESCRIPTIONS,
    text.remove_stop_words: text_sql.WORDS_WITHOUT_STOP_WORDS,
    text.corpus_lemma_table: text_sql.CORPUS_LEMMAS,
    text.build_word_parses: text_sql.PARSES_BY_SUFFIX,
    text.clean_listing_text: text_sql.CLEANED_TEXTS,
    text.keyword_flags: text_sql.KEYWORD_FLAGS,
    text.brand_name_match: text_sql.BRAND_MATCHES,
    text.lookalike_brands: text_sql.LOOKALIKE_BRANDS,
    text.model_input_text: text_sql.MODEL_TEXTS,
    text.tokenize_listings: text_sql.TOKEN_SEQUENCES,
    text.truncation_report: text_sql.TRUNCATION_BY_CATEGORY,
    text.text_vectors: text_sql.TEXT_VECTORS,
    text.text_tfidf: text_sql.TFIDF_WEIGHTS,
    features.fill_missing_values: features_sql.FILLED_LISTINGS,
    features.presence_flags: features_sql.PRESENCE_FLAGS,
    features.price_vs_category_median: features_sql.PRICE_RATIOS,
    features.derive_features: features_sql.RISK_FEATURES,
    features.fit_scaler: features_sql.SCALER_STATISTICS,
    features.standardize_test_measures: features_sql.STANDARDIZED_MEASURES,
    features.fit_target_encoder: features_sql.TARGET_ENCODINGS,
    features.target_encode_test: features_sql.ENCODED_TEST_LISTINGS,
    features.preprocess_train: features_sql.TRAIN_FEATURES,
    features.preprocess_test: features_sql.TEST_FEATURES,
    features.preprocess_csv_files: features_sql.EXPORT_FEATURES,
    features.tabular_vectors: features_sql.TABULAR_VECTORS,
    features.preprocessing_row_counts: photos_sql.PHOTO_FILTER_ROW_COUNTS,
    quality.decide_classes: quality_sql.PREDICTED_CLASSES,
    quality.classification_metrics: quality_sql.CLASSIFICATION_SCORES,
    quality.run_log_loss: quality_sql.LOG_LOSSES,
    quality.calibration_error: quality_sql.CALIBRATION_BINS,
    quality.batch_averaged_metrics: quality_sql.BATCH_AVERAGES,
    quality.threshold_sweep: quality_sql.THRESHOLD_SCORES,
    quality.ranking_quality: quality_sql.RANKING_SCORES,
    quality.metrics_by_category: quality_sql.ERRORS_BY_CATEGORY,
    runs.running_metric_means: runs_sql.RUNNING_MEANS,
    runs.epoch_results_table: runs_sql.EPOCH_RESULTS,
    runs.latest_epoch_metrics: runs_sql.LATEST_EPOCHS,
    runs.improved_epochs: runs_sql.EPOCH_IMPROVEMENTS,
    runs.early_stop_epochs: runs_sql.EARLY_STOPS,
    runs.top_checkpoints: runs_sql.BEST_CHECKPOINTS,
    runs.settings_leaderboard: runs_sql.HYPERPARAMETER_RANKING,
    streams.stream_csv_ingest: streams_sql.INGESTED_FILES,
    streams.stream_target_encoder: streams_sql.UPDATED_ENCODINGS,
    streams.stream_listing_evidence: streams_sql.EDIT_EVIDENCE,
    streams.stream_image_readiness: streams_sql.PHOTO_READINESS,
    streams.stream_run_monitor: streams_sql.RUN_STATUSES,
    streams.stream_hourly_model_quality: streams_sql.HOURLY_QUALITY,
}

# Queries that switch execution strategy for large tables or skewed keys.
SIZE_DEPENDENT_QUERIES = [
    text.clean_listing_text,
    text.text_tfidf,
    text.lookalike_brands,
    features.price_vs_category_median,
    features.target_encode_test,
    features.preprocess_csv_files,
    quality.ranking_quality,
    quality.metrics_by_category,
    runs.running_metric_means,
    runs.improved_epochs,
    streams.stream_image_readiness,
    streams.stream_run_monitor,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), REFERENCE_SQL_BY_QUERY[query], sample_dir
    )


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL_BY_QUERY[query], odd_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_strategies(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL_BY_QUERY[query], odd_dir)
