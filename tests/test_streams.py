"""Check that streaming jobs match batch results after a crash between writing and committing a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException

from fakesift import cli
from fakesift.plans.catalog import Catalog
from fakesift.plans.preprocessing import KeyStatistics, fit_preprocessor
from fakesift.plans.scoring import Scorer
from fakesift.queries import features_sql, ingestion_sql, streams, streams_sql
from fakesift.sources import file_streams
from fakesift.streaming.edits import EditEvidence, EditVerdicts, PhotoReadiness
from fakesift.streaming.exports import EncoderUpdate, ExportIngest
from fakesift.streaming.monitoring import HourlyQuality, RunMonitor
from tests import odd_market
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.verdicts import (
    compute_fused_features,
    compute_head_logits,
    logit_to_prediction,
)

TABLES = odd_market.make_tables()


@pytest.fixture(scope="module")
def statistics(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("statistics"))
    KeyStatistics.fit(Catalog(spark, odd_dir).listings("train"), path)
    return path


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path):
    def run(job_cls, source_tables, *state):
        class CrashingJob(job_cls):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise RuntimeError("stopped before the progress was saved")

        def write_input(part):
            for name in source_tables:
                odd_market.write_table(
                    name, TABLES[name][part::3], tmp_path / name / f"{part}.parquet"
                )

        catalog = Catalog(
            spark, odd_dir, **{name: str(tmp_path / name) for name in source_tables}
        )
        job_args = (catalog, str(tmp_path / "job"), *state)
        write_input(0)
        job_cls(*job_args).catch_up()
        write_input(1)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            CrashingJob(*job_args).catch_up()
        write_input(2)
        return job_cls(*job_args).catch_up()

    return run


def test_export_ingest(run_with_a_crash, odd_dir):
    assert_matches_sql(
        run_with_a_crash(ExportIngest, ["listing_files"]),
        streams_sql.INGESTED_FILES,
        odd_dir,
    )


def test_encoder_update(run_with_a_crash, odd_dir, statistics):
    result_df = run_with_a_crash(EncoderUpdate, ["listing_files"], statistics)
    assert_matches_sql(result_df, streams_sql.UPDATED_ENCODINGS, odd_dir)


def test_edit_evidence(run_with_a_crash, odd_dir, statistics):
    result_df = run_with_a_crash(EditEvidence, ["listing_updates"], statistics)
    assert_matches_sql(result_df, streams_sql.EDIT_EVIDENCE, odd_dir)


def test_photo_readiness(run_with_a_crash, odd_dir):
    result_df = run_with_a_crash(PhotoReadiness, ["listing_updates", "image_files"])
    assert_matches_sql(result_df, streams_sql.PHOTO_READINESS, odd_dir)


def test_run_monitor(run_with_a_crash, odd_dir):
    assert_matches_sql(
        run_with_a_crash(RunMonitor, ["batch_metrics"]),
        streams_sql.RUN_STATUSES,
        odd_dir,
    )


def test_hourly_quality(run_with_a_crash, odd_dir):
    assert_matches_sql(
        run_with_a_crash(HourlyQuality, ["run_predictions"]),
        streams_sql.HOURLY_QUALITY,
        odd_dir,
    )


def expected_latest_predictions(data_dir: str) -> list[dict]:
    latest_sql = "(SELECT DISTINCT ON (id) * FROM listing_updates ORDER BY id, updated_at DESC, update_id DESC)"
    frozen_median_sql = f"""(
        SELECT * REPLACE (price_discounted / nullif(frozen + 1, 0) AS price_vs_cat_median)
        FROM ({features_sql.derived_features_sql(latest_sql)})
        LEFT JOIN (SELECT category, median(price_discounted) AS frozen FROM training GROUP BY 1) USING (category))"""
    feature_table_sql = features_sql.feature_table(
        features_sql.FILTERED_TRAIN, frozen_median_sql, ""
    )
    logits = compute_head_logits(
        data_dir,
        compute_fused_features(data_dir, feature_table_sql, latest_sql, "test"),
    )
    versions = run_sql(f"SELECT id, update_id FROM {latest_sql}", data_dir).to_pylist()
    return [
        {**version, **logit_to_prediction(logits[version["id"]])}
        for version in versions
    ]


def test_edit_scoring_uses_latest_version_and_training_medians(
    spark, run_with_a_crash, odd_dir, tmp_path
):
    catalog = Catalog(spark, odd_dir)
    state_path = f"{tmp_path}/state"
    fit_preprocessor(catalog, state_path)
    result_df = run_with_a_crash(
        EditVerdicts, ["listing_updates"], Scorer.from_head(catalog, state_path)
    )
    assert_same_rows(collect_rows(result_df), expected_latest_predictions(odd_dir))


def test_edit_scoring_on_sample_tables(spark, small_dir):
    assert_same_rows(
        collect_rows(streams.stream_score_updates(spark, small_dir)),
        expected_latest_predictions(small_dir),
    )


def test_cli_ingests_new_files_incrementally(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    for part in (0, 1):
        for export in TABLES["listing_files"][part::2]:
            (input_dir / export["file_name"]).write_bytes(export["csv_text"].encode())
        cli.main(
            [
                "stream",
                "exports",
                f"--exports={input_dir}",
                f"--folder={job_dir}",
                f"--compact-into={job_dir}{part}",
            ]
        )
    compacted_job = ExportIngest(Catalog(spark, exports=str(input_dir)), f"{job_dir}1")
    assert_matches_sql(compacted_job.result(), streams_sql.INGESTED_FILES, odd_dir)
    job = ExportIngest(Catalog(spark, exports=str(input_dir)), job_dir)
    assert_matches_sql(job.listings.read(), ingestion_sql.ACCEPTED_RECORDS, odd_dir)
    assert_matches_sql(job.result(), streams_sql.INGESTED_FILES, odd_dir)


def test_backlog_is_processed_in_bounded_batches_with_rocksdb_state(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_streams, "BYTES_PER_CORE", 1)
    for part in range(3):
        odd_market.write_table(
            "run_predictions",
            TABLES["run_predictions"][part::3],
            tmp_path / f"in/{part}.parquet",
        )
    job = HourlyQuality(
        Catalog(spark, run_predictions=f"{tmp_path}/in"), f"{tmp_path}/job"
    )
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert all(
        "rocksdbGetCount" in operator.customMetrics
        for operator in query.lastProgress.stateOperators
    )
    assert_matches_sql(job.result(), streams_sql.HOURLY_QUALITY, odd_dir)
