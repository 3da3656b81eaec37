import pytest

from fakesift import cli
from fakesift.queries import ingestion_sql, quality_sql
from tests.comparing import assert_matches_sql


def test_ingest_writes_accepted_records(spark, odd_dir, tmp_path):
    cli.main(["ingest", "--data", odd_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/listings"),
        ingestion_sql.ACCEPTED_RECORDS,
        odd_dir,
    )


def test_runs_predefined_query_by_name(spark, odd_dir, tmp_path):
    cli.main(
        ["query", "quality.run_log_loss", "--data", odd_dir, "--output", str(tmp_path)]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), quality_sql.LOG_LOSSES, odd_dir
    )


@pytest.mark.usefixtures("spark")
def test_reports_missing_run_or_state_option(odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="--run or --state"):
        cli.main(["evaluate", "--data", odd_dir])
    with pytest.raises(SystemExit, match="evidence stream needs --state"):
        cli.main(["stream", "evidence", "--data", odd_dir, "--folder", str(tmp_path)])
