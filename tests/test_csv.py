import csv
import io
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from fakesift.operators.validation import accepted_rows, outcome_counts, validate
from fakesift.plans.catalog import Catalog
from fakesift.plans.ingestion import ListingTable, RollingScaler, ingest_exports
from fakesift.queries import ingestion_sql
from fakesift.schema import LISTING_TYPES
from fakesift.sources import csv_files
from fakesift.sources.csv_files import NULL_MARKERS, write_csv
from fakesift.sources.frames import create_small_df
from tests import odd_market
from tests.comparing import assert_matches_sql

EXPORTS = odd_market.make_tables()["listing_files"]


@pytest.fixture
def export_folder(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for export in EXPORTS:
        (folder / export["file_name"]).write_bytes(export["csv_text"].encode())
    return str(folder)


def test_parsed_fields_match_stdlib_csv_reader(spark, odd_dir):
    expected = Counter()
    for export in EXPORTS:
        reader = csv.reader(
            io.StringIO(export["csv_text"].removeprefix("\ufeff"), newline="")
        )
        for fields in [row for row in reader if row][1:]:
            expected[
                export["file_name"],
                *[None if field in NULL_MARKERS else field for field in fields],
            ] += 1
    records = Catalog(spark, odd_dir).exports().filter("fields IS NOT NULL").collect()
    assert Counter((record.file_name, *record.fields) for record in records) == expected


def test_parses_multiline_quoted_fields(spark, tmp_path):
    texts = ['a,"b"\r\n\n' * 2000, "plain", "\n", 'x\n"']
    with open(tmp_path / "long.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ("id", "first", "second"),
                *[(n, text, text) for n, text in enumerate(texts)],
            ]
        )
    records = (
        csv_files.read_csv_records(spark, str(tmp_path), ["id", "first", "second"])
        .dropna()
        .collect()
    )
    assert sorted(record.fields for record in records) == [
        [str(n), text, text] for n, text in enumerate(texts)
    ]


def test_unescaped_quote_drops_no_records_from_folder_or_table(spark, tmp_path):
    rows = [
        [str(i), 'tv 32" led' if i in (2, 50, 70) else "plain", "x"] for i in range(100)
    ]
    text = "".join(",".join(row) + "\n" for row in [["id", "name", "note"], *rows])
    (tmp_path / "stray.csv").write_text(text)
    folder_df = csv_files.read_csv_records(spark, str(tmp_path), ["id", "name", "note"])
    table_df = csv_files.parse_csv_records(
        create_small_df(spark, [("a", text)], "file_name string, csv_text string")
    )
    for records_df in (folder_df, table_df):
        assert sorted(
            record.fields for record in records_df.dropna().collect()
        ) == sorted(rows)


def test_folder_source_matches_table_source(spark, odd_dir, export_folder):
    validated_df = validate(Catalog(spark, exports=export_folder).exports())
    assert_matches_sql(
        accepted_rows(validated_df), ingestion_sql.ACCEPTED_RECORDS, odd_dir
    )
    assert_matches_sql(
        outcome_counts(validated_df), ingestion_sql.RECORD_OUTCOMES, odd_dir
    )


def test_reingestion_overwrites_table_and_quarantine(spark, odd_dir, tmp_path):
    records_df = Catalog(spark, odd_dir).exports()
    ingest_exports(records_df, str(tmp_path))
    listings_df = ingest_exports(records_df, str(tmp_path))
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert (
        listings_df.count() + len(quarantined_rows)
        == records_df.filter("record IS NOT NULL").count()
    )
    assert {row.reason for row in quarantined_rows} == {
        "field_count",
        "missing_key",
        "bad_number",
        "bad_label",
    }


def test_listings_round_trip_through_csv(spark, odd_dir, tmp_path):
    path = f"{tmp_path}/train.csv"
    write_csv(Catalog(spark, odd_dir).listings("train"), path)
    listings_df = Catalog(spark, train_listings=path).listings("train")
    assert dict(listings_df.dtypes) == LISTING_TYPES
    assert_matches_sql(listings_df, ingestion_sql.EXPORTED_LISTINGS, odd_dir)


def test_resolves_listing_columns_by_header_ignoring_order_and_case(spark, tmp_path):
    path = tmp_path / "listings.csv"
    path.write_bytes(
        b'\xef\xbb\xbfGmvTotal90,ItemID,id,CommercialTypeName4\r\nNA,7,1,"a\r\nb"\r\n2.5,8.0,2,3.0\r\n'
    )
    rows = Catalog(spark, test_listings=str(path)).listings("test").collect()
    assert [row.asDict() for row in rows] == [
        {"gmv_total90": None, "item_id": 7, "id": 1, "commercial_type_name4": "a\r\nb"},
        {"gmv_total90": 2.5, "item_id": 8, "id": 2, "commercial_type_name4": "3.0"},
    ]


def test_invalid_record_in_listing_file_fails_job(spark, tmp_path):
    path = tmp_path / "listings.csv"
    path.write_text("id,item_id,price_discounted\n1,7,cheap\n")
    with pytest.raises(PySparkException, match="bad_number.*listings.csv"):
        Catalog(spark, test_listings=str(path)).listings("test").select("id").collect()


def test_incremental_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    catalog = Catalog(spark, odd_dir)
    ListingTable(spark, f"{tmp_path}/table").load(catalog.listings("test"))
    for predicate in (
        "updated_at >= '2025-03-01'",
        "updated_at < '2025-03-01'",
        "update_id < 500",
    ):
        ListingTable(spark, f"{tmp_path}/table").merge(
            catalog.table("listing_updates").filter(predicate)
        )
    merged = ListingTable(spark, f"{tmp_path}/table")
    for table in (merged, merged.compact(f"{tmp_path}/compacted")):
        assert_matches_sql(table.read(), ingestion_sql.CURRENT_LISTINGS, odd_dir)


def test_scaler_merges_each_file_only_once(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, odd_dir)
    scaler = RollingScaler(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        scaler.refresh(catalog.exports())
    scaler.start(catalog.listings("train"))
    scaler.refresh(catalog.exports().filter("file_name > 'export 5'"))
    scaler.refresh(catalog.exports())
    expected_sql = f"SELECT measure, n_before + n_added AS n, mean, scale FROM ({ingestion_sql.REFRESHED_STATISTICS})"
    assert_matches_sql(
        scaler.refresh(catalog.exports()).to_frame(spark), expected_sql, odd_dir
    )
    with pytest.raises(FileExistsError):
        scaler.start(catalog.listings("train"))
