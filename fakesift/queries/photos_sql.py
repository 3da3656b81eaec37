"""DuckDB reference SQL for the file-name queries in :mod:`fakesift.queries.photos`."""

_STEM = "IF(contains(ltrim(file_name, '.'), '.'), regexp_replace(file_name, '[.][^.]*$', ''), file_name)"


def _files(split: str) -> str:
    return (
        f"(SELECT file_name, {_STEM} AS stem FROM image_files WHERE folder = '{split}')"
    )


def photo_filter_sql(listings: str, split: str) -> str:
    """Build SQL that keeps ``listings`` with a photo in the ``split`` folder, or all rows if the folder is empty."""
    return f"""(
        SELECT * FROM {listings}
        WHERE item_id::VARCHAR IN (SELECT stem FROM {_files(split)}) OR NOT EXISTS {_files(split)})"""


def _audit_sql(split: str) -> str:
    listings = f"{split}_listings"
    return f"""
        SELECT '{split}' AS folder, rows_before, rows_before - rows_after AS rows_removed, * EXCLUDE (rows_before)
        FROM (SELECT
            (SELECT count(*) FROM {listings}) AS rows_before,
            (SELECT count(*) FROM {photo_filter_sql(listings, split)}) AS rows_after,
            (SELECT count(*) FROM {photo_filter_sql(listings, split)}
                WHERE item_id || '.png' NOT IN (SELECT file_name FROM {_files(split)})) AS kept_without_png,
            (SELECT count(*) FROM {_files(split)}) AS n_files,
            (SELECT count(*) FROM {_files(split)}
                WHERE stem NOT IN (SELECT item_id::VARCHAR FROM {listings})) AS orphan_files)"""


FILE_STEMS = f"""
    SELECT folder, stem, count(*) AS n_files, bool_or(file_name = stem || '.png') AS has_png
    FROM (SELECT folder, file_name, {_STEM} AS stem FROM image_files)
    GROUP BY folder, stem"""

LISTINGS_WITH_PHOTOS = (
    f"SELECT id, item_id, resolution FROM {photo_filter_sql('train_listings', 'train')}"
)

LISTINGS_WITHOUT_PHOTOS = f"""
    SELECT id, item_id, seller_id FROM test_listings
    WHERE id NOT IN (SELECT id FROM {photo_filter_sql("test_listings", "test")})"""

PHOTO_FILTER_AUDIT = f"{_audit_sql('train')} UNION ALL {_audit_sql('test')}"

PHOTO_FILTER_ROW_COUNTS = (
    f"SELECT * EXCLUDE (n_files, orphan_files) FROM ({PHOTO_FILTER_AUDIT})"
)

LISTING_PHOTO_FILES = """
    SELECT listings.folder, id, item_id, file_name IS NOT NULL AS has_file,
        octet_length(file_bytes) AS n_bytes, md5(file_bytes) AS file_md5
    FROM (SELECT 'train' AS folder, id, item_id FROM train_listings
          UNION ALL SELECT 'test', id, item_id FROM test_listings) AS listings
    LEFT JOIN image_files ON image_files.folder = listings.folder AND file_name = item_id || '.png'"""
