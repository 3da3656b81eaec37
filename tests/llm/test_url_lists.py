"""All sites, lists and credentials in these tests are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from fakesift.llm import url_lists
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import with_conflicting_columns

ENTRY_SCHEMA = "pattern string, list_name string, action string, effective_on date"
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def make_date(day_offset: int) -> date:
    return date(2024, 1, 1) + timedelta(day_offset)


def make_timestamp(day_offset: int, seconds: int = 0) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day_offset, seconds)


def get_blocked_flags(spark, entries, captures) -> list[bool]:
    captures_df = create_small_df(
        spark,
        [(page_id, *capture) for page_id, capture in enumerate(captures)],
        CAPTURE_SCHEMA,
    )
    rows_by_id = index_by_key(
        url_lists.flag_blocked_captures(
            captures_df, create_small_df(spark, entries, ENTRY_SCHEMA)
        ),
        "page_id",
    )
    return [rows_by_id[page_id]["blocked"] for page_id in range(len(captures))]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.test", "bad", "remove", make_date(0)),
        ("https://A.test./", "bad", "block", make_date(1)),
        ("a.test", "bad", "block", make_date(2)),
        ("a.test", "bad", "remove", make_date(5)),
        ("a.test", "bad", "remove", make_date(7)),
        ("a.test", "bad", "BLOCK", make_date(7)),
        ("a.test", None, "allow", make_date(3)),
        *[(None, "bad", "block", make_date(1)), ("/x", "bad", "block", make_date(1))],
        *[
            ("b.test", "bad", "block", None),
            ("b.test", "bad", "ponder", make_date(1)),
            ("b.test", "bad", None, make_date(1)),
        ],
    ]
    intervals = url_lists.build_validity_intervals(
        create_small_df(spark, entries, ENTRY_SCHEMA)
    )
    assert {tuple(row.values()) for row in collect_rows(intervals)} == {
        ("a.test", "bad", "block", make_date(1), make_date(5)),
        ("a.test", "bad", "block", make_date(7), None),
        ("a.test", None, "allow", make_date(3), None),
    }


def test_interval_start_is_inclusive_and_end_is_exclusive(spark):
    entries = [
        ("a.test", "bad", "block", make_date(1)),
        ("a.test", "bad", "remove", make_date(3)),
    ]
    timestamps = [
        make_timestamp(1, -1),
        make_timestamp(1),
        make_timestamp(3, -1),
        make_timestamp(3),
        None,
    ]
    assert get_blocked_flags(
        spark, entries, [("http://a.test/", ts) for ts in timestamps]
    ) == [False, True, True, False, False]


def test_most_specific_subdomain_and_path_segment_match_takes_precedence(spark):
    entries = [
        ("a.test", "bad", "block", make_date(0)),
        ("ok.a.test", "good", "allow", make_date(0)),
    ]
    entries += [
        ("ok.a.test/xy", "bad", "block", make_date(0)),
        ("[::1]", "bad", "block", make_date(0)),
    ]
    expected = {
        "HTTPS://user:pw@WWW.A.test.:8080/p?q#f": True,
        "a.test": True,
        "http://nota.test/": False,
        "http://a.test.other/": False,
        "http://b.test/?to=http://x@a.test/": False,
        "http://ok.a.test/x": False,
        "http://ok.a.test//x%79/z": True,
        "http://[::1]:80/%zz": True,
        "": False,
        None: False,
    }
    assert get_blocked_flags(
        spark, entries, [(url, make_timestamp(1)) for url in expected]
    ) == list(expected.values())


def test_urls_are_normalized_in_both_captures_and_lists(spark):
    normalized_by_url = {
        "http://bad.test/ok/../evil": "bad.test/evil",
        "http://bad.test/ok/a b/%2e%2E/../../x+y": "bad.test/x+y",
        "http://site.test/./adult/x": "site.test/adult/x",
        "http://site.test/%61dult/100%": "site.test/adult/100%",
        "http://bad.test\\@good.test/": "bad.test/@good.test",
        "http:/b%61d。te\tst/ok%2Fx": "bad.test/ok%2Fx",
        "http://xn--mnchen-3ya.test/": "xn--mnchen-3ya.test",
        "http://www.MÜNCHEN.test/": "www.xn--mnchen-3ya.test",
    }
    entries_df = create_small_df(
        spark,
        [(url, url, "block", make_date(0)) for url in normalized_by_url],
        ENTRY_SCHEMA,
    )
    assert {
        row["list_name"]: row["pattern"]
        for row in collect_rows(url_lists.build_validity_intervals(entries_df))
    } == normalized_by_url
    entries = [
        (pattern, "bad", "block", make_date(0))
        for pattern in ("bad.test", "site.test/adult", "münchen.test")
    ]
    entries += [("bad.test/ok", "good", "allow", make_date(0))]
    urls = [
        *normalized_by_url,
        "http://bad.test/evil/../ok/1",
        "http://site.test/adult/../news",
    ]
    assert (
        get_blocked_flags(spark, entries, [(url, make_timestamp(1)) for url in urls])
        == [True] * len(normalized_by_url) + [False] * 2
    )


def test_hot_host_with_long_history_matches_brute_force(spark, either_size):
    rng = random.Random(1)
    patterns = [
        "hot.test",
        "www.hot.test",
        "hot.test/a",
        "www.hot.test/a/b",
        "cold.test",
        "test",
    ]
    history = {
        (rng.choice(patterns), rng.choice("xy"), rng.randrange(60)): rng.choice(
            url_lists.ACTIONS
        )
        for _ in range(150)
    }
    urls = ["www.hot.test/a/b/c"] * 4 + [
        "hot.test/a",
        "hot.test/ab",
        "m.cold.test/a",
        "other.example/a",
    ]
    captures = [(rng.choice(urls), rng.randrange(70)) for _ in range(400)]

    def is_blocked(url: str, fetch_day: int) -> bool:
        host, _, path = url.partition("/")
        latest_actions = {
            key[:2]: history[key] for key in sorted(history) if key[2] <= fetch_day
        }
        matching_rules = [
            (domain.count("."), pattern.count("/"), action == "block")
            for (pattern, _), action in latest_actions.items()
            for domain, _, prefix in [pattern.partition("/")]
            if action != "remove" and f".{host}".endswith(f".{domain}")
            if not prefix or f"{path}/".startswith(f"{prefix}/")
        ]
        return bool(matching_rules) and max(matching_rules)[2]

    entries = [
        (pattern, list_name, action, make_date(day))
        for (pattern, list_name, day), action in history.items()
    ]
    actual = get_blocked_flags(
        spark,
        entries,
        [
            (f"http://{url}", make_timestamp(fetch_day, 9))
            for url, fetch_day in captures
        ],
    )
    assert actual == [is_blocked(*capture) for capture in captures]


def test_preserves_edge_case_rows_and_input_columns(spark):
    entries = create_small_df(
        spark, [("a.test", "bad", "block", make_date(0))], ENTRY_SCHEMA
    )
    long_url = "http://" + "x." * 5_000 + "a.test" + "/y" * 50_000
    rows = [(1, "http://a.test", make_timestamp(1))] * 2 + [
        (None, long_url, None),
        (None, None, None),
    ]
    captures = with_conflicting_columns(create_small_df(spark, rows, CAPTURE_SCHEMA))
    flagged = url_lists.flag_blocked_captures(captures, entries)
    assert (
        sorted((row["blocked"], row["key"]) for row in collect_rows(flagged))
        == [(False, "mine")] + [(True, "mine")] * 3
    )
    assert (
        flagged.columns[-6:] == list(url_lists.VERDICT_COLUMNS)
        and flagged.columns.count("host") == 1
    )
    assert url_lists.flag_blocked_captures(captures.limit(0), entries).count() == 0
    assert (
        url_lists.flag_blocked_captures(captures, entries.limit(0))
        .filter("NOT blocked")
        .count()
        == 4
    )
