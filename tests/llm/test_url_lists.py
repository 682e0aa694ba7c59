import random
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from waitmart.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    with_block_status,
    build_validity_intervals,
)

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"


def day(day_of_month: int | None) -> date | None:
    return day_of_month and date(2025, 1, day_of_month)


def make_timestamp(day_of_month: int, seconds: int = 0) -> datetime:
    return datetime(2025, 1, day_of_month, tzinfo=UTC) + timedelta(seconds=seconds)


def entries(spark, *rows):
    return table(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def collect_block_decisions(
    spark, entries_df, *captures, column: str = "blocked"
) -> list:
    captures_df = table(
        spark, [(n, *capture) for n, capture in enumerate(captures)], CAPTURES_SCHEMA
    )
    return [
        value
        for _, value in collect_sorted_rows(
            with_block_status(captures_df, entries_df), "id", column
        )
    ]


def test_entry_is_valid_until_superseded_or_expired(spark):
    history_df = entries(
        spark,
        ("l", "a.test", "block", 1, None),
        ("l", "HTTP://A.test./", "remove", 5, None),
        ("l", "a.test", "block", 7, 9),
        ("l", "a.test", "block", 7, 8),
        ("l", "a.test", "allow", 7, None),
        ("l", "a.test", "allow", 12, 30),
        ("l", "a.test", "block", 20, None),
        (None, "a.test", "block", 2, None),
        ("l", "b.test", "block", 3, 3),
        ("l", None, "block", 1, None),
        ("l", "c.test", "ban", 1, None),
        ("l", "c.test", None, 1, None),
        ("l", "c.test", "block", None, None),
    )
    assert collect_sorted_rows(
        build_validity_intervals(history_df),
        "list_name",
        "valid_from",
        "valid_to",
        "action",
    ) == [
        (None, day(2), None, "block"),
        ("l", day(1), day(5), "block"),
        ("l", day(7), day(9), "block"),
        ("l", day(12), day(20), "allow"),
        ("l", day(20), None, "block"),
    ]
    assert build_validity_intervals(history_df.drop("expires_on")).count() == 6


def test_day_boundaries_use_utc(spark, configured):
    configured({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        make_timestamp(5, -1),
        make_timestamp(5),
        make_timestamp(9, -1),
        make_timestamp(9),
        None,
    ]
    entries_df = entries(spark, ("l", "a.test", "block", 5, 9))
    actual = collect_block_decisions(
        spark, entries_df, *(("http://a.test", timestamp) for timestamp in timestamps)
    )
    assert actual == [False, True, True, False, False]


def test_patterns_match_subdomains_and_subpaths_only(spark):
    entries_df = entries(
        spark, *(("l", p, "block", 1, None) for p in ("a.test", "b.test/x", "[::1]"))
    )
    matching_urls = [
        "https://user:pw@WWW.A.TEST.:8080/p?q#f",
        "a.test",
        " //a.test?x",
        "http://b.test//x/",
        "http://m.b.test/x/y",
        "http://b.test/x?y",
        "http://[::1]:80/",
        f"http://{'w.' * 20_000}b.test/x{'/y' * 200_000}",
    ]
    non_matching_urls = [
        "http://aa.test",
        "http://a.test.example/",
        "http://b.test/xy",
        "http://b.test/X",
        "http://c.test/a.test",
        "http://a.test@c.test/",
        "http://c.test/?@a.test",
        "",
        None,
    ]
    actual = collect_block_decisions(
        spark,
        entries_df,
        *((url, make_timestamp(2)) for url in matching_urls + non_matching_urls),
    )
    assert actual == [True] * len(matching_urls) + [False] * len(non_matching_urls)


def test_most_specific_entry_takes_precedence_and_block_wins_ties(spark):
    entries_df = entries(
        spark,
        ("wide", "a.test", "block", 1, None),
        ("folder", "a.test/ok", "allow", 1, None),
        ("host", "w.a.test", "block", 1, None),
        ("friends", "w.a.test", "allow", 1, None),
        ("later", "w.a.test", "block", 1, None),
    )
    captures = [
        (url, make_timestamp(2))
        for url in ("a.test/no", "a.test/ok/1", "w.a.test/ok/1")
    ]
    assert collect_block_decisions(
        spark, entries_df, *captures, column="list_name"
    ) == ["wide", "folder", "host"]


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a.test", make_timestamp(2))] * 2 + [
        (1, "b.test", make_timestamp(2))
    ] * 2
    captures_df = with_conflicting_columns(
        table(spark, rows, CAPTURES_SCHEMA)
    ).selectExpr("*", "1 AS action")
    entries_df = entries(spark, ("l", "a.test", "block", 1, None))
    assert collect_sorted_rows(
        with_block_status(captures_df, entries_df), "id", "host", "action"
    ) == [
        *[(None, "mine", "block")] * 2,
        *[(1, "mine", None)] * 2,
    ]
    assert collect_sorted_rows(
        drop_blocked(captures_df, entries_df)
    ) == collect_sorted_rows(captures_df.filter("id = 1"))


def test_handles_empty_entries_or_captures(spark):
    assert collect_block_decisions(
        spark, entries(spark), ("a.test", make_timestamp(1))
    ) == [False]
    assert (
        collect_block_decisions(
            spark, entries(spark, ("l", "a.test", "block", 1, None))
        )
        == []
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_block_decisions_match_replay_of_list_history(spark):
    rng = random.Random(3)
    hosts = ["hot.test"] * 4 + ["w.hot.test", "v.w.hot.test", "b.test"]
    paths = ["", "/x", "/x/y"]
    history = [
        (
            rng.choice("lm"),
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            rng.randint(1, 28),
            rng.choice([None, rng.randint(1, 28)]),
        )
        for _ in range(120)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(1, 28)) for _ in range(900)
    ]

    def get_expected_action(host: str, path: str, fetch_day: int) -> str | None:
        state = {}
        for name, domain, path_prefix, action, listed_day, expiry_day in sorted(
            history,
            key=lambda entry: (entry[4], ACTIONS.index(entry[3]), entry[5] or 99),
        ):
            if (
                listed_day <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and path.startswith(path_prefix)
            ):
                state[name, domain, path_prefix] = (
                    action if fetch_day < (expiry_day or 99) else "remove"
                )
        active_entries = [
            (len(d), len(p), action)
            for (_, d, p), action in state.items()
            if action != "remove"
        ]
        return max(active_entries)[2] if active_entries else None

    entries_df = entries(
        spark, *((name, host + path, *rest) for name, host, path, *rest in history)
    )
    captures = [
        (f"http://{host}{path}/page", make_timestamp(fetch_day))
        for host, path, fetch_day in fetches
    ]
    assert collect_block_decisions(spark, entries_df, *captures, column="action") == [
        get_expected_action(*fetch) for fetch in fetches
    ]
