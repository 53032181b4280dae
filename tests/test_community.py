"""Test successor forks, renamed projects and open pull requests against hand-computed rows."""

import json

from ebbwatch.plans import community
from ebbwatch.schemas import FORK, PULL_REQUEST, PUSH
from tests.building import utc_datetime, event, write_capture
from tests.comparing import collect_rows

LONG_AGO = "2024-10-01T00:00:00Z"
RECENTLY = "2025-03-01T00:00:00Z"


def make_archive_event(
    event_type, repo_id, repo_name, created_at, event_id=None, **payload
):
    return (
        event_id,
        event_type,
        (repo_id, repo_name),
        None,
        created_at,
        json.dumps(payload),
        utc_datetime("2025-01-01"),
    )


def stored(event_id, event_type, repo_id, repo_name, created_at, **payload):
    event_json = event(
        event_id,
        event_type,
        time=created_at,
        repo={"id": repo_id, "name": repo_name},
        payload=payload,
    )
    return (event_id, event_type, repo_name, utc_datetime(created_at), event_json)


def capture(directory, watched_repos, archive_events, live_events=()):
    lines = [(repo_name,) for repo_name in watched_repos]
    return write_capture(
        directory,
        watchlist_lines=lines,
        archive_events=archive_events,
        stored_events=live_events,
    )


def test_finds_successor_forks_of_inactive_repos(spark, tmp_path):
    archive_events = [
        make_archive_event(FORK, 1, "up/lib", LONG_AGO, forkee={"id": 2}),
        make_archive_event(FORK, 2, "mid/lib", LONG_AGO, forkee={"id": 3}),
        make_archive_event(FORK, 1, "up/lib", LONG_AGO, forkee={"id": 4}),
        make_archive_event(PUSH, 3, "new/lib", RECENTLY, "100"),
        *[make_archive_event(PUSH, 4, "side/lib", RECENTLY)] * 3,
        make_archive_event(PUSH, 5, "live/only", LONG_AGO),
        make_archive_event(PUSH, 6, "made/anew", LONG_AGO),
        make_archive_event(PUSH, 7, "made/anew", RECENTLY),
        make_archive_event(PUSH, 8, "old/name", LONG_AGO),
        make_archive_event(PUSH, 8, "moved/on", RECENTLY),
        make_archive_event(PUSH, None, "no/id", LONG_AGO),
    ]
    live_events = [
        stored(100, PUSH, 3, "new/lib", RECENTLY),
        stored(101, PUSH, 3, "new/lib", "2025-03-09T00:00:00Z"),
        stored(102, PUSH, 5, "live/only", "2025-03-09T00:00:00Z"),
        stored(103, PUSH, 2, "mid/lib", "2025-03-10T00:00:00Z"),
    ]
    watched_repos = ["up/lib", "mid/lib", "live/only", "made/anew", "old/name", "no/id"]
    assert collect_rows(
        community.fork_successors(
            spark, capture(tmp_path, watched_repos, archive_events, live_events)
        )
    ) == [
        (None, "no/id", 0, None, None, None),
        (1, "up/lib", 2, 4, "side/lib", 3),
        (2, "mid/lib", 1, 3, "new/lib", 2),
    ]


def test_finds_successor_at_end_of_long_fork_chain(spark, tmp_path):
    fork_chain = [
        make_archive_event(FORK, n, f"link/{n}", LONG_AGO, forkee={"id": n + 1})
        for n in range(11)
    ]
    recent_pushes = [
        make_archive_event(PUSH, n, f"link/{n}", RECENTLY) for n in (4, 11, 11)
    ]
    data_dir = capture(
        tmp_path, ["link/0", "link/5", "link/10"], fork_chain + recent_pushes
    )
    assert collect_rows(community.fork_successors(spark, data_dir)) == [
        (n, f"link/{n}", fork_count, 11, "link/11", 2)
        for n, fork_count in [(0, 2), (5, 1), (10, 1)]
    ]


def test_repo_name_without_id_is_a_separate_project(spark, tmp_path):
    archive_events = [
        make_archive_event(PUSH, 1, "old/name", LONG_AGO),
        make_archive_event(PUSH, None, "old/name", LONG_AGO),
        make_archive_event(PUSH, 1, "new/name", RECENTLY),
        make_archive_event(PUSH, None, "no/id", RECENTLY),
        make_archive_event(PUSH, None, "not/watched", RECENTLY),
    ]
    data_dir = capture(tmp_path, ["old/name", "no/id"], archive_events)
    features_df = community.weekly_features_across_renames(spark, data_dir)
    assert collect_rows(features_df, "repo_name", "week_start", "push_count") == [
        ("new/name", utc_datetime("2024-09-30"), 2),
        ("new/name", utc_datetime("2025-02-24"), 1),
        ("no/id", utc_datetime("2025-02-24"), 1),
    ]


def test_pull_request_stays_open_until_final_close(spark, tmp_path):
    def make_pr_event(number, action, day, repo_name="acme/api"):
        created_at = f"2025-03-{day:02}T12:00:00Z"
        return make_archive_event(
            PULL_REQUEST, 1, repo_name, created_at, action=action, number=number
        )

    archive_events = [
        *[
            make_pr_event(number, "opened", 1)
            for number in (1, 1, 2, 3, 4, 5, "6", 7.0)
        ],
        make_pr_event(2, "closed", 1),
        make_pr_event(3, "closed", 2),
        make_pr_event(3, "reopened", 3),
        make_pr_event(5, "closed", 10),
        make_pr_event(8, "reopened", 2),
        make_pr_event(1, "opened", 1, "not/watched"),
    ]
    live_events = [
        stored(
            1,
            PULL_REQUEST,
            1,
            "acme/api",
            "2025-03-05T00:00:00Z",
            action="closed",
            number=4,
        ),
        stored(
            2,
            PULL_REQUEST,
            1,
            "acme/api",
            "2025-03-09T00:00:00Z",
            action="opened",
            number=9,
        ),
    ]
    backlog_df = community.pull_request_backlog(
        spark, capture(tmp_path, ["acme/api"], archive_events, live_events)
    )
    assert collect_rows(backlog_df) == [
        *[
            ("acme/api", number, utc_datetime("2025-03-01 12:00"), 8, 4)
            for number in (1, 3, 5)
        ],
        ("acme/api", 9, utc_datetime("2025-03-09"), 1, 4),
    ]
