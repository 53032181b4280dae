"""A small synthetic capture dense in edge cases. All data, including corrupt rows, is made up."""

import json
import random
from datetime import timedelta

from ebbwatch.schemas import COMMENT, FORK, ISSUE, PUSH, RELEASE, STAR, TRACKED_TYPES
from tests.building import utc_datetime, event, make_page

_MISSING = object()

_REPO_NAMES = ["acme/api"] * 6 + [
    "acme/web",
    "Acme/API",
    " acme/api",
    "ünï/\U0001f600",
    "ünï/\uff21",
]
_REPO_NAMES += ["ÜNÏ/\uff21", "other/repo", "two words/x", "", None]
_WATCHLIST = [
    "acme/api",
    "acme/api\r",
    " \tacme/web\u00a0",
    "",
    "\u3000",
    "ünï/\U0001f600",
]
_WATCHLIST += [
    "\u2003ünï/\uff21\u0085",
    "ACME/api",
    "two words/x",
    "never/seen",
    "gone/quiet",
]
_WATCHLIST += ["only/stars", "came/late", "gone/suddenly"]
_EVENT_TYPES = [
    *TRACKED_TYPES,
    *[PUSH, ISSUE, COMMENT] * 2,
    RELEASE,
    "pushevent",
    "PushEvent ",
    None,
]
_LOGINS = ["ann", "Ann", "bob", "tidy[bot]", "", "zoë", None]
_EDGE_CASE_IDS = [
    "007",
    "+7",
    " 7 ",
    "-3",
    "9223372036854775807",
    "9223372036854775808",
    "7.0",
    "",
    "x",
]
_EDGE_CASE_TIMESTAMPS = [
    "2025-03-10T00:00:00Z",
    "2025-03-09T23:59:59.999999Z",
    "2025-03-07T00:00:00Z",
    "2025-03-09T00:00:00",
    "2025-03-03T01:00:00+02:00",
    "2025-01-01T23:30:00-01:00",
    "2025-01-01T23:59:59Z",
    "2025-02-30T00:00:00Z",
    "12:30:00",
    "2025",
    "",
    None,
]
_NON_EVENT_LINES = [
    "",
    " \t",
    "null",
    "17",
    '"ping"',
    "[1,2]",
    f"[{event(1)}]",
    "{'id': 1}",
    "timed out",
]
_NON_EVENT_LINES += [
    event(2)[:-1],
    event(3) + event(4),
    event(5) + " x",
    json.dumps(event(6)),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    dump_names = ["2025-03-03-0.json.gz", "2025-03-03-1.json.gz", "2025-03-04-7.json"]
    stored_events = {
        event_id: _stored(rng, event_id) for event_id in rng.sample(range(1, 600), 120)
    }
    archive_events = [_random_archive_event(rng) for _ in range(500)]
    return {
        "archive_events": archive_events
        + _make_repo_histories()
        + _links()
        + _make_tied_events(),
        "archive_lines": [
            (rng.choice(dump_names), line) for line in _random_raw_lines(rng, 250)
        ],
        "watchlist_lines": [(line,) for line in _WATCHLIST],
        "api_pages": _random_api_pages(rng),
        "topic_messages": [
            (
                3 * n - 50,
                utc_datetime("2025-03-10")
                + timedelta(minutes=15 * n + rng.randint(-40, 40)),
                message,
            )
            for n, message in enumerate(
                [*_random_raw_lines(rng, 300), None, "the latest message is no event"]
            )
        ],
        "stored_events": list(stored_events.values()),
    }


def _random_event_id(rng):
    return (
        rng.choice([*_EDGE_CASE_IDS, None])
        if rng.random() < 0.15
        else str(rng.randint(1, 600))
    )


def _random_timestamp(rng, start_date, days):
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return f"{utc_datetime(start_date) + timedelta(hours=6 * rng.randrange(4 * days)):%Y-%m-%dT%H:%M:%S}Z"


def _random_payload(rng):
    number = rng.choice([*range(1, 12), "3", 2.0, 2**63, None])
    payload = {
        "action": rng.choice(["opened", "opened", "closed"]),
        "issue": {"number": number},
    }
    payload |= {"number": number}
    payload |= {
        "forkee": {"id": number},
        "body": 'a "{quoted}" \U0001f41b ],[ \\ line\nbreak',
    }
    return rng.choice(
        [payload] * 8 + [json.dumps(payload), "text", [1], {"issue": 5}, None]
    )


def _random_archive_event(rng):
    payload = json.dumps(_random_payload(rng), indent=rng.choice([None, 1]))
    return (
        _random_event_id(rng),
        rng.choice(_EVENT_TYPES),
        rng.choice(
            [(rng.choice([*range(5, 400), None]), rng.choice(_REPO_NAMES))] * 30
            + [None]
        ),
        rng.choice([(1, rng.choice(_LOGINS))] * 10 + [None]),
        _random_timestamp(rng, "2024-12-16", 77),
        rng.choice([payload] * 10 + [payload[:-1], payload + "}", "", None]),
        utc_datetime("2025-01-01") + timedelta(minutes=rng.randrange(40_000)),
    )


def _make_repo_histories():
    """Build events for repos that decline, stop abruptly, only get stars, or start mid-baseline."""
    weekly_counts = {
        ("gone/quiet", PUSH, "2024-12-02"): [5, 4, 0, 0, 2, 1],
        ("gone/suddenly", PUSH, "2025-01-06"): [1, 2],
        ("only/stars", STAR, "2024-12-23"): [1, 0, 2],
        ("gone/quiet", RELEASE, "2024-12-02"): [2, 1, 0, 1],
        ("came/late", PUSH, "2025-02-17"): [3],
    }
    return [
        (
            None,
            event_type,
            (None, repo_name),
            None,
            f"{utc_datetime(start) + timedelta(weeks=week)}",
            None,
            utc_datetime(start),
        )
        for (repo_name, event_type, start), counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]


def _links():
    """Build events for a long fork chain, a cycle with a tail, a self-fork and a long rename chain."""
    fork_edges = [(n, n + 1) for n in range(1000, 1020)] + [
        (2000, 2001),
        (2001, 2000),
        (2001, 2002),
    ]
    fork_edges += [(3000, 3000), (999, 1010)]
    dump_hour = utc_datetime("2025-01-01")
    rows = [
        (
            None,
            FORK,
            (parent_id, None),
            None,
            None,
            json.dumps({"forkee": {"id": fork_id}}),
            dump_hour,
        )
        for parent_id, fork_id in fork_edges
    ]
    rows += [(None, PUSH, (1020, None), None, None, None, dump_hour)] * 2
    rows += [
        (None, STAR, (999, "only/stars"), None, "2025-01-06T00:00:00Z", None, dump_hour)
    ]
    for fork_id in (1012, 1015, 1015, 1017, 1017):
        rows.append(
            (
                None,
                PUSH,
                (fork_id, f"fork/{fork_id}"),
                None,
                "2025-02-20T00:00:00Z",
                None,
                dump_hour,
            )
        )
    for n in range(12):
        for repo_name in (f"moved/{n * 5 % 13}", f"moved/{(n + 1) * 5 % 13}"):
            rows.append(
                (
                    None,
                    None,
                    (5000 + n, repo_name),
                    None,
                    "2025-01-01T00:00:00Z",
                    None,
                    dump_hour,
                )
            )
    return [
        *rows,
        (None, None, (6000, "never/dated"), None, "unknown", None, dump_hour),
    ]


def _make_tied_events():
    """Build events with identical timestamps, and conflicting duplicates of an id in one dump."""

    def make_row(event_id, event_type, login, day, issue_number=1):
        payload = json.dumps({"action": "opened", "issue": {"number": issue_number}})
        created_at = f"2025-02-{day}T00:00:00Z"
        dump_hour = utc_datetime("2025-01-01")
        return (
            event_id,
            event_type,
            (None, "came/late"),
            (None, login),
            created_at,
            payload,
            dump_hour,
        )

    opened_issues = [make_row(None, ISSUE, login, 20) for login in (None, "bob", "ann")]
    comments = [make_row(None, COMMENT, "ann", 20), make_row(None, COMMENT, "bob", 21)]
    immediate_response = [
        make_row(None, ISSUE, "ann", 20, issue_number=2),
        make_row(None, COMMENT, "bob", 20, issue_number=2),
    ]
    duplicates = [
        make_row("8888", STAR, None, 20),
        make_row("8888", FORK, None, 21),
        make_row("8888", PUSH, None, 20),
    ]
    return opened_issues + comments + immediate_response + duplicates


def _random_raw_lines(rng, count):
    lines = [_random_json_event(rng) for _ in range(count)] + _NON_EVENT_LINES
    lines += rng.choices(lines, k=count // 5)
    rng.shuffle(lines)
    return lines


def _random_json_event(rng):
    def maybe_corrupt(value, *replacements):
        return rng.choice([_MISSING, *replacements]) if rng.random() < 0.08 else value

    fields = {
        "id": maybe_corrupt(_random_event_id(rng), 7, 41, 7.5, True),
        "type": maybe_corrupt(rng.choice(_EVENT_TYPES), 5),
        "repo": maybe_corrupt(
            {"name": rng.choice(_REPO_NAMES)}, None, "acme/api", [], {}
        ),
        "actor": maybe_corrupt(
            {"login": rng.choice(_LOGINS)}, None, "ann", [{"login": "ann"}]
        ),
        "created_at": maybe_corrupt(
            _random_timestamp(rng, "2025-02-20", 26), 1741564800, "1969-12-28T10:00:00Z"
        ),
        "payload": maybe_corrupt(_random_payload(rng)),
        "public": True,
    }
    present_fields = {
        name: value for name, value in fields.items() if value is not _MISSING
    }
    return json.dumps(present_fields, ensure_ascii=rng.random() < 0.5)


def _stored(rng, event_id):
    timestamps = [
        utc_datetime("2025-02-20") + timedelta(hours=6 * rng.randrange(80))
    ] * 12
    created_at = rng.choice(
        [
            *timestamps,
            None,
            utc_datetime("2025-03-07"),
            utc_datetime("2025-03-10"),
            utc_datetime("2024-06-01"),
        ]
    )
    return (
        event_id,
        rng.choice(_EVENT_TYPES),
        rng.choice(_REPO_NAMES),
        created_at,
        rng.choice(["{}", None]),
    )


def _random_api_pages(rng):
    elements = [_random_json_event(rng) for _ in range(150)]
    elements += ["null", "17", "{}", f"[{event(1)}]", json.dumps(event(900))] * 3
    pages = [
        make_page(
            poll_id,
            *rng.choices(elements, k=rng.randrange(12)),
            repo_name=rng.choice(["acme/api", "acme/api", "acme/web", "other/repo"]),
            status=rng.choice([200] * 12 + [404, 403, 429, 500, None]),
        )
        for poll_id in range(1, 120, 2)
    ]
    for poll_id, first_event_id in [(200, 1000), (201, 1099), (202, 2000)]:
        pages.append(
            make_page(poll_id, *[event(str(first_event_id + n)) for n in range(100)])
        )
    pages.append(make_page(210, event("7777", STAR), event("07777", FORK)))
    invalid_bodies = [
        None,
        "",
        "null",
        "<html>",
        event(8),
        f"[{event(9)}",
        f"[{event(10)}] ,[]",
    ]
    pages += [(*make_page(300 + n)[:-1], body) for n, body in enumerate(invalid_bodies)]
    return [*pages, (400, 40, "acme/api", utc_datetime("2025-03-18"), 429, 7, None)]
