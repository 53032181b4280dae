"""Event types and table schemas, defined as Spark DDL strings."""

PUSH = "PushEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
ISSUE = "IssuesEvent"
PULL_REQUEST = "PullRequestEvent"
CREATE = "CreateEvent"
COMMENT = "IssueCommentEvent"
RELEASE = "ReleaseEvent"

# Maps each tracked event type to its weekly count column.
COUNT_COLUMN = {
    PUSH: "push_count",
    STAR: "star_count",
    FORK: "fork_count",
    ISSUE: "issue_count",
    PULL_REQUEST: "pr_count",
    CREATE: "create_count",
    COMMENT: "comment_count",
}
TRACKED_TYPES = tuple(COUNT_COLUMN)
COUNTS = tuple(COUNT_COLUMN.values())

# Per-event weights in the activity score. Stars, forks, creates and comments do not contribute.
ACTIVITY_WEIGHTS = {"push_count": 1, "pr_count": 2, "issue_count": 1}

# Maps count columns to their trailing average columns.
BASELINE_COLUMN = {
    "push_count": "push_count_4wk_avg",
    "star_count": "star_count_4wk_avg",
}
BASELINE_WEEKS = 4

# A repo is considered abandoned when its activity score is 0 for this many consecutive weeks.
SILENT_WEEKS = 4

WEEK_KEY = ("repo_name", "week_start")
FEATURES = (*COUNTS, *BASELINE_COLUMN.values(), "activity_score", "momentum_delta")

# A parsed but uncleaned archive event, with the hour of its source dump.
ARCHIVE_EVENTS_SCHEMA = (
    "id string, type string, repo struct<id: bigint, name: string>, "
    "actor struct<id: bigint, login: string>, created_at string, payload string, "
    "dump_hour timestamp"
)

BRONZE_SCHEMA = (
    "repo_name string, type string, event_ts timestamp, event_date date, "
    "actor_login string, payload string, id bigint"
)

WEEKLY_SCHEMA = (
    "repo_name string, week_start timestamp, push_count bigint, star_count bigint, "
    "fork_count bigint, issue_count bigint, pr_count bigint, create_count bigint, "
    "comment_count bigint, push_count_4wk_avg double, star_count_4wk_avg double, "
    "activity_score bigint, momentum_delta double"
)

# Here payload holds the entire event, whereas in bronze it holds only the nested payload.
RAW_EVENTS_SCHEMA = "id bigint, event_type string, repo_name string, created_at timestamp, payload string"

# A message's position in its topic is (seq, slot), where slot breaks ties within a seq.
POSITION_COLUMNS = ("seq", "slot")
MESSAGES_SCHEMA = "seq bigint, slot bigint, arrived_at timestamp, value string"
QUARANTINE_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"

# One row per events API response. poll_id is unique and reflects request order.
PAGES_SCHEMA = (
    "poll_id bigint, cycle_no int, repo_name string, fetched_at timestamp, "
    "http_status int, retry_after int, body string"
)
