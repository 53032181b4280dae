"""DuckDB reference SQL for the community and project identity queries."""

from ebbwatch.plans.inputs_sql import (
    ARCHIVED_EVENTS,
    AS_OF,
    COUNTED_EVENTS,
    IS_TRACKED,
    IS_WATCHED,
    LIVE_EVENTS,
    counts,
    features,
    json_integer,
    sql,
)

TOP_PUSHERS = sql(
    """
    SELECT repo_name, CAST(sum(own) OVER repo AS BIGINT) AS pushes, count(*) OVER repo AS pushers,
           actor_login AS top_login, own / sum(own) OVER repo AS top_share,
           latest AS top_last_push_at
    FROM people WINDOW repo AS (PARTITION BY repo_name)
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY own DESC, actor_login) = 1
    """,
    people=f"""
    SELECT repo_name, actor_login, count(*) AS own, max(event_ts) AS latest
    FROM ({COUNTED_EVENTS}) WHERE type = 'PushEvent' AND NOT ends_with(actor_login, '[bot]')
    GROUP BY ALL
    """,
)

ISSUE_RESPONSES = sql(
    """
    SELECT repo_name, count(*) AS opened, count(*) FILTER (answered_at IS NULL) AS unanswered,
           median(epoch_us(answered_at) - epoch_us(event_ts)) / 3600e6 AS median_answer_hours
    FROM answers GROUP BY repo_name
    """,
    numbered=f"""
    SELECT *, {json_integer("payload", "$.issue.number")} AS issue,
           TRY_CAST(payload AS JSON) ->> '$.action' AS action
    FROM ({COUNTED_EVENTS})
    """,
    openings="""
    FROM numbered WHERE type = 'IssuesEvent' AND action = 'opened' AND issue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_name, issue ORDER BY event_ts, actor_login NULLS LAST
    ) = 1
    """,
    answers="""
    SELECT *, (
        SELECT min(c.event_ts) FROM numbered c
        WHERE c.type = 'IssueCommentEvent' AND c.repo_name = o.repo_name AND c.issue = o.issue
          AND c.event_ts >= o.event_ts AND c.actor_login IS NOT NULL
          AND c.actor_login IS DISTINCT FROM o.actor_login
    ) AS answered_at
    FROM openings o
    """,
)

REPO_ALIAS_GROUPS = sql(
    f"""
    SELECT repo_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
           current_name, {IS_WATCHED} AS watched
    FROM grouped LEFT JOIN latest USING (group_name)
    """,
    named=f"FROM ({ARCHIVED_EVENTS}) WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL",
    pairs="SELECT DISTINCT repo_id, repo_name FROM named",
    reach="""
    SELECT repo_name, repo_name AS other FROM pairs
    UNION
    SELECT reach.repo_name, b.repo_name
    FROM reach JOIN pairs a ON a.repo_name = reach.other JOIN pairs b ON b.repo_id = a.repo_id
    """,
    grouped="SELECT repo_name, min(other) AS group_name FROM reach GROUP BY repo_name",
    latest="""
    SELECT group_name, first(repo_name ORDER BY event_ts DESC, repo_name) AS current_name
    FROM named JOIN grouped USING (repo_name) WHERE event_ts IS NOT NULL GROUP BY group_name
    """,
)

_EVENTS_UNDER_CURRENT_NAMES = sql(
    f"""
    SELECT coalesce(current_name, group_name, repo_name) AS repo_name, type, event_ts
    FROM ({ARCHIVED_EVENTS}) LEFT JOIN aliases USING (repo_name)
    WHERE {IS_TRACKED} AND event_ts IS NOT NULL
      AND ({IS_WATCHED} OR group_name IN (SELECT group_name FROM aliases WHERE watched))
    """,
    aliases=REPO_ALIAS_GROUPS,
)
PROJECT_FEATURES = features(counts(_EVENTS_UNDER_CURRENT_NAMES))

FORK_ANCESTRY = sql(
    """
    SELECT fork_id, parent_id, root_id, depth,
           (SELECT count(*) FROM archive_events WHERE type = 'PushEvent' AND repo.id = fork_id)
               AS push_count
    FROM forks LEFT JOIN roots USING (fork_id)
    """,
    forks=f"""
    SELECT {json_integer("payload", "$.forkee.id")} AS fork_id, min(repo.id) AS parent_id
    FROM archive_events WHERE type = 'ForkEvent' AND repo.id IS NOT NULL AND fork_id IS NOT NULL
    GROUP BY ALL
    """,
    walk="""
    SELECT fork_id, parent_id AS reached, [fork_id] AS visited FROM forks
    UNION ALL
    SELECT walk.fork_id, forks.parent_id, list_append(visited, reached)
    FROM walk JOIN forks ON forks.fork_id = reached WHERE NOT list_contains(visited, reached)
    """,
    roots="""
    SELECT fork_id, reached AS root_id, CAST(len(visited) AS INTEGER) AS depth
    FROM walk WHERE reached NOT IN (SELECT fork_id FROM forks)
    """,
)

SUCCESSOR_FORKS = sql(
    f"""
    SELECT repo_id, repo_name, coalesce(active_forks, 0) AS active_forks,
           successor_id, successor_name, successor_pushes
    FROM names LEFT JOIN successors ON repo_id = ancestor
    WHERE {IS_WATCHED} AND repo_name NOT IN (
        SELECT n.repo_name FROM names n JOIN pushes p
          ON n.repo_id = p.repo_id OR n.repo_name = p.repo_name
    )
    QUALIFY row_number() OVER (
        PARTITION BY repo_name
        ORDER BY successor_pushes DESC NULLS LAST, repo_id IS NULL, last_seen DESC, repo_id DESC
    ) = 1
    """,
    seen=f"""
    SELECT id, type, repo_id, repo_name, event_ts, false AS is_live
    FROM ({ARCHIVED_EVENTS}) WHERE event_ts < {AS_OF}
    UNION ALL
    SELECT id, type, {json_integer("payload", "$.repo.id")}, repo_name, event_ts, true
    FROM ({LIVE_EVENTS}) WHERE event_ts < {AS_OF}
    """,
    names="""
    SELECT repo_id, repo_name, max(event_ts) AS last_seen
    FROM seen WHERE repo_name IS NOT NULL GROUP BY ALL
    """,
    pushes=f"""
    FROM seen WHERE type = 'PushEvent' AND event_ts >= {AS_OF} - INTERVAL 28 DAY
    QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY id ORDER BY is_live, repo_id DESC NULLS LAST, repo_name DESC NULLS LAST
    ) = 1
    """,
    rooted=f"FROM ({FORK_ANCESTRY}) WHERE root_id IS NOT NULL",
    ancestry="""
    SELECT fork_id, parent_id AS ancestor FROM rooted
    UNION ALL
    SELECT ancestry.fork_id, parent_id FROM ancestry JOIN rooted ON rooted.fork_id = ancestor
    """,
    successors="""
    SELECT ancestor, count(*) OVER (PARTITION BY ancestor) AS active_forks, fork_id AS successor_id,
           (SELECT last(repo_name ORDER BY last_seen, repo_name) FROM names WHERE repo_id = fork_id)
               AS successor_name,
           successor_pushes
    FROM ancestry
    JOIN (SELECT repo_id AS fork_id, count(*) AS successor_pushes FROM pushes GROUP BY ALL)
    USING (fork_id)
    QUALIFY row_number() OVER (PARTITION BY ancestor ORDER BY successor_pushes DESC, fork_id) = 1
    """,
)

OPEN_PULL_REQUESTS = sql(
    f"""
    SELECT repo_name, pr_number, opened_at,
           date_diff('microsecond', opened_at, {AS_OF}) // 86400000000 AS age_days,
           count(*) OVER (PARTITION BY repo_name) AS repo_backlog
    FROM requests WHERE opened_at IS NOT NULL AND last_action <> 'closed'
    """,
    changes=f"""
    SELECT repo_name, type, event_ts, TRY_CAST(payload AS JSON) ->> '$.action' AS action,
           {json_integer("payload", "$.number")} AS pr_number
    FROM ({ARCHIVED_EVENTS})
    UNION ALL
    SELECT repo_name, type, event_ts, TRY_CAST(payload AS JSON) ->> '$.payload.action',
           {json_integer("payload", "$.payload.number")}
    FROM ({LIVE_EVENTS})
    """,
    requests=f"""
    SELECT repo_name, pr_number, min(event_ts) FILTER (action = 'opened') AS opened_at,
           last(action ORDER BY event_ts, action = 'closed') AS last_action
    FROM changes
    WHERE type = 'PullRequestEvent' AND {IS_WATCHED} AND event_ts < {AS_OF}
      AND pr_number IS NOT NULL AND action IN ('opened', 'closed', 'reopened')
    GROUP BY ALL
    """,
)
