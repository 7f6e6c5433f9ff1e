"""What the reports return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from forgelake.warehouse.sql import (
    ACTIVE_REPOSITORIES,
    DIM_REPOSITORY,
    FACT_REPO_ACTIVITY,
    IS_PULL_REQUEST,
    LATEST_ISSUES,
    MERGE_PULL_REQUESTS_LATEST,
    PERSON_ACTIVITIES,
    SNAP_REPOSITORIES,
    STG_COMMITS,
    STG_PULL_REQUESTS,
)


def _unnest_json_strings(text: str) -> str:
    return f"""unnest(list_distinct(list_transform(
        list_filter(try(json_extract({text}, '$[*]')), lambda entry: json_type(entry) = 'VARCHAR'),
        lambda entry: entry ->> '$')))"""


def _counter_as_of(counter: str, day: str) -> str:
    return f"arg_max({counter}, snapshot_date) FILTER ({counter} IS NOT NULL AND snapshot_date <= '{day}')"


REPOSITORY_GROWTH = f"""
SELECT *, if(stars_gained_7d IS NULL, NULL, rank() OVER (ORDER BY stars_gained_7d DESC)) AS trend_rank
FROM (SELECT full_name AS repo_id, {_counter_as_of("stargazers_count", "2026-02-10")} AS stars,
             stars - {_counter_as_of("stargazers_count", "2026-02-03")} AS stars_gained_7d,
             stars - {_counter_as_of("stargazers_count", "2026-01-11")} AS stars_gained_30d,
             {_counter_as_of("forks_count", "2026-02-10")} - {_counter_as_of("forks_count", "2026-01-11")} AS forks_gained_30d
      FROM raw_repositories GROUP BY full_name)
WHERE stars IS NOT NULL
"""

REPOSITORY_CHANGE_LOG = " UNION ALL ".join(
    f"""SELECT full_name, snapshot_date, '{name}' AS attribute, lag(snapshot_date) OVER days AS previous_date,
               lag({name}::VARCHAR) OVER days AS old_value, {name}::VARCHAR AS new_value
        FROM (SELECT DISTINCT * FROM raw_repositories)
        WINDOW days AS (PARTITION BY full_name ORDER BY snapshot_date)
        QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
    for name in (
        "description",
        "language",
        "license_name",
        "default_branch",
        "archived",
    )
)

COMMITS_AT_REPOSITORY_VERSION = f"""
SELECT c.*, valid_from, stargazers_count, language, archived
FROM (SELECT DISTINCT repo_id, commit_sha, author_date FROM ({STG_COMMITS}) WHERE author_date IS NOT NULL) c
ASOF LEFT JOIN ({SNAP_REPOSITORIES}) v ON c.repo_id = v.full_name AND c.author_date >= v.valid_from
"""

OWNER_PORTFOLIO = f"""
WITH owned AS (
    SELECT split_part(full_name, '/', 1) AS owner_login, full_name AS repo_id,
           ifnull(stargazers_count, 0) AS s, ifnull(forks_count, 0) AS f
    FROM ({ACTIVE_REPOSITORIES}))
SELECT * REPLACE (ifnull(commits, 0) AS commits, ifnull(people, 0) AS people)
FROM (SELECT owner_login, count(*) AS repo_count, sum(s)::BIGINT AS stars, sum(f)::BIGINT AS forks,
             first(repo_id ORDER BY s DESC, repo_id) AS top_repo_id
      FROM owned GROUP BY ALL)
LEFT JOIN (SELECT owner_login, count(DISTINCT commit_sha) AS commits
           FROM owned JOIN ({STG_COMMITS}) USING (repo_id) GROUP BY ALL) USING (owner_login)
LEFT JOIN (SELECT owner_login, count(DISTINCT login) AS people
           FROM owned JOIN ({PERSON_ACTIVITIES}) USING (repo_id) GROUP BY ALL) USING (owner_login)
"""

TOPIC_PAIRS = f"""
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS uses
    FROM (SELECT full_name, ifnull(stargazers_count, 0) AS s, {_unnest_json_strings("topics")} AS topic
          FROM ({ACTIVE_REPOSITORIES})))
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS repo_count, sum(a.s)::BIGINT AS stars,
       count(*) * (SELECT count(DISTINCT full_name) FROM tags) / (a.uses * b.uses) AS lift
FROM tags a JOIN tags b ON a.full_name = b.full_name AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.uses, b.uses
"""

ACTIVITY_ROLLUP = f"""
SELECT CASE grouping(language, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'language'
            ELSE 'total' END AS grain,
       language, year, month, count(DISTINCT repo_id) AS repo_count, sum(commits_count)::BIGINT AS commits,
       sum(if(isodow(activity_date) > 5, commits_count, 0))::BIGINT AS weekend_commits,
       sum(prs_opened)::BIGINT AS prs_opened, sum(prs_merged)::BIGINT AS prs_merged,
       sum(prs_merged) / greatest(sum(prs_opened), 1) AS merge_ratio
FROM (SELECT *, year(activity_date) AS year, month(activity_date) AS month FROM ({FACT_REPO_ACTIVITY}))
JOIN ({DIM_REPOSITORY}) USING (repo_id)
WHERE activity_date BETWEEN '2021-02-10' AND '2026-02-10'
GROUP BY ROLLUP (language, year, month) HAVING count(*) > 0
"""

ROLLING_ACTIVITY = f"""
WITH series AS (SELECT repo_id, DATE '2026-01-11' + unnest(range(31))::INT AS activity_date FROM ({DIM_REPOSITORY})),
work (repo_id, d, author) AS (
    SELECT repo_id, author_date::DATE, author_login FROM ({STG_COMMITS})
    UNION ALL SELECT repo_full_name, created_at::DATE, NULL FROM ({STG_PULL_REQUESTS}))
SELECT series.repo_id, activity_date, count(author) FILTER (d = activity_date) AS commits,
       count(d) FILTER (author IS NULL AND d = activity_date) AS prs_opened,
       count(author) FILTER (d >= activity_date - 6) AS commits_7d, count(author) AS commits_31d,
       count(d) FILTER (author IS NULL) AS prs_opened_31d, count(DISTINCT author) AS authors_31d
FROM series LEFT JOIN work ON work.repo_id = series.repo_id AND d BETWEEN activity_date - 30 AND activity_date
GROUP BY series.repo_id, activity_date
"""

COMMIT_PUNCH_CARD = f"""
SELECT *, commits / sum(commits) OVER (PARTITION BY repo_id) AS share
FROM (SELECT repo_id, day_of_week, hour_of_day,
             count(DISTINCT commit_sha) AS commits, count(DISTINCT author_login) AS authors
      FROM ({STG_COMMITS}) WHERE author_date IS NOT NULL GROUP BY ALL)
"""

COMMIT_SPIKES = f"""
WITH days AS (
    SELECT repo_id, author_date::DATE AS activity_date, count(DISTINCT commit_sha) AS commits
    FROM ({STG_COMMITS}) WHERE author_date IS NOT NULL GROUP BY ALL),
totals AS (SELECT activity_date, sum(commits) AS total FROM days GROUP BY ALL),
live AS (FROM totals WHERE total >= 0.1::DOUBLE * (SELECT sum(total ** 2) / sum(total) FROM totals))
SELECT this.repo_id, this.activity_date, this.commits, ifnull(sum(past.commits), 0) / 28 AS usual_commits,
       (this.commits - usual_commits) / sqrt(ifnull(sum(past.commits ** 2), 0) / 28 - usual_commits ** 2 + 1)
           AS deviations
FROM days this LEFT JOIN days past
  ON past.repo_id = this.repo_id AND this.activity_date - past.activity_date BETWEEN 1 AND 28
WHERE this.activity_date >= (SELECT min(activity_date) + 28 FROM live)
GROUP BY this.repo_id, this.activity_date, this.commits HAVING deviations > 4
"""

ROBOT_COMMIT_SHARE = f"""
SELECT repo_id, count(*) AS recent_commits, count(*) FILTER (NOT robot AND NOT placeholder) AS by_people,
       count(*) FILTER (robot) AS by_robots, count(*) FILTER (placeholder) AS unattributed,
       avg(robot::INT) AS robot_share
FROM (SELECT *, author_login LIKE '%[bot]' AS robot, author_login IN ('unknown', 'Unknown') AS placeholder
      FROM ({STG_COMMITS}))
WHERE author_date >= '2026-01-11' GROUP BY repo_id
"""

PULL_REQUEST_SURVIVAL = f"""
WITH spells AS (
    SELECT language, ifnull(ifnull(merged_at, closed_at) < '2026-02-11', false) AS ended,
           if(ended, ifnull(merged_at, closed_at)::DATE, DATE '2026-02-10') - pr.created_at::DATE AS lasted
    FROM ({MERGE_PULL_REQUESTS_LATEST}) pr JOIN ({DIM_REPOSITORY}) ON repo_id = repo_full_name)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY language ORDER BY age_days) AS share_open
FROM (SELECT language, age_days, count(*) AS at_risk, count(*) FILTER (ended AND lasted = age_days) AS finished
      FROM (SELECT DISTINCT language, lasted AS age_days FROM spells) JOIN spells USING (language)
      WHERE age_days BETWEEN 0 AND lasted GROUP BY language, age_days)
"""

NEWCOMER_PULL_REQUESTS = f"""
SELECT repo_full_name AS repo_id, is_newcomer, count(*) AS prs, count(h) AS finished,
       count(merged_at) / nullif(count(h), 0) AS merge_ratio, avg(h) FILTER (h >= 0) AS mean_hours
FROM (SELECT *, datediff('hour', created_at, ifnull(merged_at, closed_at)) AS h,
             NOT EXISTS (FROM ({PERSON_ACTIVITIES}) WHERE login = user_login AND repo_id = repo_full_name
                                                      AND activity_at < created_at::DATE) AS is_newcomer
      FROM ({MERGE_PULL_REQUESTS_LATEST}))
WHERE created_at IS NOT NULL AND user_login IN (SELECT login FROM ({PERSON_ACTIVITIES})) GROUP BY ALL
"""

PULL_REQUEST_CYCLE_TIMES = f"""
SELECT * EXCLUDE (sorted), list_avg(sorted) AS mean_hours, sorted[(len(sorted) + 1) // 2] AS median_hours,
       sorted[(9 * len(sorted) + 9) // 10] AS p90_hours
FROM (SELECT repo_full_name AS repo_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS prs,
             count(merged_at) AS merged, count(closed_at) FILTER (merged_at IS NULL) AS rejected,
             count(*) FILTER (h IS NULL) AS still_open, list(h ORDER BY h) FILTER (h >= 0) AS sorted
      FROM (SELECT *, datediff('hour', created_at, ifnull(merged_at, closed_at)) AS h
            FROM ({MERGE_PULL_REQUESTS_LATEST}))
      WHERE created_at IS NOT NULL GROUP BY ALL)
"""

ISSUE_RESPONSIVENESS = f"""
SELECT repo_full_name AS repo_id, count(*) AS issues, count(closed_at) AS closed_issues,
       count(closed_at) / count(*) AS close_ratio,
       (list(h ORDER BY h) FILTER (h >= 0))[(count(*) FILTER (h >= 0) + 1) // 2] AS median_close_hours,
       count(*) FILTER (open_days > 30) AS open_over_30d, max(open_days) AS oldest_open_days
FROM (SELECT *, datediff('hour', created_at, closed_at) AS h,
             if(closed_at IS NULL, DATE '2026-02-10' - created_at::DATE, NULL) AS open_days
      FROM ({LATEST_ISSUES}))
WHERE created_at IS NOT NULL GROUP BY repo_full_name
"""

ISSUE_BACKLOG_DAILY = f"""
WITH spans AS (
    SELECT repo_full_name AS repo_id, created_at::DATE AS opens,
           if(closed_at < created_at, created_at, closed_at)::DATE AS closes
    FROM ({LATEST_ISSUES}) WHERE created_at IS NOT NULL)
SELECT repo_id, activity_date, count(*) FILTER (opens = activity_date) AS opened,
       count(*) FILTER (closes = activity_date) AS closed,
       count(*) FILTER (opens <= activity_date) - count(*) FILTER (closes <= activity_date) AS backlog
FROM (SELECT DISTINCT repo_id, unnest([opens, closes]) AS activity_date FROM spans) JOIN spans USING (repo_id)
WHERE activity_date IS NOT NULL GROUP BY repo_id, activity_date
"""

LABEL_USAGE = " UNION ALL ".join(
    f"""SELECT '{kind}' AS item_kind, label, count(*) AS item_count, count(DISTINCT repo_full_name) AS repo_count,
               count(closed_at) AS closed_count, avg(datediff('hour', created_at, closed_at)) AS avg_close_hours
        FROM (SELECT *, {_unnest_json_strings("labels")} AS label FROM ({items})) GROUP BY label"""
    for kind, items in (
        ("pull_request", MERGE_PULL_REQUESTS_LATEST),
        ("issue", LATEST_ISSUES),
    )
)

COMMIT_ISSUE_LINKS = f"""
WITH cited AS (
    SELECT DISTINCT repo_full_name AS repo_id, sha AS commit_sha, try_cast(digits AS BIGINT) AS cited_number
    FROM (SELECT *, unnest(regexp_extract_all(message, '#([0-9]+)', 1)) AS digits FROM raw_commits)
    WHERE sha IS NOT NULL AND len(digits) <= 18),
numbered (repo_id, cited_number, kind, created_at) AS (
    SELECT repo_full_name, pr_number, 'pull_request', created_at FROM raw_pull_requests
    UNION ALL
    SELECT repo_full_name, issue_number, if({IS_PULL_REQUEST}, 'pull_request', 'issue'), created_at FROM raw_issues)
SELECT cited.*, ifnull(max(kind), 'missing') AS target_kind, min(created_at) AS target_created_at
FROM cited LEFT JOIN numbered USING (repo_id, cited_number) GROUP BY ALL
"""

CONTRIBUTOR_RETENTION = f"""
WITH weeks AS (
    SELECT login, date_trunc('week', activity_at)::DATE AS w, min(w) OVER (PARTITION BY login) AS cohort_week
    FROM ({PERSON_ACTIVITIES}) WHERE activity_at::DATE BETWEEN '2025-10-01' AND '2026-02-10')
SELECT cohort_week, (w - cohort_week) // 7 AS week_offset, count(DISTINCT login) AS active_people, cohort_size,
       count(DISTINCT login) / cohort_size AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT login) AS cohort_size FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, w, cohort_size
"""

CONTRIBUTOR_STREAKS = f"""
WITH RECURSIVE
days AS (SELECT DISTINCT login, activity_at::DATE AS d FROM ({PERSON_ACTIVITIES}) WHERE d <= '2026-02-10'),
runs (login, first_day, d) AS (
    SELECT login, d, d FROM days this WHERE NOT EXISTS (FROM days WHERE login = this.login AND d = this.d - 1)
    UNION ALL
    SELECT runs.login, first_day, days.d FROM runs JOIN days ON days.login = runs.login AND days.d = runs.d + 1)
SELECT login, count(*) AS active_days, max(d - first_day + 1) AS longest_streak,
       first(first_day ORDER BY d - first_day DESC, first_day) AS longest_start,
       max(if(d = '2026-02-10', d - first_day + 1, 0)) AS current_streak
FROM runs GROUP BY login
"""

BUS_FACTOR = f"""
WITH weights AS (
    SELECT repo_id, author_login, count(DISTINCT commit_sha) AS w FROM ({STG_COMMITS})
    WHERE author_login NOT IN ('unknown', 'Unknown') AND NOT ends_with(author_login, '[bot]') GROUP BY ALL)
SELECT repo_id, count(*) AS people, sum(w)::BIGINT AS commits, arg_min(author_login, place) AS top_login,
       max(w) / sum(w) AS top_share, min(place) FILTER (2 * so_far >= total) AS bus_factor
FROM (SELECT *, row_number() OVER heaviest AS place, sum(w) OVER heaviest AS so_far,
             sum(w) OVER (PARTITION BY repo_id) AS total
      FROM weights WINDOW heaviest AS (PARTITION BY repo_id ORDER BY w DESC, author_login))
GROUP BY repo_id
"""
