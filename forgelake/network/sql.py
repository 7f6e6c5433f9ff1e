"""What the network queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from forgelake.warehouse.sql import PERSON_ACTIVITIES

LINKS = f"SELECT DISTINCT repo_id, login FROM ({PERSON_ACTIVITIES})"

RELATED_REPOSITORIES = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS people FROM ({LINKS})),
pairs AS (
    SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_people,
           count(*) / (a.people + b.people - count(*)) AS jaccard
    FROM links a JOIN links b ON a.login = b.login AND a.repo_id != b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.people, b.people)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY jaccard DESC, related_repo_id) AS position,
       related_repo_id, shared_people, jaccard
FROM pairs QUALIFY position <= 5
"""


def _min_reachable_ctes(through: str) -> str:
    """Recursive steps that give each repository in ``links`` the least name that it can reach."""
    return f"""
    steps AS (SELECT DISTINCT a.repo_id AS here, b.repo_id AS there FROM links a JOIN links b USING ({through})),
    reached (repo_id, origin) AS (
        SELECT here, here FROM steps GROUP BY here HAVING min(there) = here
        UNION
        SELECT there, origin FROM reached JOIN steps ON here = repo_id WHERE origin < there),
    labels AS (SELECT repo_id, min(origin) AS origin FROM reached GROUP BY repo_id)
    """


COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE links AS ({LINKS}), {_min_reachable_ctes("login")}
SELECT repo_id, origin AS component_id, component_repos, component_people
FROM labels JOIN (SELECT origin, count(DISTINCT repo_id) AS component_repos, count(DISTINCT login) AS component_people
                  FROM labels JOIN links USING (repo_id) GROUP BY origin) USING (origin)
"""

FORK_FAMILIES = f"""
WITH RECURSIVE links AS (SELECT DISTINCT repo_full_name AS repo_id, sha FROM raw_commits WHERE sha IS NOT NULL),
{_min_reachable_ctes("sha")}
SELECT repo_id, origin AS family_id, count(*) OVER (PARTITION BY origin) AS family_size,
       count(*) AS commits, count(*) FILTER (holders > 1) AS shared_commits
FROM labels JOIN (SELECT repo_id, count(*) OVER (PARTITION BY sha) AS holders FROM links) USING (repo_id)
GROUP BY repo_id, origin QUALIFY family_size > 1
"""

NETWORK_INFLUENCE = f"""
WITH RECURSIVE links AS ({LINKS}),
arcs (node_kind, node_id, to_kind, to_id) AS (
    SELECT * FROM (SELECT 'person', login, 'repository', repo_id FROM links
                   UNION ALL SELECT 'repository', repo_id, 'person', login FROM links)),
nodes AS (SELECT node_kind, node_id, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY node_kind, node_id),
iterations (step, n, node_kind, node_id, degree, influence) AS (
    SELECT 0, n, node_kind, node_id, degree, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, n, to_kind, to_id, count(*), 0.15::DOUBLE / n + 0.85 * sum(influence / degree)
    FROM iterations JOIN arcs USING (node_kind, node_id) WHERE step < 20 GROUP BY step, n, to_kind, to_id)
SELECT node_kind, node_id, degree, influence FROM iterations WHERE step = 20
"""
