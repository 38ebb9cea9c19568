"""Code activity: one row per event and commit, repository statistics, quality reports.

Push events expand to one row per commit (or their head when they list no
commits), pull requests to their head commit, other events to one row without
a commit. Commit statistics come from landed commit lookups and default to zero
when a lookup is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import branch_name, categorize_by_keywords
from tidewater.functions.time import iso_instant, utc_date
from tidewater.operators.dedupe import last_per_key
from tidewater.operators.joins import asof_condition, lookup_with_defaults, validity_intervals
from tidewater.operators.quality import Unique, any_null, failing_rows, outside, rule_report, rule_report_sql

ACTIVITY_COLUMNS = [
    "date",
    "created_at",
    "id",
    "event_type",
    "target_repo",
    "target_branch",
    "branch_type",
    "commit_sha",
    "code_additions",
    "code_deletions",
    "number_of_changed_files",
    "primary_key",
]


def commit_shas(event_type, payload):
    """The commits an event stands for, as an array of shas (a null element for no commit)."""
    commits = payload["commits"]
    listed = F.filter(F.transform(commits, lambda c: c["sha"]), lambda s: s.isNotNull() & (s != ""))
    head = payload["head"]
    push = F.when(commits.isNull() | (F.size(commits) == 0), F.when(head.isNotNull(), F.array(head)).otherwise(
        F.array().cast("array<string>")
    )).otherwise(listed)
    return (
        F.when(event_type == "PushEvent", push)
        .when(event_type == "PullRequestEvent", F.array(payload["pull_request"]["head"]["sha"]))
        .otherwise(F.array(F.lit(None).cast("string")))
    )


def commit_stats(commits: DataFrame) -> DataFrame:
    """One row per (repo, sha) of landed commit lookups (repeats are exact copies)."""
    counted = commits.select(
        F.col("repo").alias("target_repo"),
        F.col("sha").alias("commit_sha"),
        F.col("stats.additions").alias("code_additions"),
        F.col("stats.deletions").alias("code_deletions"),
        F.size("files").cast("long").alias("number_of_changed_files"),
    )
    return counted.dropDuplicates(["target_repo", "commit_sha"])


def code_activity(events: DataFrame, commits: DataFrame) -> DataFrame:
    """The code-activity table: deletes and undated events dropped, latest row per key kept.

    A malformed ``created_at`` fails the job.
    """
    usable = events.where(~F.col("type").eqNullSafe(F.lit("DeleteEvent")) & F.col("created_at").isNotNull())
    created = iso_instant("created_at", strict=True)
    expanded = usable.select(
        created.alias("created_at"),
        F.col("event_id").alias("id"),
        F.col("type").alias("event_type"),
        F.col("repo.name").alias("target_repo"),
        branch_name(F.col("payload.ref"), F.col("payload.pull_request.head.ref")).alias("target_branch"),
        "fetched_at",
        F.explode(commit_shas(F.col("type"), F.col("payload"))).alias("commit_sha"),
    )
    expanded = expanded.withColumn("branch_type", categorize_by_keywords(F.col("target_branch")))
    expanded = expanded.withColumn("date", utc_date("created_at"))
    with_stats = lookup_with_defaults(
        expanded,
        commit_stats(commits),
        ["target_repo", "commit_sha"],
        {"code_additions": 0, "code_deletions": 0, "number_of_changed_files": 0},
    )
    # Hashed only after the shuffle: the text repeats other columns and compresses well, its hash does not.
    key = F.concat(F.date_format("date", "yyyy-MM-dd"), F.col("id"), F.coalesce("commit_sha", F.lit("none")))
    latest = last_per_key(with_stats.withColumn("_key", key), ["_key"], ["created_at", "fetched_at"])
    return latest.select(
        "date",
        "created_at",
        "id",
        "event_type",
        "target_repo",
        "target_branch",
        "branch_type",
        "commit_sha",
        F.col("code_additions").cast("long"),
        F.col("code_deletions").cast("long"),
        F.col("number_of_changed_files").cast("long"),
        F.md5("_key").alias("primary_key"),
    )


def code_activity_rules():
    return [
        (
            "required_not_null",
            any_null(
                "date",
                "created_at",
                "id",
                "event_type",
                "target_repo",
                "branch_type",
                "code_additions",
                "code_deletions",
                "number_of_changed_files",
                "primary_key",
            ),
        ),
        ("additions_non_negative", outside("code_additions", 0, None)),
        ("deletions_non_negative", outside("code_deletions", 0, None)),
        ("files_non_negative", outside("number_of_changed_files", 0, None)),
        ("primary_key_unique", Unique(("primary_key",))),
    ]


def code_activity_quality(events: DataFrame, commits: DataFrame) -> DataFrame:
    return rule_report(code_activity(events, commits), code_activity_rules())


def raw_event_rules():
    return [
        ("id_not_null", F.col("event_id").isNull()),
        ("type_not_null", F.col("type").isNull()),
        ("created_at_not_null", F.col("created_at").isNull()),
    ]


def raw_event_quality(events: DataFrame) -> DataFrame:
    """Required fields of raw events: one row per rule, repeats counted."""
    return rule_report(events, raw_event_rules())


def raw_event_failures(events: DataFrame) -> DataFrame:
    """Side output: raw events failing a rule, with the rule's name."""
    return failing_rows(events, raw_event_rules())


def active_repositories(events: DataFrame) -> DataFrame:
    """Distinct (date, repository) with at least one dated event."""
    dated = events.where(F.col("created_at").isNotNull())
    return dated.select(
        utc_date(iso_instant("created_at")).alias("date"), F.col("repo.name").alias("repository")
    ).where(F.col("date").isNotNull() & F.col("repository").isNotNull()).distinct()


def _snapshot_versions(snapshots: DataFrame) -> DataFrame:
    return validity_intervals(snapshots, ["full_name"], "fetched_at", ["snapshot_id"])


def _stats_join(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    active = active_repositories(events).withColumn(
        "_day_end", F.timestamp_micros((F.unix_date("date").cast("long") + 1) * 86_400_000_000)
    )
    versions = _snapshot_versions(snapshots)
    cond = (active["repository"] == versions["full_name"]) & asof_condition(
        active["_day_end"], versions["valid_from"], versions["valid_to"], strictly_before=True
    )
    return active.join(versions, cond, "left")


def repository_stats(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per day and active repository, the latest snapshot fetched before the day ended."""
    joined = _stats_join(events, snapshots).where(F.col("snapshot_id").isNotNull())
    return joined.select(
        "date",
        "repository",
        "stargazers_count",
        "forks_count",
        "open_issues_count",
        "watchers_count",
        iso_instant("created_at").alias("created_at"),
        iso_instant("updated_at").alias("updated_at"),
        "fetched_at",
    )


def repositories_without_snapshot(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Side output: active repositories with no snapshot fetched by the end of the day."""
    return _stats_join(events, snapshots).where(F.col("snapshot_id").isNull()).select("date", "repository")


def repo_stats_rules():
    return [
        ("repository_unique_per_date", Unique(("date", "repository"))),
        ("stargazers_non_negative", outside("stargazers_count", 0, None)),
        ("forks_non_negative", outside("forks_count", 0, None)),
        ("open_issues_non_negative", outside("open_issues_count", 0, None)),
        ("watchers_non_negative", outside("watchers_count", 0, None)),
        ("fetched_at_not_null", F.col("fetched_at").isNull()),
    ]


def repository_stats_quality(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    return rule_report(repository_stats(events, snapshots), repo_stats_rules())


# Reference SQL (DuckDB dialect, tables as views) for raw_event_quality.
RAW_EVENT_QUALITY_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE event_id IS NULL) AS id_null,
         count(*) FILTER (WHERE type IS NULL) AS type_null,
         count(*) FILTER (WHERE created_at IS NULL) AS created_null
  FROM repo_events),
r AS (
  SELECT 'id_not_null' AS rule, n AS rows, id_null AS failures FROM c
  UNION ALL SELECT 'type_not_null', n, type_null FROM c
  UNION ALL SELECT 'created_at_not_null', n, created_null FROM c)
SELECT rule, rows, failures,
       CASE WHEN rows = 0 THEN 'empty_input' WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS status
FROM r
"""

# Reference SQL (DuckDB dialect, tables as views) for repository_stats.
REPOSITORY_STATS_SQL = """
WITH active AS (
  SELECT DISTINCT (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date, repo.name AS repository
  FROM repo_events WHERE created_at IS NOT NULL AND repo.name IS NOT NULL),
cand AS (
  SELECT a.date, a.repository, s.*,
         row_number() OVER (PARTITION BY a.date, a.repository ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
  FROM active a JOIN repo_snapshots s
    ON s.full_name = a.repository AND s.fetched_at < (a.date + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC')
SELECT date, repository, stargazers_count, forks_count, open_issues_count, watchers_count,
       created_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created_at,
       updated_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS updated_at,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM cand WHERE rn = 1
"""


def filter_event_day(events: DataFrame, day: str) -> DataFrame:
    """Events of one UTC day: ``day <= created_at < day + 1``; undated events are dropped, a malformed
    time fails the job."""
    from tidewater.functions.time import utc_day_start

    start = utc_day_start(day)
    created = iso_instant("created_at", strict=True)
    dated = events.where(F.col("created_at").isNotNull())
    return dated.where((created >= start) & (created < start + F.expr("INTERVAL 1 DAY")))

# Reference SQL (DuckDB dialect, tables as views) for code_activity.
CODE_ACTIVITY_SQL = """
WITH e AS (
  SELECT event_id, type, repo.name AS target_repo, payload, fetched_at,
         created_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created
  FROM repo_events WHERE type IS DISTINCT FROM 'DeleteEvent' AND created_at IS NOT NULL),
x AS (
  SELECT *,
    CASE
      WHEN type = 'PushEvent' THEN
        CASE WHEN payload.commits IS NULL OR len(payload.commits) = 0
             THEN CASE WHEN payload.head IS NOT NULL THEN [payload.head] ELSE []::VARCHAR[] END
             ELSE list_filter(list_transform(payload.commits, lambda c: c.sha), lambda s: s IS NOT NULL AND s <> '') END
      WHEN type = 'PullRequestEvent' THEN [payload.pull_request.head.sha]
      ELSE [NULL::VARCHAR] END AS shas,
    CASE WHEN payload.ref <> ''
         THEN CASE WHEN starts_with(payload.ref, 'refs/heads/') THEN replace(payload.ref, 'refs/heads/', '') ELSE payload.ref END
         ELSE payload.pull_request.head.ref END AS target_branch
  FROM e),
y AS (SELECT *, UNNEST(shas) AS commit_sha FROM x),
s AS (SELECT DISTINCT ON (repo, sha) repo, sha, stats.additions AS a, stats.deletions AS d, len(files) AS n FROM commit_details),
j AS (
  SELECT y.*, coalesce(s.a, 0) AS code_additions, coalesce(s.d, 0) AS code_deletions, coalesce(s.n, 0) AS number_of_changed_files,
         created::DATE AS date,
         md5(strftime(created::DATE, '%Y-%m-%d') || event_id || coalesce(commit_sha, 'none')) AS primary_key
  FROM y LEFT JOIN s ON s.repo = y.target_repo AND s.sha = y.commit_sha),
l AS (SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY created DESC, fetched_at DESC) AS rn FROM j)
SELECT date, created AS created_at, event_id AS id, type AS event_type, target_repo, target_branch,
       CASE WHEN contains(lower(target_branch), 'feat') THEN 'feature'
            WHEN contains(lower(target_branch), 'fix') THEN 'fix'
            WHEN contains(lower(target_branch), 'chore') THEN 'chore' ELSE 'other' END AS branch_type,
       commit_sha, code_additions, code_deletions, number_of_changed_files, primary_key
FROM l WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, tables as views) for code_activity_quality.
CODE_ACTIVITY_QUALITY_SQL = rule_report_sql(
    CODE_ACTIVITY_SQL,
    [
        (
            "required_not_null",
            " OR ".join(
                f"{c} IS NULL"
                for c in (
                    "date", "created_at", "id", "event_type", "target_repo", "branch_type",
                    "code_additions", "code_deletions", "number_of_changed_files", "primary_key",
                )
            ),
        ),
        ("additions_non_negative", "code_additions < 0"),
        ("deletions_non_negative", "code_deletions < 0"),
        ("files_non_negative", "number_of_changed_files < 0"),
        ("primary_key_unique", Unique(("primary_key",))),
    ],
)

# Reference SQL (DuckDB dialect, tables as views) for repository_stats_quality.
REPOSITORY_STATS_QUALITY_SQL = rule_report_sql(
    REPOSITORY_STATS_SQL,
    [
        ("repository_unique_per_date", Unique(("date", "repository"))),
        ("stargazers_non_negative", "stargazers_count < 0"),
        ("forks_non_negative", "forks_count < 0"),
        ("open_issues_non_negative", "open_issues_count < 0"),
        ("watchers_non_negative", "watchers_count < 0"),
        ("fetched_at_not_null", "fetched_at IS NULL"),
    ],
)
