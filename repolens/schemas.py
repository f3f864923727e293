"""Declared schemas: the raw snapshot envelope, the 54-column history and the export contracts.

Nothing in the warehouse infers a schema; every reader and writer uses the types below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STR, LONG, BOOL, INT, DBL = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType(), T.DoubleType()
TS, DATE = T.TimestampNTZType(), T.DateType()
TOPICS = T.ArrayType(T.StringType())

# Key of the history: one row per repository (as spelled in the snapshot envelope) and month.
HISTORY_KEY = ["meta_snapshot_month", "meta_owner", "meta_repo"]

# The 54 history columns in table order, with their types.
HISTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("meta_snapshot_month", DATE), ("meta_fetched_at", TS), ("meta_entity", STR),
    ("meta_owner", STR), ("meta_repo", STR), ("meta_full_name", STR), ("meta_run_date", STR),
    ("id", LONG), ("node_id", STR), ("name", STR), ("full_name", STR), ("private", BOOL),
    ("html_url", STR), ("description", STR), ("fork", BOOL), ("created_at", TS),
    ("updated_at", TS), ("pushed_at", TS), ("homepage", STR), ("size", LONG),
    ("stargazers_count", LONG), ("watchers_count", LONG), ("forks_count", LONG),
    ("open_issues_count", LONG), ("language", STR), ("has_issues", BOOL), ("has_projects", BOOL),
    ("has_downloads", BOOL), ("has_wiki", BOOL), ("has_pages", BOOL), ("has_discussions", BOOL),
    ("archived", BOOL), ("disabled", BOOL), ("allow_forking", BOOL), ("is_template", BOOL),
    ("visibility", STR), ("default_branch", STR), ("topics", TOPICS), ("network_count", LONG),
    ("subscribers_count", LONG), ("owner_login", STR), ("owner_id", LONG), ("owner_type", STR),
    ("owner_html_url", STR), ("owner_site_admin", BOOL), ("organization_login", STR),
    ("organization_id", LONG), ("organization_type", STR), ("organization_html_url", STR),
    ("organization_site_admin", BOOL), ("license_key", STR), ("license_name", STR),
    ("license_spdx_id", STR), ("license_url", STR),
]
HISTORY_COLUMNS = [name for name, _ in HISTORY_FIELDS]
HISTORY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in HISTORY_FIELDS])

# Lineage column kept in stored history rows: the landed file the row came from.  It breaks
# ties between equal fetch times and is never published.
SOURCE_PATH = "source_path"

# Repository object fields of the hosting API, by type, as read from the ``data`` object.
DATA_LONGS = ["id", "size", "stargazers_count", "watchers_count", "forks_count",
              "open_issues_count", "network_count", "subscribers_count", "forks", "open_issues",
              "watchers"]
DATA_BOOLS = ["private", "fork", "archived", "disabled", "has_issues", "has_projects",
              "has_downloads", "has_wiki", "has_pages", "has_discussions", "allow_forking",
              "is_template", "web_commit_signoff_required", "has_pull_requests"]
DATA_TIMES = ["created_at", "updated_at", "pushed_at"]
# API link fields of a repository object, in the order the API lists them.
DATA_LINKS = ["forks_url", "keys_url", "collaborators_url", "teams_url", "hooks_url",
              "issue_events_url", "events_url", "assignees_url", "branches_url", "tags_url",
              "blobs_url", "git_tags_url", "git_refs_url", "trees_url", "statuses_url",
              "languages_url", "stargazers_url", "contributors_url", "subscribers_url",
              "subscription_url", "commits_url", "git_commits_url", "comments_url",
              "issue_comment_url", "contents_url", "compare_url", "merges_url", "archive_url",
              "downloads_url", "issues_url", "pulls_url", "milestones_url", "notifications_url",
              "labels_url", "releases_url", "deployments_url"]
# Clone links of a repository object.
DATA_CLONE_LINKS = ["git_url", "ssh_url", "clone_url", "svn_url"]
DATA_STRINGS = (["node_id", "name", "full_name", "html_url", "description", "homepage",
                 "language", "visibility", "default_branch", "pull_request_creation_policy",
                 "url"] + DATA_LINKS + DATA_CLONE_LINKS)
DATA_NULLABLE_STRINGS = ["mirror_url", "temp_clone_token"]
DATA_RAW_OBJECTS = ["owner", "license", "custom_properties", "organization"]

# Fields of an account object (``data.owner`` and ``data.organization``).
ACCOUNT_LONGS = ["id"]
ACCOUNT_BOOLS = ["site_admin"]
ACCOUNT_STRINGS = ["login", "type", "html_url", "node_id", "gravatar_id", "user_view_type", "url",
                   "avatar_url", "followers_url", "following_url", "gists_url", "starred_url",
                   "subscriptions_url", "organizations_url", "repos_url", "events_url",
                   "received_events_url"]
# Fields of a license object.
LICENSE_STRINGS = ["key", "name", "spdx_id", "node_id", "url"]
META_STRINGS = ["entity", "owner", "repo", "full_name", "run_date", "fetched_at"]



def _account_struct() -> T.StructType:
    return T.StructType(
        [T.StructField(n, LONG) for n in ACCOUNT_LONGS]
        + [T.StructField(n, BOOL) for n in ACCOUNT_BOOLS]
        + [T.StructField(n, STR) for n in ACCOUNT_STRINGS])


# History columns every staged row carries: the key, the name and the fetch time.
HISTORY_CORE = ["meta_snapshot_month", "meta_fetched_at", "meta_owner", "meta_repo",
                "meta_full_name"]


def data_field_of(column: str) -> str | None:
    """The top-level ``data`` field a history column is read from (None for meta columns)."""
    if column.startswith("meta_"):
        return None
    for prefix in ("owner_", "organization_", "license_"):
        if column.startswith(prefix):
            return prefix[:-1]
    return column


def envelope_schema(full: bool = False, added: dict | None = None,
                    columns: list[str] | None = None) -> T.StructType:
    """Schema used to parse a snapshot file body.

    ``full`` reads every field of the normalized view; otherwise only what history needs.
    ``license`` is read as a map so that an explicit JSON null under ``url`` can be told apart
    from an absent key.
    """
    meta = T.StructType([T.StructField(n, STR) for n in META_STRINGS])
    if full:
        data_fields = ([T.StructField(n, LONG) for n in DATA_LONGS]
                       + [T.StructField(n, BOOL) for n in DATA_BOOLS]
                       + [T.StructField(n, STR) for n in DATA_TIMES]
                       + [T.StructField("topics", TOPICS)]
                       + [T.StructField(n, STR) for n in DATA_STRINGS + DATA_NULLABLE_STRINGS]
                       + [T.StructField("custom_properties", T.MapType(STR, STR))])
    else:
        used = {n for n, _ in HISTORY_FIELDS} if columns is None else {
            data_field_of(c) for c in columns}
        data_fields = ([T.StructField(n, LONG) for n in DATA_LONGS if n in used]
                       + [T.StructField(n, BOOL) for n in DATA_BOOLS if n in used]
                       + [T.StructField(n, STR) for n in DATA_TIMES]
                       + [T.StructField("topics", TOPICS)]
                       + [T.StructField(n, STR) for n in DATA_STRINGS if n in used])
    if not full and columns is not None:
        data_fields = [f for f in data_fields if f.name in used]
    present = {f.name for f in data_fields}
    data_fields += [T.StructField(n, t) for n, t in (added or {}).items() if n not in present]
    objects = [T.StructField("owner", _account_struct()),
               T.StructField("organization", _account_struct()),
               T.StructField("license", T.MapType(STR, STR))]
    data_fields += [f for f in objects if full or columns is None or f.name in used]
    return T.StructType([T.StructField("_meta", meta),
                         T.StructField("data", T.StructType(data_fields))])


SNAPSHOT_FILES_SCHEMA = T.StructType([T.StructField("path", STR), T.StructField("body", STR),
                                      T.StructField("landed_at", TS)])


# ---------------------------------------------------------------------------------------------
# Export contracts of the six published datasets.

@dataclass(frozen=True)
class Contract:
    """Column order and types, optional columns, sort order and size caps of one dataset."""

    name: str
    table: str
    columns: tuple
    optional: tuple
    sort: tuple
    max_rows: int
    max_bytes: int

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.columns])


CONTRACTS: dict[str, Contract] = {
    "site_kpis": Contract(
        "site_kpis", "site_kpis",
        (("snapshot_date", DATE), ("generated_at", TS), ("repo_count", LONG),
         ("owner_count", LONG), ("language_count", LONG), ("topic_count", LONG),
         ("total_stars", LONG), ("total_forks", LONG), ("active_repo_count", LONG),
         ("archived_repo_count", LONG)),
        (), (("snapshot_date", False),), 10, 102400),
    "repo_top": Contract(
        "repo_top", "repo_top",
        (("snapshot_date", DATE), ("generated_at", TS), ("popularity_rank", LONG),
         ("repo_full_name", STR), ("owner_login", STR), ("repo_name", STR), ("repo_url", STR),
         ("description", STR), ("primary_language", STR), ("stargazers_count", LONG),
         ("forks_count", LONG), ("watchers_count", LONG), ("days_since_push", LONG),
         ("repo_popularity_score", DBL), ("is_archived", BOOL), ("is_fork", BOOL)),
        ("description", "days_since_push"),
        (("snapshot_date", False), ("popularity_rank", True), ("repo_full_name", True)),
        5000, 5242880),
    "repo_trend_monthly": Contract(
        "repo_trend_monthly", "repo_trend_monthly",
        (("snapshot_month", DATE), ("repo_full_name", STR), ("owner_login", STR),
         ("repo_name", STR), ("primary_language", STR), ("stargazers_count", LONG),
         ("forks_count", LONG), ("watchers_count", LONG), ("open_issues_count", LONG),
         ("repo_popularity_score", DBL)),
        (), (("snapshot_month", True), ("repo_full_name", True)), 100000, 15728640),
    "owner_summary": Contract(
        "owner_summary", "publish_owner_summary",
        (("snapshot_date", DATE), ("owner_group", STR), ("repo_count", LONG),
         ("total_stars", LONG), ("avg_stars", DBL), ("total_forks", LONG),
         ("total_watchers", LONG), ("total_open_issues", LONG), ("archived_repo_count", LONG),
         ("active_repo_count", LONG), ("language_count", LONG)),
        (), (("snapshot_date", False), ("total_stars", False), ("repo_count", False),
             ("owner_group", True)), 10000, 2097152),
    "language_summary": Contract(
        "language_summary", "publish_language_summary",
        (("snapshot_date", DATE), ("language", STR), ("repo_count", LONG), ("total_stars", LONG),
         ("avg_stars", DBL), ("median_stars", DBL), ("total_forks", LONG), ("avg_forks", DBL),
         ("total_watchers", LONG), ("total_open_issues", LONG), ("archived_repo_count", LONG),
         ("stale_repo_count", LONG)),
        (), (("snapshot_date", False), ("total_stars", False), ("repo_count", False),
             ("language", True)), 1000, 1048576),
    "topic_summary": Contract(
        "topic_summary", "publish_topic_summary",
        (("snapshot_date", DATE), ("topic", STR), ("repo_count", LONG),
         ("repo_uniq_count", LONG), ("total_stars", LONG), ("avg_stars", DBL),
         ("median_stars", DBL), ("total_forks", LONG), ("total_watchers", LONG),
         ("archived_repo_count", LONG)),
        (), (("snapshot_date", False), ("total_stars", False), ("repo_count", False),
             ("topic", True)), 20000, 3145728),
}

# Release layout: the six datasets plus the build record; the manifest lists them all.
BUILD_META_FILE = "build_meta.json"
MANIFEST_FILE = "manifest.json"
BUILD_META_MAX_BYTES = 102400
MANIFEST_MAX_BYTES = 512000
RELEASE_MAX_BYTES = 26214400
EXPECTED_RELEASE_FILES = sorted([c.file_name for c in CONTRACTS.values()] + [BUILD_META_FILE])

RELEASE_SCHEMA = T.StructType([
    T.StructField("build_id", STR), T.StructField("generated_at", TS),
    T.StructField("snapshot_date", DATE), T.StructField("source_run_date", DATE),
    T.StructField("dbt_test_passed", BOOL), T.StructField("datasets_dir", STR),
    T.StructField("dataset_version", INT), T.StructField("exporter_version", STR)])

RELEASE_FILE_SCHEMA = T.StructType([
    T.StructField("build_id", STR), T.StructField("path", STR), T.StructField("sha256", STR),
    T.StructField("size_bytes", LONG), T.StructField("content_type", STR),
    T.StructField("row_count", LONG)])
