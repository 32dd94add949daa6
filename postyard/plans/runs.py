"""Queries over the run history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.operators import runs as R
from postyard.plans import sqlparts as S
from postyard.session import output_root
from postyard.sinks.runlog import RunHistory, run_history
from postyard.sources.tables import read_table

JOB_COLS = "id, uuid, created_at, updated_at, status, type, details"


def _jobs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "jobs")


def job_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.job_summary(_jobs(spark, base).select("id", "status"))


JOB_SUMMARY_SQL = """SELECT max(id) AS max_id, min(id) AS min_id, count(*) AS count,
  count(*) FILTER (WHERE status = 'running') AS running FROM jobs"""


def job_summary_by_type(spark: SparkSession, base: str) -> DataFrame:
    return R.job_summary_by_type(_jobs(spark, base).select("id", "type", "status"))


JOB_SUMMARY_BY_TYPE_SQL = """SELECT type, max(id) AS max_id, min(id) AS min_id, count(*) AS count,
  count(*) FILTER (WHERE status = 'running') AS running FROM jobs GROUP BY type"""


def job_backlog(spark: SparkSession, base: str) -> DataFrame:
    return R.job_backlog(_jobs(spark, base))


JOB_BACKLOG_SQL = f"""SELECT type, min({S.json_int('details', 'maxRunning', 'INTEGER')}) AS max_running,
  count(*) FILTER (WHERE status = 'running') AS running, count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) AS total FROM jobs GROUP BY type"""


def job_capacity(spark: SparkSession, base: str) -> DataFrame:
    return R.job_capacity(_jobs(spark, base))


JOB_CAPACITY_SQL = f"""SELECT type, max_running, running,
  CASE WHEN coalesce(max_running, 0) = 0 THEN 10 ELSE max_running - running END::BIGINT AS capacity
FROM ({JOB_BACKLOG_SQL})"""


def job_saturation(spark: SparkSession, base: str) -> DataFrame:
    return R.job_saturation(_jobs(spark, base))


JOB_SATURATION_SQL = f"""SELECT type, running, coalesce(lim, 10) AS "limit", running >= coalesce(lim, 10) AS saturated
FROM (SELECT type, count(*) FILTER (WHERE status = 'running') AS running,
  arg_max({S.json_int('details', 'max_running')}, id) FILTER (WHERE {S.json_int('details', 'max_running')} IS NOT NULL) AS lim
  FROM jobs WHERE type IS NOT NULL GROUP BY type)"""


def pending_within_capacity(spark: SparkSession, base: str) -> DataFrame:
    return R.pending_within_capacity(_jobs(spark, base))


PENDING_WITHIN_CAPACITY_SQL = f"""WITH cap AS ({JOB_CAPACITY_SQL})
SELECT id, type, details, rank::INTEGER AS rank FROM (
  SELECT j.id, j.type, j.details, row_number() OVER (PARTITION BY j.type ORDER BY j.id) AS rank, cap.capacity
  FROM jobs j JOIN cap ON j.type = cap.type WHERE j.status = 'pending' AND cap.capacity > 0)
WHERE rank <= capacity"""


def latest_success(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_success(_jobs(spark, base)).select("type", "id", "details")


LATEST_SUCCESS_SQL = """SELECT type, max(id) AS id, arg_max_null(details, id) AS details FROM jobs
WHERE type IS NOT NULL AND status = 'success' GROUP BY type"""


def resume_cursor(spark: SparkSession, base: str, explicit: int | None = None) -> DataFrame:
    return R.resume_cursor(_jobs(spark, base), explicit)


RESUME_CURSOR_SQL = f"""SELECT type, max(id) AS job_id, arg_max(c, id) AS cursor FROM (
  SELECT id, type, {S.json_cursor()} AS c FROM jobs WHERE type IS NOT NULL) WHERE c IS NOT NULL GROUP BY type"""


def job_by_id(spark: SparkSession, base: str, job_id: int | None = None) -> DataFrame:
    return R.job_by_id(_jobs(spark, base), job_id)


JOB_BY_ID_SQL = f"SELECT {JOB_COLS} FROM jobs WHERE id = (SELECT max(id) FROM jobs)"


def jobs_by_type_status(spark: SparkSession, base: str, job_type: str = R.POSTS_JOB_TYPE,
                        status: str = "success") -> DataFrame:
    return R.jobs_by_type_status(_jobs(spark, base), job_type, status)


JOBS_BY_TYPE_STATUS_SQL = f"SELECT {JOB_COLS} FROM jobs WHERE type = 'getTweets' AND status = 'success'"


def job_details_fields(spark: SparkSession, base: str) -> DataFrame:
    return R.details_fields(_jobs(spark, base).select("id", "details"))


def _valid(expr: str) -> str:
    return f"CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN {expr} END"


JOB_DETAILS_FIELDS_SQL = f"""SELECT id, coalesce(json_valid(details) AND json_type(details) = 'OBJECT', false) AS details_valid,
  {S.json_text('details', 'type')} AS payload_type, {S.json_cursor()} AS newest_id,
  {S.json_int('details', 'tweetLimit')} AS tweet_limit,
  {S.json_int('details', 'maxRunning', 'INTEGER')} AS max_running_limit,
  {S.json_int('details', 'max_running', 'INTEGER')} AS max_running,
  {S.json_int('details', 'start')} AS start_id, {S.json_int('details', 'end')} AS end_id,
  {S.json_text('details', 'error')} AS error FROM jobs"""


def run_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.run_duration_stats(_jobs(spark, base))


RUN_DURATION_STATS_SQL = """SELECT type, status, count(*) AS runs, min(s) AS min_s, avg(s) AS avg_s, max(s) AS max_s
FROM (SELECT type, status, (epoch_us(updated_at) - epoch_us(created_at)) / 1000000.0 AS s FROM jobs
      WHERE status IN ('success', 'failed')) GROUP BY type, status"""


def stale_running_jobs(spark: SparkSession, base: str, hours: float = 24.0) -> DataFrame:
    return R.stale_running_jobs(_jobs(spark, base), hours)


STALE_RUNNING_JOBS_SQL = """SELECT id, type, created_at, updated_at, idle_hours FROM (
  SELECT *, (epoch_us((SELECT max(updated_at) FROM jobs)) - epoch_us(updated_at)) / 3600000000.0 AS idle_hours FROM jobs)
WHERE status = 'running' AND idle_hours > 24"""


def concurrent_runs(spark: SparkSession, base: str) -> DataFrame:
    return R.concurrent_runs(_jobs(spark, base))


CONCURRENT_RUNS_SQL = """
WITH spans AS (SELECT type, created_at AS a, CASE WHEN status != 'running' THEN updated_at END AS b FROM jobs
  WHERE status = 'running' OR (status IN ('success', 'failed') AND updated_at > created_at)),
moments AS (SELECT DISTINCT type, a AS ts FROM spans),
counted AS (SELECT m.type, ts, count(*) AS n FROM moments m JOIN spans s
  ON s.type IS NOT DISTINCT FROM m.type AND a <= ts AND (b IS NULL OR b > ts) GROUP BY ALL)
SELECT type, max(n) AS max_open, arg_min(ts, (-n, ts)) AS first_at FROM counted GROUP BY type"""


def _history(spark: SparkSession, base: str, out_dir: str | None) -> RunHistory:
    return run_history(spark, base, (out_dir or output_root(spark)).rstrip("/"), shared=bool(out_dir))


def _updated(spark: SparkSession, base: str, out_dir: str | None,
             apply: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The run history after its change log, recorded whole. Changes reported before a run
    was claimed or closed by a job of this library are out of date."""
    changes = read_table(spark, base, "job_changes")
    updated = _history(spark, base, out_dir).record(lambda jobs: apply(jobs, R.changes_since(jobs, changes)), whole=True)
    return updated.select(*R.JOB_COLUMNS)


def apply_status_updates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The run history after the status changes of its change log."""
    return _updated(spark, base, out_dir, R.apply_status_updates)


APPLY_STATUS_UPDATES_SQL = """WITH w AS (SELECT id, arg_max(status, seq) AS st, arg_max(changed_at, seq) AS at
  FROM job_changes WHERE status IS NOT NULL GROUP BY id)
SELECT j.id, j.uuid, j.created_at, coalesce(w.at, j.updated_at) AS updated_at, coalesce(w.st, j.status) AS status,
  j.type, j.details FROM jobs j LEFT JOIN w USING (id)"""


def apply_job_updates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The run history after the status and payload changes of its change log."""
    return _updated(spark, base, out_dir, R.apply_job_updates)


APPLY_JOB_UPDATES_SQL = """WITH s AS (SELECT id, arg_max(status, seq) AS st FROM job_changes WHERE status IS NOT NULL GROUP BY id),
d AS (SELECT id, arg_max(details, seq) AS de FROM job_changes WHERE details IS NOT NULL GROUP BY id),
t AS (SELECT id, arg_max(changed_at, seq) AS at FROM job_changes WHERE status IS NOT NULL OR details IS NOT NULL GROUP BY id)
SELECT j.id, j.uuid, j.created_at, coalesce(t.at, j.updated_at) AS updated_at, coalesce(s.st, j.status) AS status,
  j.type, coalesce(d.de, j.details) AS details
FROM jobs j LEFT JOIN s USING (id) LEFT JOIN d USING (id) LEFT JOIN t USING (id)"""


def insert_requests(spark: SparkSession, base: str, requests: DataFrame, order: list[str],
                    clock=None, out_dir: str | None = None) -> DataFrame:
    """The run history plus ``requests`` (status, type, details): ids follow the largest
    existing id in ``order``, each gets a fresh uuid, and both timestamps are the clock
    (default: one second after the newest run). Only the new rows are written."""
    history = _history(spark, base, out_dir)
    if clock is None:
        newest = history.current().agg(F.max("created_at")).first()[0]
        clock = None if newest is None else newest + timedelta(seconds=1)
    history.record(lambda jobs: R.new_jobs(jobs, requests, order, clock))
    return history.current().select(*R.JOB_COLUMNS)
