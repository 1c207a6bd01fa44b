"""Build streaming jobs that incrementally read a lake's tables.

Feeds are append-only, but loads overwrite whole season partitions of the stored tables, and a stream cannot retract
rows. A job over stored tables therefore records the version of each partition it reads. If one is overwritten, the
running job fails, and the next start rebuilds the result in a new generation directory.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from seasonlake.schemas import (
    AWARD_FEED,
    EVENTS,
    MATCH_FEED,
    MATCHES,
    SCORE_BREAKDOWNS,
    Table,
)
from seasonlake.sources import files
from seasonlake.sources.lake import Lake
from seasonlake.streaming import feed_jobs, match_jobs
from seasonlake.streaming.job import StreamJob

_JOBS: dict[str, Callable[[Lake, str], StreamJob]] = {
    "match-upsert": lambda lake, folder: feed_jobs.match_upsert_job(
        lake.read_stream(MATCH_FEED.landing), folder, stored=lake.read_or_empty(MATCHES)
    ),
    "award-refresh": lambda lake, folder: feed_jobs.award_refresh_job(
        lake.read_stream(AWARD_FEED.landing), folder
    ),
    "feed-health": lambda lake, folder: feed_jobs.feed_health_job(
        lake.read_stream(MATCH_FEED.landing), folder
    ),
    "score-corrections": lambda lake, folder: feed_jobs.score_corrections_job(
        lake.read_stream(MATCH_FEED.landing), folder
    ),
    "score-counts": lambda lake, folder: match_jobs.winning_score_counts_job(
        lake.read_stream(MATCHES), folder, events=lake.read(EVENTS)
    ),
    "team-progress": lambda lake, folder: match_jobs.team_progress_job(
        lake.read_stream(MATCHES), folder
    ),
    "play-sessions": lambda lake, folder: match_jobs.play_sessions_job(
        lake.read_stream(MATCHES), folder
    ),
    "breakdown-join": lambda lake, folder: match_jobs.match_breakdown_join_job(
        lake.read_stream(MATCHES), lake.read_stream(SCORE_BREAKDOWNS), folder
    ),
}
JOB_NAMES = tuple(_JOBS)

_STORED_INPUTS = {
    "score-counts": (MATCHES, EVENTS),
    "team-progress": (MATCHES,),
    "play-sessions": (MATCHES,),
    "breakdown-join": (MATCHES, SCORE_BREAKDOWNS),
}


class SeasonReplacedError(RuntimeError):
    """Raised when a season is reloaded while a job is running, which would double-count its rows."""


def build_follow_job(lake: Lake, job_name: str, folder: str) -> StreamJob:
    """Build the named job to process all existing and future files in the lake's tables."""
    if job_name not in _STORED_INPUTS:
        return _JOBS[job_name](lake, folder)
    generation_ids = (
        entry.name for entry in files.entries(lake.spark, f"{folder}/generations")
    )
    latest_generation = max(map(int, generation_ids), default=0)
    tracker = _SeasonVersionTracker(
        lake, _STORED_INPUTS[job_name], f"{folder}/generations/{latest_generation}"
    )
    if tracker.note_seasons():
        tracker = replace(
            tracker, folder=f"{folder}/generations/{latest_generation + 1}"
        )
        tracker.note_seasons()
    job = _JOBS[job_name](lake, tracker.folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if replaced_seasons := tracker.note_seasons():
            raise SeasonReplacedError(
                f"Start the job again to rebuild it. Reloaded: {', '.join(replaced_seasons)}."
            )
        job.table.upsert(batch, batch_id)

    return replace(job, write_batch=write_batch)


@dataclass(frozen=True)
class _SeasonVersionTracker:
    lake: Lake
    tables: Sequence[Table]
    folder: str

    def note_seasons(self) -> list[str]:
        """Record the versions of new season partitions and return the seasons whose version has changed."""
        spark = self.lake.spark
        log = f"{self.folder}/seasons"
        recorded = (
            dict(spark.read.parquet(log).collect()) if files.entries(spark, log) else {}
        )
        current = {
            f"{table.name} {partition.name}": self._version(partition.path)
            for table in self.tables
            for partition in files.entries(spark, self.lake.path(table))
        }
        if added := [entry for entry in current.items() if entry[0] not in recorded]:
            spark.createDataFrame(added, "season string, version string").coalesce(
                1
            ).write.parquet(log, mode="append")
        return sorted(
            season
            for season, version in recorded.items()
            if current.get(season) != version
        )

    def _version(self, partition_path: str) -> str:
        """Fingerprint a partition by hashing its file names, which Spark makes unique to each write."""
        file_names = sorted(
            entry.name for entry in files.entries(self.lake.spark, partition_path)
        )
        return hashlib.sha1("/".join(file_names).encode()).hexdigest()
