"""Compaction of the feed landing tables.

A load reads every response for its seasons, and each daily fetch appends the whole season again. Without
compaction, the refresh would take longer every day.
"""

from seasonlake.cluster import map_concurrently
from seasonlake.schemas import FEEDS, SEASON_FETCHES, Feed
from seasonlake.sources import feeds
from seasonlake.sources.lake import Lake


def compact_responses(landing: Lake, target: Lake) -> None:
    """Copy one response per request to a new ``target``: the successful response, or else the latest failure.

    Loading from ``target`` produces the same tables as ``landing``, and a strict load rejects the same seasons.
    Only superseded results and failures that need no retry are dropped. ``landing`` is not modified, so it can be
    archived or left to expire. Rerun the job to complete an interrupted run.
    """
    if landing.location(SEASON_FETCHES) == target.location(SEASON_FETCHES):
        raise ValueError("The feeds must be compacted into another folder.")
    # Copy the fetch markers first, so a load never sees an incomplete season's responses without them.
    if landing.has(SEASON_FETCHES):
        target.insert_absent(SEASON_FETCHES, landing.read(SEASON_FETCHES), ["year"])

    def compact_feed(feed: Feed) -> None:
        target.insert_absent(
            feed.landing,
            feeds.select_best_responses(landing.read(feed.landing), feed),
            ["fetch_id"],
        )

    map_concurrently(
        landing.spark,
        compact_feed,
        [feed for feed in FEEDS if landing.has(feed.landing)],
    )
