"""Streaming ingest of feed lines, publishing the star schema as members arrive."""

from givenstats.streaming.ingest import FeedIngest, feed_line_stream

__all__ = ["FeedIngest", "feed_line_stream"]
