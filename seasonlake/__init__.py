"""A Parquet lake of season-based competition results, loaded and analysed with PySpark."""

from seasonlake.session import build_session
from seasonlake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
