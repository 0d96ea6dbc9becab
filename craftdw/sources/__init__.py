"""Readers for the raw feeds and the star schema, and the feed conformers."""

from craftdw.sources.feeds import (
    conform_external,
    conform_normalized,
    conform_paired,
    conform_wide,
    conformed_feeds,
    union_sources,
)
from craftdw.sources.tables import Feeds, Star, read_feeds, read_star, read_table

__all__ = [
    "Feeds",
    "Star",
    "conform_external",
    "conform_normalized",
    "conform_paired",
    "conform_wide",
    "conformed_feeds",
    "read_feeds",
    "read_star",
    "read_table",
    "union_sources",
]
