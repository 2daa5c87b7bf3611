"""Readers for the raw operational feeds."""

from welldeck.sources.feeds import SCHEMAS, Feeds, read_feed

__all__ = ["SCHEMAS", "Feeds", "read_feed"]
