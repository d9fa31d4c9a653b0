"""Declared schemas of the eight raw sources, readers and table writers."""

from casepanel.sources.schemas import SOURCE_SCHEMAS, SOURCE_NAMES
from casepanel.sources.tables import read_source, read_sources, read_source_stream

__all__ = ["SOURCE_SCHEMAS", "SOURCE_NAMES", "read_source", "read_sources", "read_source_stream",
           ]
