"""Readers and writers: text lines, line tables, rank text."""

from linkrank.sources.lines import LINE_COLUMNS, read_line_table, read_text_lines
from linkrank.sources.rank_text import (
    format_ranks,
    parse_rank_lines,
    read_saved_ranks,
    torn_rank_lines,
    write_ranks,
    write_ranks_by_shard,
)
from linkrank.sources.tables import table

__all__ = [
    "LINE_COLUMNS",
    "read_line_table",
    "read_text_lines",
    "format_ranks",
    "parse_rank_lines",
    "read_saved_ranks",
    "torn_rank_lines",
    "write_ranks",
    "write_ranks_by_shard",
    "table",
]
