"""Column expressions shared by the operators."""

from linkrank.functions.text import field_count, tab_fields, strip_trailing_tabs
from linkrank.functions.hashing import jvm_string_hash, shard_of
from linkrank.functions.urls import url_host
from linkrank.functions.numbers import with_jvm_double_text, with_rank_text_line

__all__ = [
    "field_count",
    "tab_fields",
    "strip_trailing_tabs",
    "jvm_string_hash",
    "shard_of",
    "url_host",
    "with_jvm_double_text",
    "with_rank_text_line",
]
