"""Column expressions shared by batch and streaming jobs."""

from tagpulse.functions.text import owner_kind, parse_long, post_time, tokenize_tags, words
from tagpulse.functions.xml import attribute, is_element_line

__all__ = ["attribute", "is_element_line", "owner_kind", "parse_long", "post_time", "tokenize_tags", "words"]
