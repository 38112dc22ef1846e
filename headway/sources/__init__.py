"""Readers that turn stored feeds into raw all-string tables."""

from headway.sources.raw import RawFeed, header_columns, member_table_name, table_members

__all__ = ["RawFeed", "header_columns", "member_table_name", "table_members"]
