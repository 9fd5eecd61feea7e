"""Readers, writers and storage locations for the post tables."""

from postmood.sources.posts import (
    PROBE_TEXTS_DDL,
    RAW_POSTS_COLUMNS,
    RAW_POSTS_DDL,
    USER_PROBES_DDL,
    WORD_PROBES_DDL,
    read_posts_csv,
    read_raw_posts,
    read_table,
    require_columns,
    with_declared_types,
    write_posts_csv,
)
from postmood.sources.storage import new_run_dir, shared_dir

__all__ = [
    "PROBE_TEXTS_DDL",
    "RAW_POSTS_COLUMNS",
    "RAW_POSTS_DDL",
    "USER_PROBES_DDL",
    "WORD_PROBES_DDL",
    "new_run_dir",
    "read_posts_csv",
    "read_raw_posts",
    "read_table",
    "require_columns",
    "shared_dir",
    "with_declared_types",
    "write_posts_csv",
]
