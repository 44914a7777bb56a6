"""Spark-native analytics over product reviews.

Three analyses sit at the core: each year's most-reviewed products and the words used most about
them, users ranked by how helpful their reviews are, and groups of users who like the same
products. Around them are readers for raw export lines and per-job extracts, writers, reports,
named-table jobs and streaming versions. Every operator is a DataFrame-to-DataFrame function.
"""

from reviewscope.session import build_session, shared_work_dir

__all__ = ["build_session", "shared_work_dir"]
