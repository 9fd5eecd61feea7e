"""End-to-end jobs: table-folder reports and the stored, mergeable lexicon."""

from postmood.plans.lexicon_store import LexiconStore

__all__ = ["LexiconStore"]
