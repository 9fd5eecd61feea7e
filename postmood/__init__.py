"""Sentiment analytics over labelled short posts, as Spark DataFrame jobs.

Subpackages:

- ``postmood.functions``: Column expressions (text cleaning, tokenizing,
  date parsing, label scaling).
- ``postmood.sources``: declared-schema readers and writers, shared storage.
- ``postmood.operators``: DataFrame-to-DataFrame operators (posts table,
  lexicon and other summaries, rankings, lookups, scoring, quality, sketches,
  classifier).
- ``postmood.plans``: jobs over a folder of tables, and the stored lexicon.
- ``postmood.streaming``: the same work kept up to date over arriving files.
"""

__version__ = "0.1.0"
