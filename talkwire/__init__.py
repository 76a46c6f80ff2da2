"""talkwire: text features and multi-label abuse classification for comment tables on Spark.

Layers:
  functions/  Column expressions (tokens, counts, flags, lexicon lookups).
  sources/    Typed readers for the comment tables and lexicons.
  operators/  DataFrame -> DataFrame jobs (profiling, features, cleaning,
              vectorising, models, evaluation).
  plans/      Composite jobs that chain operators into feature tables and
              experiments.
  streaming/  Structured Streaming scoring of arriving comments.
"""

LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

__all__ = ["LABELS"]
