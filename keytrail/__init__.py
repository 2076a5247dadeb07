"""keytrail: keystroke-log analytics on Spark.

From a table of typing events the library rebuilds each writing session's
final text, measures how it was written (typing rate, pauses, bursts of
writing and deleting) and what was written (word, sentence and paragraph
statistics, punctuation, readability), assembles one feature table per
session, and trains, cross-validates and blends boosted-tree models that
predict an essay quality score.

Every function takes and returns Spark DataFrames; nothing is collected to
the driver except small model-fitting sums.
"""

__all__ = ["schemas"]
