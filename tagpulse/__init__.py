"""tagpulse: tag analytics over question-and-answer post dumps and post streams, on Spark.

Batch jobs rebuild the tag-count view, each user's top tags and the question lookup from
the whole master dataset; Structured Streaming jobs keep those views current between
rebuilds. Both run the same DataFrame transforms, so a line means the same thing to each.
"""

__version__ = "0.1.0"
