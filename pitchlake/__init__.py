"""Load, audit and analyse pitch-by-pitch baseball data on Apache Spark."""
