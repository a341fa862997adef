"""Load, audit and analyse company fundamentals and share prices with Spark."""
