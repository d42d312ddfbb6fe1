"""Restartable Structured Streaming jobs that update tables incrementally.

These jobs accept arbitrarily late data, so none uses a watermark. Each takes any streaming
DataFrame with the required columns, stores its checkpoint alongside its table, and by default
processes all available data and then stops.
"""
