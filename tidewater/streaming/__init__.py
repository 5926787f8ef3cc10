"""Structured Streaming jobs over the RSVP event feed.

Records carry the columns of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``); the
same jobs run on a Kafka subscription or on a file stream of such records.
"""
