"""Structured Streaming jobs that keep warehouse tables up to date.

Each job provides a class that can consume a live stream, and a function that processes a raw
table's backlog and returns the result. Late-arriving messages are never dropped for lateness.
"""
