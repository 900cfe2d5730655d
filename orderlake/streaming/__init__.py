"""Structured Streaming jobs over the order feed.

Each job takes a streaming DataFrame and a lake, and returns configured but unstarted writers. The
caller then runs them once over the available data or on a recurring trigger (see ``running``).
"""
