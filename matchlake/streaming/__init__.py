"""Structured Streaming jobs that incrementally update a store as files arrive.

Each function starts a query and returns it. By default the query processes all available data and then stops;
when restarted on the same target, it resumes from its checkpoint.
"""
