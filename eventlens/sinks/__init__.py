"""Sinks: message topics, relational tables, key-value hashes and search indexes.

Each sink takes a DataFrame already shaped as the target expects, so the
shaping is plain Spark code that can be inspected and tested without the
external service. Writers that need a client take a factory from the caller:
credentials and hosts are never stored here.
"""
