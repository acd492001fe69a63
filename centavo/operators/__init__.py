"""Storage-agnostic DataFrame transformations.

Most are lazy and only build a query plan. Skew-aware operators first run a small job to detect hot keys, and iterative
operators materialize each iteration in the shared working directory.
"""
