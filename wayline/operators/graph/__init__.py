"""Graph algorithms on a table of directed edges: ``src``, ``dst`` and an optional ``weight``.

An edge table has one row per pair and no null endpoints, as produced by :func:`.edges.weighted_edges`.
The vertices are the edge endpoints, and results identify them in an ``id`` column.
"""
