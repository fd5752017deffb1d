"""Exact spatial neighbour searches between two tables of coordinates.

*Probes* are the query points and *sites* are the points searched; both need a valid ``latitude``
and ``longitude``. Coordinates are converted to 3D Cartesian points and joined on a cubic grid, so
the poles and the antimeridian need no special handling. Distances are compared as squared chord
lengths in square kilometres (*gaps*).
"""

from wayline.operators.spatial.chains import chained_groups
from wayline.operators.spatial.search import count_within, nearest, pairs_within

__all__ = ["chained_groups", "count_within", "nearest", "pairs_within"]
