"""2D distances to cluster centres, which are given as a literal or column array of [x, y] pairs."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, array_position, from_json, get, lit

Point = tuple[float, float]

CENTRES_TYPE = "array<array<double>>"


def centres_literal(centres: Sequence[Point]) -> Column:
    return from_json(lit(json.dumps(centres)), CENTRES_TYPE)


def squared_distance(
    x: Column, y: Column, to_x: Column | float, to_y: Column | float
) -> Column:
    dx, dy = x - to_x, y - to_y
    return dx * dx + dy * dy


def squared_distances(x: Column, y: Column, centres: Column, k: int) -> Column:
    """Return an array of squared distances to the first `k` centres, null-padded to length `k`.

    The expression is unrolled per centre because `transform` does not support code generation.
    """
    centre_cols = (get(centres, index) for index in range(k))
    return array(
        *(squared_distance(x, y, centre[0], centre[1]) for centre in centre_cols)
    )


def nearest(distances: Column) -> Column:
    """Return the zero-based index of the nearest centre. Ties resolve to the lowest index."""
    return (array_position(distances, array_min(distances)) - 1).cast("int")
