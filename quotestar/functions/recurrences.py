"""Recurrences over arrays: every state follows from the one before and the next value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values per piece.  An array is copied whenever it grows, so states are gathered in pieces of this size.
PIECE = 100


def running_states(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each of ``values``, beginning with ``step(start, first value)``.

    Runs as nested aggregates over the array, in the JVM.  ``step`` has to return the type of ``start``.
    """
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PIECE).cast("int")),
                         lambda n: F.slice(values, n * PIECE + 1, F.lit(PIECE)))
    last = lambda states: F.element_at(states, F.lit(-1))
    # Each piece begins with the last state of the one before.
    of_piece = lambda before, piece: F.aggregate(piece, F.array(before), lambda states, x: F.array_append(states, step(last(states), x)))
    gathered = F.aggregate(pieces, F.array(F.array(start)), lambda done, piece: F.array_append(done, of_piece(last(last(done)), piece)))
    return F.flatten(F.transform(gathered, lambda states: F.slice(states, F.lit(2), F.size(states))))


def moving_towards(average: Column, value: Column, span: int) -> Column:
    """The next exponential moving average over ``span`` values; the first value where there is none yet."""
    return F.coalesce(average + (value - average) * (2.0 / (span + 1)), value)
