"""Control over how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often the column is referenced.

    Predicate pushdown inlines a projection into every filter pushed below it, so a parser would
    run again for each reference to its result. Filters cannot be pushed below a generator.
    """
    return F.explode(F.array(expr))
