"""Control over where the optimizer evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, for use in ``withColumn``.

    Predicate pushdown inlines a projected expression at each of its uses in a filter, even inside a lambda
    that runs per array element. Spark cannot push the filter below a generator.
    """
    return F.explode(F.array(expr))
