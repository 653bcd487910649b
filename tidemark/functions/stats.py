"""Pearson correlation that never divides by zero.

``F.corr`` raises ``DIVIDE_BY_ZERO`` under ANSI mode when one side is
constant, which happens in practice (a policy rate can stay flat for
months).  This form is built from the regression sums, which merge exactly
across partial aggregates, and is guarded so that constant, single-row and
empty inputs give null.  The guard compares min and max over complete pairs
only: merging partial sums can leave a constant column with a tiny positive
sum of squares, so testing the sums alone is not enough.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def pearson(y: Column, x: Column, window: WindowSpec | None = None) -> Column:
    """Pearson correlation of ``x`` and ``y`` over rows where both are non-null.

    Null when fewer than two complete pairs are used or either side is
    constant over them.  Pass ``window`` to evaluate it over a window frame
    instead of a group.
    """

    def over(agg: Column) -> Column:
        return agg.over(window) if window is not None else agg

    complete = x.isNotNull() & y.isNotNull()
    xs = F.when(complete, x)
    ys = F.when(complete, y)
    n = over(F.count(xs))
    varies = (over(F.min(xs)) < over(F.max(xs))) & (over(F.min(ys)) < over(F.max(ys)))
    r = F.try_divide(
        over(F.regr_sxy(y, x)),
        F.sqrt(over(F.regr_sxx(y, x)) * over(F.regr_syy(y, x))),
    )
    return F.when((n >= 2) & varies, r)
