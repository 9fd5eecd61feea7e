"""Column expressions over the polarity label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label values of the posts: negative, neutral, positive.
NEGATIVE, NEUTRAL, POSITIVE = 0, 2, 4
VALID_POLARITIES = (NEGATIVE, NEUTRAL, POSITIVE)


def scale_polarity(c: Column | str) -> Column:
    """Map the 0/2/4 label onto a sentiment in [-1, 1] as ``polarity / 2 - 1``.

    There is no range check: 1 gives -0.5 and 3 gives 0.5. NULL stays NULL.
    """
    polarity = F.col(c) if isinstance(c, str) else c
    return (polarity.cast("double") / 2 - 1).cast("double")


def is_valid_polarity(c: Column | str) -> Column:
    """True for 0, 2 and 4; false for any other value and for NULL."""
    polarity = F.col(c) if isinstance(c, str) else c
    return F.coalesce(polarity.isin(*VALID_POLARITIES), F.lit(False))
