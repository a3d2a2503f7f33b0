"""Deterministic train/test split of bookings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod

FOLDS = 5
HELD_OUT_FOLD = 0


def fold() -> Column:
    """Derive a booking's fold from its id alone, so all its rows land in the same split."""
    return pmod("id", lit(FOLDS)).cast("int")


def is_held_out() -> Column:
    """Return whether a booking is in the holdout set. Never null: null ids go to training."""
    return fold().eqNullSafe(HELD_OUT_FOLD)
