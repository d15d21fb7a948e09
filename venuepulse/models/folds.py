"""Cross-fitting: each business is scored by a model trained only on the other folds."""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64


def business_fold(num_folds: int) -> Column:
    """Return a deterministic, zero-based fold index from the hash of ``business_id``."""
    return pmod(xxhash64("business_id"), num_folds).cast("int")
