"""Size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

OVERSAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by a hash of ``doc_id``.

    Rows are pre-filtered, so only about twice ``size`` rows reach the sort across all tasks.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    fraction = (2 * size + OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(id_hash <= fraction * 2**63).orderBy(id_hash, *df.columns).limit(size)
    )
