"""Term extraction as a native column expression, for operators that run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_terms(text: Column | str) -> Column:
    """Split text into lowercase runs of letters, combining marks and digits. Null text yields an empty array."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z\p{L}\p{M}\p{N}]+"), ""
    )
