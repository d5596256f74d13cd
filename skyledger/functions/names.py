"""Name normalization for case- and accent-insensitive matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no Unicode normalization function, but bundles the ICU library for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_name(column: str) -> Column:
    """Lowercase a name and strip accents and extra spaces. Apply to distinct names only."""
    decomposed = F.reflect(F.lit(_NORMALIZER), F.lit("decompose"), column, F.lit(False))
    unaccented = F.regexp_replace(decomposed, r"\p{Mn}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), " +", " "))
