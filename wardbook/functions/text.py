"""String expressions for formatting codes and normalizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, column


def format_padded_code(prefix: str, number: ColumnOrName, width: int = 3) -> Column:
    """Format a zero-padded code such as ``R007``. Numbers longer than ``width`` are not truncated."""
    digits = column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in function for this but bundles ICU, so the work stays in the JVM. ASCII text skips the call.
    """
    text = column(text)
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to NFC, lowercase and trim it, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(normalize_nfc(name))), " {2,}", " ")
