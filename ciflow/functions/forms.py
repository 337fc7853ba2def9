"""Validation of the new-project form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The form's length limit for a repository name, in UTF-16 code units.
MAX_REPO_LENGTH = 100


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def form_error(repo: Column, max_length: int = MAX_REPO_LENGTH) -> Column:
    """'required' for a null or empty name, 'too_long' past the limit, else null.

    Nothing is trimmed or normalised: blanks and padding are text like any other.
    UTF-8 bytes never undercount UTF-16 units, so the encoding is only needed
    for names longer than the limit in bytes.
    """
    return (
        F.when(repo.isNull() | (repo == F.lit("")), F.lit("required"))
        .when((F.octet_length(repo) > max_length) & (utf16_length(repo) > max_length), F.lit("too_long"))
    )
