"""Column expressions for normalizing text labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def normal_form(label: Column) -> Column:
    """Normalize ``label``: collapse runs of spaces and tabs to one space, trim, and lowercase ASCII letters."""
    return translate(
        trim(regexp_replace(label, r"[ \t]+", " ")), ascii_uppercase, ascii_lowercase
    )
