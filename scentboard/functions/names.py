"""Normalize names so that spelling variants compare equal."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array_join, pandas_udf

from scentboard.functions.text import words


def normal_form(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, with words separated by single spaces.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF: apply it to distinct names.
    """

    # Defined locally so that it is serialized by value and executors need not import this package.
    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return array_join(words(to_nfc_lowercase(name)), " ")
