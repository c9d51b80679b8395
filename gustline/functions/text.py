"""Canonical spelling of place names.

Spark has no Unicode normalisation function, so this is a vectorised pandas
UDF. Callers apply it to distinct keys after aggregation, never per message.
The UDF is built inside a factory so that its code travels with the task and
executors need not have this package installed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _canonical_udf():
    import unicodedata

    def canonical_series(values: pd.Series) -> pd.Series:
        return values.map(lambda s: unicodedata.normalize("NFC", s).strip(), na_action="ignore")

    return pandas_udf(canonical_series, T.StringType())


def canonical(col: Column) -> Column:
    """NFC form with leading and trailing white space removed; case and
    diacritics are kept. Null stays null."""
    return _canonical_udf()(col)
