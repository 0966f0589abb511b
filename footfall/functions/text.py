"""Text normalisation for comparing category names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, trim


def folded(text: Column) -> Column:
    """Trim spaces, normalise to Unicode NFC and convert to lower case.

    Spark has no built-in for Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values
    rather than to raw log rows.
    """

    @pandas_udf("string")
    def normalise_text(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFC", value).lower(),
            na_action="ignore",
        )

    return normalise_text(trim(text))
