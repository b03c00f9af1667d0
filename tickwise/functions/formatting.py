"""Number formatting for published text reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(values: pd.Series) -> pd.Series:
    # Shortest decimal that reads back to the same double, never with an
    # exponent, with at least one digit after the point; NULL stays NULL.
    return values.map(
        lambda v: None if v is None or pd.isna(v)
        else np.format_float_positional(float(v), unique=True, trim="0"))


@F.pandas_udf(T.StringType())
def plain_number(values: pd.Series) -> pd.Series:
    """Vectorised formatter for report columns (applied to report rows only)."""
    return _plain(values)
