"""Unicode forms of text, for comparing what people typed."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

UNSEEN = re.compile(r"[\s\u200b]+")


def bare_text(text: str) -> str:
    """NFKC form in lower case, without white space and zero-width spaces."""
    return UNSEEN.sub("", unicodedata.normalize("NFKC", text).lower())


@pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """NFKC form without outer white space; NULL stays NULL."""
    return names.map(lambda name: unicodedata.normalize("NFKC", name).strip(), na_action="ignore")
