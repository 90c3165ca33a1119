"""URL helpers that Spark SQL lacks."""

from __future__ import annotations

import sys
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _resolve(base: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series(
        [None if b is None or r is None else urljoin(b, r) for b, r in zip(base, ref)], dtype=object
    )


def resolve_url(base: Column | str, ref: Column | str) -> Column:
    """Resolve ``ref`` against ``base`` as a browser does (RFC 3986).

    Absolute links pass through unchanged without leaving the JVM; only
    relative ones go through the vectorised Python resolver.
    """
    b = F.col(base) if isinstance(base, str) else base
    r = F.col(ref) if isinstance(ref, str) else ref
    return F.when(r.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), r).otherwise(_resolve(b, r))


def url_origin(url: Column | str) -> Column:
    """Scheme plus authority in lower case ('https://a.example')."""
    u = F.col(url) if isinstance(url, str) else url
    return F.lower(F.regexp_extract(u, r"^([^:/?#]+://[^/]*)", 1))


def last_path_segment(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(F.regexp_replace(u, r"[?#].*$", ""), r"([^/]*)$", 1)
