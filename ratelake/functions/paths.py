"""Parts of document addresses: scheme, host or bucket, key and file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOUD_SCHEMES = ("s3", "gs")
FETCH_SCHEMES = ("http", "https")


def uri_parts(uri: Column) -> dict[str, Column]:
    """Split ``scheme://host/key?query`` into columns; the query string is dropped."""
    scheme = F.lower(F.regexp_extract(uri, r"^([^:/?#]+)://", 1))
    rest = F.regexp_extract(uri, r"^[^:/?#]+://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*/?([^?]*)", 1)
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    return {
        "scheme": scheme,
        "host": host,
        "key": path,
        "file_name": file_name,
        "cloud": scheme.isin(*CLOUD_SCHEMES),
        "fetch": scheme.isin(*FETCH_SCHEMES),
    }
