"""Parts and canonical form of web addresses, as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for addresses that sites commonly redirect to each other.

    Scheme, fragment, default port, a leading www. or m., tracking parameters
    and a trailing slash make no difference. Text without :// stays as it is.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_replace(F.regexp_extract(url, _PARTS, 3), r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid|sessionid)=[^&]*&?", "")
    return F.when(F.contains(url, F.lit("://")), F.concat(F.lit("http://"), host, path, F.regexp_replace(query, r"[?&]$", ""))).otherwise(url)
