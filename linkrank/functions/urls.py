"""URL parts used by the crawl operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column | str) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/`` (or the end).

    URLs are taken as written: a port, query or fragment before the first
    ``/`` stays part of the host.
    """
    col = F.col(url) if isinstance(url, str) else url
    scheme_end = F.instr(col, F.lit("://"))
    after_scheme = F.when(scheme_end > 0, F.substring(col, scheme_end + 3, F.length(col))).otherwise(col)
    return F.lower(F.substring_index(after_scheme, "/", 1))


def url_address(url: Column | str) -> Column:
    """The address of a page: the URL without its fragment, all before the third ``/`` in lower case.

    The same page may be linked with and without a fragment, and its scheme
    and host in any case.
    """
    col = F.substring_index(F.col(url) if isinstance(url, str) else url, "#", 1)
    site = F.substring_index(col, "/", 3)
    return F.concat(F.lower(site), F.substring(col, F.length(site) + 1, F.length(col)))
