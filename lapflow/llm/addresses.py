"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without user info or port, or null if there is none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^:/?#\s]*)", 1)
        ),
        F.lit(""),
    )


def extract_host_suffix(host: Column, n_labels: int) -> Column:
    """Return the last ``n_labels`` labels of a host: 1 for the TLD, 2 for the domain.

    Returns null for single-label hosts and IP addresses.
    """
    return F.when(
        host.rlike(r"\.[^.0-9][^.]*$"), F.substring_index(host, ".", -n_labels)
    )
