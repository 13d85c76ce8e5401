"""URL parsing expressions. URLs are used as is, without trimming, decoding or validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitedelta.settings import Site

UNKNOWN = "unknown"
NO_CAMPAIGN = "(none)"


def fill_missing(value: Column, default: object = UNKNOWN) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def is_web_url(url: Column, host: str = "") -> Column:
    """Check whether the URL starts with ``http://`` or ``https://``, followed by ``host``."""
    return url.startswith(f"https://{host}") | url.startswith(f"http://{host}")


def is_site_url(url: Column, site: Site) -> Column:
    """Check whether the URL belongs to the site, returning false for null.

    Matching is case-sensitive. The host is matched as a prefix, so longer hosts also match.
    """
    matches = (
        url.rlike(site.pattern) if site.host is None else is_web_url(url, site.host)
    )
    return url.isNotNull() & matches


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from the URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def extract_host(url: Column) -> Column:
    """Return the lowercase host including any port, or ``unknown`` for a non-HTTP(S) URL."""
    host = F.lower(F.regexp_extract(url, r"\Ahttps?://([^/?#]*)", 1))
    return F.when(is_web_url(url), host).otherwise(UNKNOWN)


def extract_section(url: Column) -> Column:
    """Return the first path segment: empty for a home page, ``unknown`` for a non-HTTP(S) URL."""
    section = F.regexp_extract(url, r"\Ahttps?://[^/?#]*+/([^/?#]*)", 1)
    return F.when(is_web_url(url), section).otherwise(UNKNOWN)


def extract_campaign_source(url: Column) -> Column:
    """Return the query's first ``utm_source`` in lowercase, or ``(none)`` if missing or empty."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    source = F.regexp_extract(query, r"(?:\A|&)utm_source=([^&]*)", 1)
    has_source = url.contains("utm_source=") & (source != "")
    return F.when(has_source, F.lower(source)).otherwise(NO_CAMPAIGN)
