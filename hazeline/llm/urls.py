"""Column expressions for parsing URLs, resolving links and extracting alias URLs from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid|msclkid)=[^&]*&?"

# Comments and elements whose content is not page markup; an unclosed one extends to the end of the document.
_IGNORED_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template|textarea)\b.*?(?:</\1|\z))"
)

_CANONICAL_TAG_PATTERN = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?\s*canonical\b)\s[^<>]*>"""
)
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)\s[^<>]*>"""
)
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def _extract(text: Column, pattern: str, group: int = 0) -> Column:
    return coalesce(regexp_extract(text, pattern, group), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if missing."""
    return ascii_lower(_extract(url, _HOST_AND_PATH_PATTERN, 1))


def path_of(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract(url, _HOST_AND_PATH_PATTERN, 2)


def url_fingerprint(url: Column) -> Column:
    """Return a 128-bit hash of the normalized URL, or null if it has no host.

    Normalization removes the scheme, default port, fragment, tracking parameters and trailing slash.
    """
    query = regexp_replace(
        regexp_replace(
            _extract(url, r"://[^?#]*([^#]*)", 1), _TRACKING_PARAM_PATTERN, ""
        ),
        r"[?&]\z",
        "",
    )
    host = regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    normalized_url = concat(
        nullif(host, lit("")), regexp_replace(path_of(url), r"/\z", ""), query
    )
    return unhex(substring(sha2(normalized_url, 256), 1, 32))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    origin, link_path = _extract(base, r"(?s)\A.*?://[^/?#]*"), _extract(
        link, r"\A[^?#]*"
    )
    base_dir = concat(_extract(path_of(base), r"(?s)\A(.*)/", 1), lit("/"))
    path = when(link.startswith("/"), link_path).when(link_path == "", path_of(base))
    path = _remove_dot_segments(path.otherwise(concat(base_dir, link_path)))
    return (
        when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(link.startswith("#"), base)
        .otherwise(concat(origin, path, _extract(link, r"(?s)[?#].*")))
    )


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved target URLs of canonical links and meta refresh tags, ignoring comments and scripts."""
    tags = regexp_extract_all(
        regexp_replace(html, _IGNORED_HTML_PATTERN, ""),
        lit(f"{_CANONICAL_TAG_PATTERN}|{_REFRESH_TAG_PATTERN}"),
        0,
    )

    def extract_target(tag: Column) -> Column:
        link = when(tag.ilike("<link%"), _extract(tag, _HREF_PATTERN, 1)).otherwise(
            _extract(tag, _REFRESH_TARGET_PATTERN, 1)
        )
        return replace(link, lit("&amp;"), lit("&"))

    return array_remove(transform(tags, extract_target), "")
