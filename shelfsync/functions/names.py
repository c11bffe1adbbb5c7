"""File names and URLs of attachments, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_filename(name: Column) -> Column:
    """Name a file the way the public copy stores it.

    Every dot but the last becomes '-', then space, '[', ']' and ';' become '_', '^', '^', '!'.
    A name without a dot gains a leading dot ('test 1' -> '.test_1').
    """
    parts = F.split(name, r"\.", -1)
    n = F.size(parts)
    head = F.array_join(F.slice(parts, 1, F.greatest(n - 1, F.lit(1))), "-")
    joined = F.when(n > 1, F.concat(head, F.lit("."), F.element_at(parts, -1))).otherwise(F.concat(F.lit("."), name))
    return F.translate(joined, " [];", "_^^!")


def numbered_name(name: Column, number: Column) -> Column:
    """The name with ``_<number>`` before its last dot, or at its end if it has none."""
    return F.regexp_replace(name, F.lit(r"(?s)^(.*?)((?:\.[^.]*)?)$"), F.concat(F.lit("$1_"), number.cast("string"), F.lit("$2")))


def symbol_file_name(symbols: Column, lang: Column) -> Column:
    """Attachment name built from a record's document symbols.

    Uses all symbols (only the first when there are more than three); characters
    ' /[]*:;' map to '__^^!#%', symbols are joined by '--' and '-<LANG>.pdf' is appended.
    """
    chosen = F.when(F.size(symbols) > 3, F.slice(symbols, 1, 1)).otherwise(symbols)
    encoded = F.transform(chosen, lambda s: F.translate(s, " /[]*:;", "__^^!#%"))
    return F.concat(F.array_join(encoded, "--"), F.lit("-"), lang, F.lit(".pdf"))


def url_host(url: Column) -> Column:
    """The whole authority part of a URL (between '//' and the next '/'), '' if none."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)


def link_host(url: Column) -> Column:
    """Host part of a link as the file checks read it: everything between '//' and the next
    '/' (port and query included), '' if there is no '//'."""
    return F.regexp_extract(url, r"//([^/]*)", 1)


def url_path(url: Column) -> Column:
    """Path of a URL without parameters, query or fragment."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^;?#]*)", 1)


def url_scheme(url: Column) -> Column:
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*)://", 1)


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes once, leaving '+' and stray '%' as they are."""
    protected = F.regexp_replace(F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.coalesce(F.try_url_decode(protected), text)


def percent_encode_path(path: Column) -> Column:
    """Percent-encode a URL path, keeping '/', like a default URL quote."""
    encoded = F.url_encode(path)
    for old, new in (("+", "%20"), ("%2F", "/"), ("%7E", "~"), ("*", "%2A")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded


def rebuild_file_url(url: Column) -> Column:
    """Scheme, host and right-trimmed path; the path is encoded only if it holds no escape."""
    path = F.rtrim(url_path(url))
    has_escape = percent_decode(path) != path
    new_path = F.when(has_escape, path).otherwise(percent_encode_path(path))
    return F.concat(url_scheme(url), F.lit("://"), url_host(url), new_path)


def last_segment(url: Column) -> Column:
    return F.element_at(F.split(url, "/", -1), -1)
