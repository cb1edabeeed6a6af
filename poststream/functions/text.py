"""Text rules of the cleaning step and of the tag and host reports."""

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from poststream.schema import SAVE_PREFIXES


def null_sentinel(c: Column, sentinel: str) -> Column:
    """NULL when the value equals the placeholder exactly; otherwise unchanged."""
    return F.nullif(c, F.lit(sentinel))


def split_tags(c: Column) -> Column:
    """Split comma-joined tags; order, spaces, repeats and empty items are kept."""
    return F.split(c, ",", -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def strip_save_prefix(c: Column, prefixes: Iterable[str] = SAVE_PREFIXES) -> Column:
    """Drop one leading known prefix from a storage note; other text stays."""
    alternatives = "|".join(_regex_quote(p) for p in prefixes)
    if not alternatives:
        return c
    return F.regexp_replace(c, f"^(?:{alternatives})", "")


def normalize_tags(tags: Column) -> Column:
    """Trim, lower-case, drop empty items and keep the first of repeats, in order."""
    cleaned = F.transform(tags, lambda t: F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", "")))
    return F.array_distinct(F.filter(cleaned, lambda t: t != F.lit("")))


def image_host(src: Column) -> Column:
    """Lower-cased host between the first '://' and the next '/', ':', '?' or the end."""
    host = F.regexp_extract(src, r"(?s)^.*?://([^/:?]*)", 1)
    return F.when(F.instr(src, "://") > 0, F.lower(host))


def word_set(*cols: Column) -> Column:
    """Distinct lower-cased words of the given text columns; NULL columns add nothing."""
    parts = [F.coalesce(F.split(F.lower(c), r"(?U)\s+", -1), F.array().cast("array<string>")) for c in cols]
    words = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
