"""Helpers for inferring process roles from tag names and resolving the tags in a request."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Keywords for each process role, matched as case-insensitive substrings of the tag name.
ROLE_KEYWORDS = {
    "inflow": ("inflow",),
    "outflow": ("outflow",),
    "aeration": ("aeration", "blower"),
    "do": ("do",),
    "mlss": ("mlss",),
}


def filter_by_role(tags: Iterable[str], role: str) -> list[str]:
    """Return the tags that match a role, preserving order. A tag may match several roles."""
    return [
        tag
        for tag in tags
        if any(keyword in tag.lower() for keyword in ROLE_KEYWORDS[role])
    ]


def has_role(tag: str, role: str) -> str:
    """Build the SQL predicate equivalent to ``filter_by_role``, for tag names stored in a column."""
    return (
        "("
        + " OR ".join(
            f"contains(lower({tag}), '{keyword}')" for keyword in ROLE_KEYWORDS[role]
        )
        + ")"
    )


def resolve_targets(
    columns: Sequence[str], targets: Sequence[str] | None = None
) -> list[str]:
    """Return the target columns to forecast, defaulting to all outflow columns."""
    target_cols = list(dict.fromkeys(targets or filter_by_role(columns, "outflow")))
    if not target_cols:
        raise ValueError("No target was named and there is no outflow column.")
    require_columns(columns, target_cols, "target")
    return target_cols


def require_columns(
    columns: Sequence[str], required: Iterable[str], label: str
) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"Unknown {label}: {', '.join(map(repr, missing))}")


def resolve_tags(entries: Iterable[str], target: str = "") -> list[str]:
    """Split and trim comma-separated entries, append the target, and deduplicate while preserving order."""
    tag_groups = (
        map(str.strip, entry.split(",")) if "," in entry else [entry]
        for entry in entries
    )
    tags = [tag for group in tag_groups for tag in group]
    return list(dict.fromkeys([*tags, target] if target else tags))


def requested_tags(entries: str, target: str) -> str:
    """Build the SQL expression equivalent to ``resolve_tags``, for a table of requests."""
    trimmed = r"regexp_replace(piece, r'(?U)^\s+|\s+\z', '')"
    entry_tags = f"IF(contains(entry, ','), transform(split(entry, ','), piece -> {trimmed}), array(entry))"
    tags = f"flatten(transform({entries}, entry -> {entry_tags}))"
    return f"array_distinct(IF({target} = '', {tags}, array_append({tags}, {target})))"
