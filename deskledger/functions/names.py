"""Helpers for quoting and sanitizing column and table names from source files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a case-insensitively unique name, adding a suffix such as `_2` on collision."""
    return _add_numeric_suffixes({name: name for name in names}, reserved)


def catalog_names(names: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each name to a catalog-safe identifier: word characters only and case-insensitively unique.

    Names that need no sanitizing take priority on collision. The mapping preserves the order of `names`.
    """
    base_names = {
        name: re.sub(r"\W", "_", name, flags=re.ASCII).lstrip("_") or "unnamed"
        for name in names
    }
    unchanged_first = sorted(
        base_names.items(), key=lambda pair: pair[1].lower() != pair[0]
    )
    return base_names | _add_numeric_suffixes(dict(unchanged_first), reserved)


def _add_numeric_suffixes(
    base_names: Mapping[str, str], reserved: Iterable[str]
) -> dict[str, str]:
    used_names = {name.lower() for name in reserved}
    unique_names = dict(base_names)
    for name, base_name in base_names.items():
        suffix = 1
        while unique_names[name].lower() in used_names:
            suffix += 1
            unique_names[name] = f"{base_name}_{suffix}"
        used_names.add(unique_names[name].lower())
    return unique_names
