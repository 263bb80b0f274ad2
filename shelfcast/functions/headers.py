"""Map sales file headers to roles (canonical column names).

Matching is case-insensitive. Each role tries its aliases in order and uses the leftmost exact
match, falling back to the leftmost header that contains an alias, ignoring spaces in both. Roles
are resolved independently, so a header such as "Holiday/Promotion" can map to two roles.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    from_json,
    get,
    instr,
    left,
    lit,
    map_from_arrays,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

Aliases = Mapping[str, Sequence[str]]

# Header aliases accepted for each role, most specific first.
HEADER_ALIASES: Aliases = {
    "date": ("date", "day", "timestamp"),
    "store_id": ("store_id", "store id", "store", "storeid"),
    "product_id": ("product_id", "product id", "product", "sku"),
    "units_sold": ("units_sold", "units sold", "units", "sales", "quantity"),
    "inventory_level": (
        "inventory_level",
        "inventory level",
        "inventory",
        "stock",
        "stock_level",
    ),
    "price": ("price", "unit_price", "unit price", "sale_price"),
    "is_promo": (
        "promo",
        "promotion",
        "is_promo",
        "on_promo",
        "holiday/promotion",
        "holiday_promotion",
    ),
    "is_holiday": ("holiday", "is_holiday", "holiday_flag"),
    "category": ("category", "product_category"),
    "region": ("region", "store_region"),
}

REQUIRED_ROLES = ("date", "store_id", "product_id")


def extend_aliases(extra: Aliases) -> Aliases:
    """Return each role's default aliases with the extra aliases appended.

    Raises:
        ValueError: If a role is unknown, or an alias is blank and so would match any header.
    """
    for role, role_aliases in extra.items():
        if role not in HEADER_ALIASES or not all(map(str.strip, role_aliases)):
            raise ValueError(
                f"Aliases need a known role and some text, not {role}={role_aliases}"
            )
    return {
        role: (*defaults, *extra.get(role, ()))
        for role, defaults in HEADER_ALIASES.items()
    }


def resolve_roles(
    headers: Sequence[str], aliases: Aliases = HEADER_ALIASES
) -> dict[str, int]:
    """Map each matched role to its header index, for headers known on the driver."""
    names = [header.strip().lower() for header in headers]
    index_by_role = {}
    for role, role_aliases in aliases.items():
        matches = [
            (name != alias, priority, index)
            for priority, alias in enumerate(map(str.lower, role_aliases))
            for index, name in enumerate(names)
            if _remove_spaces(alias) in _remove_spaces(name)
        ]
        if matches:
            index_by_role[role] = min(matches)[-1]
    return index_by_role


def role_positions(headers: Column, aliases: Aliases = HEADER_ALIASES) -> Column:
    """Map each role to its 1-based position in an array column of trimmed headers, or to null."""

    def resolve_positions(header: Column) -> Column:
        def match_exact(alias: Column) -> Column:
            position = array_position(header["names"], alias)
            return when(position > 0, position.cast("int"))

        def match_substring(alias: Column) -> Column:
            offset = instr(header["lines"], replace(alias, space))
            return when(offset > 0, size(split(left(header["lines"], offset), "\n")))

        def find_position(role_aliases: Column) -> Column:
            matches = (
                array_compact(transform(role_aliases, fn))
                for fn in (match_exact, match_substring)
            )
            return coalesce(*(get(positions, 0) for positions in matches))

        return transform(alias_lists, find_position)

    space = lit(" ")
    names = transform(
        headers, lambda text: translate(text, ascii_uppercase, ascii_lowercase)
    )
    # JSON escapes non-ASCII characters, so aliases get the same ASCII-only lowercasing as headers.
    alias_lists = from_json(
        lit(json.dumps([*aliases.values()]).lower()), "array<array<string>>"
    )
    # With one header per line, the first match's line number is the leftmost matching position.
    lines = replace(array_join(names, "\n"), space)
    normalized = array(struct(names.alias("names"), lines.alias("lines")))
    return map_from_arrays(
        lit(list(aliases)), transform(normalized, resolve_positions)[0]
    )


def _remove_spaces(text: str) -> str:
    return text.replace(" ", "")
