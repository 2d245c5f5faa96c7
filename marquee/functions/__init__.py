"""Column expressions used by the film jobs."""

from marquee.functions.text import (
    extract_film_id,
    extract_money_text,
    matches_money_form,
    parse_minutes,
    parse_money,
    parse_release_date,
)
from marquee.functions.variant import (
    as_list,
    as_string,
    display_text,
    is_missing,
    joined_text,
    json_text,
    kind,
    parse_object,
)

__all__ = [
    "extract_film_id", "extract_money_text", "matches_money_form",
    "parse_minutes", "parse_money", "parse_release_date", "as_list",
    "as_string", "display_text", "is_missing", "joined_text", "json_text",
    "kind", "parse_object",
]
