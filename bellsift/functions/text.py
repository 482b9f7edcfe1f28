"""String column expressions, constant lookups and message templates."""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    from_json,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    try_element_at,
)

from bellsift.functions import ColumnOrName, as_column
from bellsift.functions.numbers import format_fixed, format_whole

WHITE_SPACE = r"\p{IsWhite_Space}"

_FIELD_FORMATS = {
    ",": format_whole,
    ".0f": partial(format_fixed, decimals=0),
    ",.0f": partial(format_fixed, decimals=0, grouped=True),
    ",.1f": partial(format_fixed, decimals=1, grouped=True),
    "+.1f": partial(format_fixed, decimals=1, plus=True),
    # Uppercase ASCII only, because loading the Unicode case tables takes seconds in each JVM.
    "upper": partial(translate, matching=ascii_lowercase, replace=ascii_uppercase),
}


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal that is sent to the JVM as one value and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def lookup_constant(mapping: Mapping[str, str], key: ColumnOrName) -> Column:
    """Look up a key in a constant mapping, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(dict(mapping))), "map<string,string>"), key
    )


def is_filled(cell: ColumnOrName) -> Column:
    """Check that a value is neither null nor empty. The result is never null."""
    text = as_column(cell)
    return text.isNotNull() & (text != "")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def last_word(text: ColumnOrName) -> Column:
    """Return the last whitespace-delimited word, or null if there is none."""
    return nullif(substring_index(normalize_whitespace(text), " ", -1), lit(""))


def normalize_path_separators(path: ColumnOrName) -> Column:
    """Replace every backslash in a path with `/`."""
    return replace(path, lit("\\"), lit("/"))


def file_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last `/`."""
    return substring_index(path, "/", -1)


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Render a template such as `{symbol}: {total_lot:,} Lot`.

    Each field resolves to the keyword argument of that name, falling back to the column of that name.
    Nulls render as empty strings.
    """
    parts: list[ColumnOrName] = []
    for literal, field, spec, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            value = values.get(field, field)
            parts.append(_FIELD_FORMATS[spec](value) if spec else value)
    return concat_ws("", *parts)
