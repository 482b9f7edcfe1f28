"""Extract elements, attributes and text from saved HTML pages.

Normalize each page once with `tidy`. After that every `<name ...>` in it is a real tag, so the other
functions can use regular expressions without building a DOM tree or leaving the JVM. An element's
end is found by counting the opening and closing tags of its tag family, so elements may nest to any
depth. Call `insert_implied_end_tags` before parsing tables or paragraphs, which may omit end tags.

Repeated groups use possessive quantifiers to avoid backtracking and stack overflows, regardless
of page length.
"""

import re
from dataclasses import dataclass
from html import escape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    concat,
    conv,
    decode,
    exists,
    get,
    instr,
    left,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from bellsift.functions import ColumnOrName, as_column, let
from bellsift.functions.text import WHITE_SPACE, lookup_constant

# Characters that stay escaped in normalized HTML. `&` comes last to prevent double decoding.
_ESCAPES = {character: escape(character) for character in "<>\"'&"}

# Spark map lookups are linear scans, so the entities that browsers emit come first.
_NAMED_ENTITIES = {
    name: escape(html5[name])
    for name in ("nbsp;", "amp;", "lt;", "gt;", "quot;", *html5)
    if name.endswith(";")
}
# Code point overrides: browsers decode 128 to 159 as Windows-1252, and markup characters stay escaped.
_SPECIAL_CODE_POINTS = {
    **{
        str(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
        for code in range(128, 160)
    },
    **{str(ord(character)): escaped for character, escaped in _ESCAPES.items()},
}

_TAG_START = "</?[a-zA-Z]"
_COMMENT_SCRIPT_OR_STYLE = r"(?is:<(?:!--.*?(?:-->|\z)|script[\s/>].*?(?:</script\s*>|\z)|style[\s/>].*?(?:</style\s*>|\z)))"
_ANY_TAG = rf"""{_TAG_START}[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>"""
_PLAIN_TAG = (
    r"""<(?![!]|(?i:s(?:cript|tyle))[\s/>])[^<>"']*+(?:"[^<>"]*+"[^<>"']*+)*+>"""
)
_PLAIN_MARKUP_RUN = rf"(?:[^<]++|{_PLAIN_TAG})++"
_NORMALIZED_TAG = "<[a-zA-Z/!][^>]*+>"

# Synthetic element that wraps rows directly under a table, so that every row belongs to a row group.
_ROW_GROUP = "rowgroup"
_CELL_TAGS = "t[hd]"
_ROW_GROUP_TAGS = f"(?:t(?:head|body|foot)|{_ROW_GROUP})"
_TABLE_TAGS = f"{_CELL_TAGS}|tr|table|{_ROW_GROUP_TAGS}"
# Elements in the same tag family close each other, so their tags are counted together.
_TAG_FAMILY_PATTERNS = {
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "thead": _ROW_GROUP_TAGS,
    "tbody": _ROW_GROUP_TAGS,
    "tfoot": _ROW_GROUP_TAGS,
}
# Elements whose tags implicitly close an open paragraph, per the HTML standard.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|caption|center|dd|details|dialog|dir|div|dl|dt|fieldset|figcaption|"
    "figure|footer|form|h[1-6]|header|hgroup|hr|li|main|menu|nav|ol|p|pre|search|section|summary|ul"
)


def _sanitize_markup(page: Column) -> Column:
    """Tokenize the page and sanitize the few special tokens between long runs of plain markup."""

    def sanitize_token(token: Column) -> Column:
        escaped = regexp_replace(
            regexp_replace(token, r"(?!\A)<", "&lt;"), r">(?!\z)", "&gt;"
        )
        needs_escaping = token.rlike(rf"\A(?!{_PLAIN_TAG}){_TAG_START}")
        return when(token == "", "<!>").when(needs_escaping, escaped).otherwise(token)

    tokens = regexp_extract_all(
        page, lit(f"{_COMMENT_SCRIPT_OR_STYLE}|({_PLAIN_MARKUP_RUN}|{_ANY_TAG}|<)"), 1
    )
    return array_join(transform(tokens, sanitize_token), "")


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as `#233;` or `#xE9;`, returning null for any other input."""
    digits = coalesce(
        conv(regexp_extract(entity, "#[xX]0*([0-9a-fA-F]{1,6});", 1), 16, 10),
        regexp_extract(entity, "#0*([0-9]{1,7});", 1),
    )
    code_point = digits.try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
    decoded = coalesce(
        lookup_constant(_SPECIAL_CODE_POINTS, digits),
        character,
        lit("\N{REPLACEMENT CHARACTER}"),
    )
    return when(entity.rlike(r"\A#(?:[0-9]+|[xX][0-9a-fA-F]+);"), decoded)


def _decode_entities(page: Column) -> Column:
    """Decode HTML entities, keeping reserved markup characters escaped."""

    def decode_segment(segment: Column, index: Column) -> Column:
        end = instr(segment, ";")
        entity = left(segment, end)
        character = coalesce(
            lookup_constant(_NAMED_ENTITIES, entity), _decode_numeric_entity(entity)
        )
        decoded = coalesce(
            concat(character, substr(segment, end + 1)), concat(lit("&"), segment)
        )
        return when(index == 0, segment).otherwise(decoded)

    return array_join(transform(split(page, "&"), decode_segment), "")


def tidy(page: ColumnOrName) -> Column:
    """Normalize a page so that only real tags match the tag patterns.

    Comments, scripts and styles become the placeholder tag `<!>`, which still separates the
    surrounding text, and angle brackets inside attribute values are escaped.
    """
    return _decode_entities(_sanitize_markup(as_column(page)))


def _until_tag_pattern(tag_names: str) -> str:
    """Build a regex matching everything before the next opening or closing tag in `tag_names`."""
    return rf"(?>[^<]*)(?:<(?!/?(?:{tag_names})[\s/>])[^<]*)*+"


def insert_implied_end_tags(page: ColumnOrName) -> Column:
    """Insert the implied end tags of paragraphs, cells, rows and row groups into a normalized page.

    Each table tag determines which table elements are open, and the next one determines which of them close.
    No stack is needed, and tables may nest to any depth. A page with no missing end tags keeps its structure.
    Browser-saved pages already have all their end tags, so a single search checks for gaps before rewriting.
    """
    # Tag to insert -> (relevant tags, required preceding tag, required following tag).
    rules = {
        "</p>": (f"{_BLOCK_TAGS}|{_TABLE_TAGS}", "p", r"(?!/p[\s/>])[^\s>]+"),
        "</td>": (
            _TABLE_TAGS,
            f"{_CELL_TAGS}|/table",
            f"{_CELL_TAGS}|/?tr|/?{_ROW_GROUP_TAGS}|/table",
        ),
        "</tr>": (_TABLE_TAGS, f"tr|/{_CELL_TAGS}", f"tr|/?{_ROW_GROUP_TAGS}|/table"),
        f"<{_ROW_GROUP}>": (_TABLE_TAGS, f"table|/{_ROW_GROUP_TAGS}", "tr"),
        f"</{_ROW_GROUP}>": (
            _TABLE_TAGS,
            f"{_ROW_GROUP_TAGS}|/tr",
            f"{_ROW_GROUP_TAGS}|/table",
        ),
    }
    gap_patterns = {
        tag: rf"(?:{preceding})(?=[\s/>]){_until_tag_pattern(relevant_tags)}(?=<(?:{following})[\s/>])"
        for tag, (relevant_tags, preceding, following) in rules.items()
    }

    def insert_missing_tags(markup: Column) -> Column:
        repaired = markup
        for tag, pattern in gap_patterns.items():
            repaired = regexp_replace(repaired, f"(?i)<{pattern}", f"$0{tag}")
        return when(
            markup.rlike(f"(?i)<(?:{'|'.join(gap_patterns.values())})"), repaired
        ).otherwise(markup)

    return let(as_column(page), insert_missing_tags)


def _unescape(text: Column) -> Column:
    for character, escaped in _ESCAPES.items():
        text = replace(text, lit(escaped), lit(character))
    return text


def text_of(fragment: ColumnOrName) -> Column:
    """Extract all text from a normalized fragment, preserving whitespace."""
    return _unescape(regexp_replace(fragment, _NORMALIZED_TAG, ""))


def trimmed_text_of(fragment: ColumnOrName) -> Column:
    """Trim each text node of a normalized fragment and concatenate them without a separator."""
    whitespace = f"{WHITE_SPACE}(?<!{WHITE_SPACE}{{2}}){WHITE_SPACE}*+"
    strip_pattern = rf"{_NORMALIZED_TAG}{WHITE_SPACE}*+|\A{whitespace}|{whitespace}(?={_NORMALIZED_TAG}|\z)"
    return _unescape(regexp_replace(fragment, strip_pattern, ""))


def _until_attribute_pattern(name: str) -> str:
    """Build a regex matching from the end of a tag name to the end of the given attribute name."""
    target_attribute = rf"{re.escape(name)}(?=[\s=/>])"
    other_attribute = r"""[^\s=/>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
    return rf"[\s/]*+(?:(?!{target_attribute}){other_attribute}[\s/]*+)*+{target_attribute}"


def _extract_or_null(fragment: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of a pattern anchored at the start. Unlike `regexp_extract`, return null if there is no match."""
    return get(regexp_extract_all(fragment, lit(rf"(?is)\A{pattern}"), 1), 0)


def get_attribute(tag: ColumnOrName, name: str) -> Column:
    """Return the decoded value of an opening tag's attribute, or null if the attribute is missing."""
    value_pattern = (
        r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<=[=\s])[^\s>]*+|)"""
    )
    return _unescape(
        _extract_or_null(
            tag, rf"<[^\s/>]++{_until_attribute_pattern(name)}{value_pattern}"
        )
    )


@dataclass(frozen=True)
class Element:
    """An element selector for normalized HTML, e.g. `Element("div").where("id", "prices").first(page)`.

    `name` is a regex, so `t[hd]` matches both cell types; the default matches any element. As in
    HTML, names are case-insensitive and attribute values are case-sensitive. A fragment may be
    evaluated twice, so wrap expensive expressions in `let`.
    """

    name: str = r"[a-z][^\s/>]*+"
    condition: str = ""

    def where(self, attribute: str, value: str) -> "Element":
        """Select elements whose attribute equals `value`."""
        return self._with_value(attribute, "{value}(?=[{end}])", value)

    def where_word(self, attribute: str, word: str) -> "Element":
        """Select elements whose attribute contains `word` as a whitespace-separated token, as in `class`."""
        return self._with_value(
            attribute, r"(?:[^{end}\s]*+[^{end}\S])*?{value}(?=[{end}\s])", word
        )

    def where_part(self, attribute: str, substring: str) -> "Element":
        """Select elements whose attribute contains `substring`."""
        return self._with_value(attribute, "[^{end}]*?{value}", substring)

    def _with_value(self, attribute: str, template: str, value: str) -> "Element":
        delimiters = {'"': '"', "'": "'", """(?!["'])""": r"\s>"}
        pattern = "|".join(
            start + template.format(value=re.escape(value), end=end)
            for start, end in delimiters.items()
        )
        return Element(
            self.name, rf"{_until_attribute_pattern(attribute)}\s*+=\s*+(?-i:{pattern})"
        )

    @property
    def _opening(self) -> str:
        return rf"<{self.name}(?=[\s/>]){self.condition}[^>]*+>"

    @property
    def _flat(self) -> str:
        """Regex matching everything up to the next opening or closing tag in this tag family."""
        return _until_tag_pattern(_TAG_FAMILY_PATTERNS.get(self.name, self.name))

    @property
    def _start_of_content(self) -> str:
        """Regex group capturing the inner HTML, stopping after the `<` of any nested tag in the same family."""
        return f"({self._flat}(?:<(?!/))?)"

    def _pieces(self, fragment: ColumnOrName) -> Column:
        """Split the fragment at the `<` of every tag in this family. Segment 0 precedes the first tag."""
        # Unlike `split`, this doesn't recompile the regex for every fragment.
        return regexp_extract_all(
            concat(lit("<"), fragment), lit(f"(?i)<({self._flat})"), 1
        )

    def _content_after(self, prefix_pattern: str, fragment: ColumnOrName) -> Column:
        """Extract the content between `prefix_pattern` and the first unmatched closing tag in this family.

        That closing tag is preceded by equal numbers of opening and closing tags. It is usually the
        next tag in the family, in which case the rest of the fragment is not scanned.
        """

        def extract_balanced(segments: Column) -> Column:
            unmatched = F.filter(
                _tag_indexes(segments, closing=True),
                lambda index, rank: index == 2 * rank + 1,
            )
            return array_join(
                F.slice(segments, 1, coalesce(get(unmatched, 0), array_size(segments))),
                "<",
            )

        def extract_content(candidate: Column) -> Column:
            remainder = _extract_or_null(fragment, f"{prefix_pattern}(.*)")
            return when(
                candidate.endswith("<"), let(self._pieces(remainder), extract_balanced)
            ).otherwise(candidate)

        return let(
            _extract_or_null(fragment, prefix_pattern + self._start_of_content),
            extract_content,
        )

    def occurs_in(self, fragment: ColumnOrName) -> Column:
        """Check whether the fragment contains a matching element."""
        return as_column(fragment).rlike(f"(?i){self._opening}")

    def opening_tags(self, fragment: ColumnOrName) -> Column:
        """Return the opening tags of all matching elements in document order, for use with `get_attribute`."""
        return regexp_extract_all(fragment, lit(f"(?i){self._opening}"), 0)

    def every(self, fragment: ColumnOrName) -> Column:
        """Return the inner HTML of all matching elements, at any depth, in document order."""

        def extract_all(segments: Column) -> Column:
            def extract_content(element: Column) -> Column:
                markup = array_join(
                    F.slice(segments, element["tag"] + 1, element["pieces"]), "<"
                )
                return substr(markup, instr(segments[element["tag"]], ">") + 1)

            elements = _match_tag_pairs(segments)
            if self.condition or self.name in _TAG_FAMILY_PATTERNS:
                opening_pattern = rf"(?i)\A{self._opening.removeprefix('<')}"
                elements = F.filter(
                    elements,
                    lambda element: segments[element["tag"]].rlike(opening_pattern),
                )
            return transform(elements, extract_content)

        def resolve_nesting(candidates: Column) -> Column:
            is_nested = exists(candidates, lambda candidate: candidate.endswith("<"))
            return when(is_nested, let(self._pieces(fragment), extract_all)).otherwise(
                candidates
            )

        return let(
            regexp_extract_all(
                fragment, lit(f"(?i){self._opening}{self._start_of_content}"), 1
            ),
            resolve_nesting,
        )

    def first(self, fragment: ColumnOrName) -> Column:
        """Return the inner HTML of the first matching element, or null if there is none."""
        return self._content_after(f".*?{self._opening}", fragment)

    def first_or_whole(self, fragment: ColumnOrName) -> Column:
        """Return the inner HTML of the first matching element, or the whole fragment if there is none."""
        return self._content_after(f"(?:.*?{self._opening})?", fragment)


def _tag_indexes(segments: Column, closing: bool) -> Column:
    """Return the indexes of segments that start with a closing tag, or an opening tag if `closing` is False."""
    indexes = transform(
        segments, lambda segment, index: when(segment.startswith("/") == closing, index)
    )
    return F.filter(indexes, lambda index: index > 0)


def _match_tag_pairs(segments: Column) -> Column:
    """Return each opening tag's index (`tag`) and segment count (`pieces`) up to its closing tag or the end of input.

    A tag's depth is derived from its index and its zero-based rank among the opening or closing tags.
    After sorting by depth, every opening tag immediately precedes its closing tag.
    """

    def annotate_opening(index: Column, rank: Column) -> Column:
        return struct(
            (2 * rank + 1 - index).alias("depth"),
            index.alias("tag"),
            lit(True).alias("opens"),
        )

    def annotate_closing(index: Column, rank: Column) -> Column:
        return struct(
            (index - 2 * rank - 2).alias("depth"),
            index.alias("tag"),
            lit(False).alias("opens"),
        )

    def pair_tags(sorted_tags: Column) -> Column:
        def build_span(tag: Column, position: Column) -> Column:
            next_tag = get(sorted_tags, position + 1)
            end = when(next_tag["depth"] == tag["depth"], next_tag["tag"]).otherwise(
                array_size(segments)
            )
            return when(
                tag["opens"],
                struct(tag["tag"].alias("tag"), (end - tag["tag"]).alias("pieces")),
            )

        return sort_array(array_compact(transform(sorted_tags, build_span)))

    starts = _tag_indexes(segments, closing=False)
    ends = _tag_indexes(segments, closing=True)
    return let(
        sort_array(
            concat(
                transform(starts, annotate_opening), transform(ends, annotate_closing)
            )
        ),
        pair_tags,
    )
