"""Extract the text of selected elements from possibly malformed HTML.

Spark's built-in functions cannot match nested tags or decode HTML5 entities,
so this step runs in Python on Arrow batches. All further text processing is done by Spark.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag name and the exact class attribute to match (None matches any).
Selector = tuple[str, str | None]

# Elements that never have a closing tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches, in order: a script or style with its content, a tag, a comment, a truncated tag, or a declaration.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style)(?=[\s/>]){_TAG_BODY} .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+)({_TAG_BODY})>
            | !--(?:-?>|.*?(?:--!?>|\Z))
            | /?[a-z].*+
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Eight digits already exceed the maximum code point, and thousands of digits would make decoding fail.
_OVERLONG_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


def _get_class_attribute(attributes: str) -> str | None:
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            return unescape("".join(values))
    return None


def iter_tag_attributes(page: str, tag: str) -> Iterator[dict[str, str]]:
    """Yield the attributes of each opening ``tag`` in document order. Duplicate attributes keep the first value."""
    for _, closing, name, attributes in map(re.Match.groups, _MARKUP.finditer(page)):
        if name and not closing and name.lower() == tag:
            yield {
                key.lower(): "".join(values)
                for key, *values in reversed(_ATTRIBUTE.findall(attributes))
            }


def find_elements(page: str, selectors: Sequence[Selector]) -> list[tuple[int, str]]:
    """Return the selector index and text of each matching element in a page, in document order."""
    # The split alternates between a text segment and the four capture groups of the markup that follows it.
    tokens = _MARKUP.split(_OVERLONG_ENTITY.sub(r"&#\1", page))
    texts = tokens[::5]
    target_tags = {tag for tag, _ in selectors}
    matches, end_positions = [], {}
    stack, open_counts = [], Counter()
    for pos, (closing, tag, attributes) in enumerate(
        zip(tokens[2::5], tokens[3::5], tokens[4::5]), 1
    ):
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            while open_counts[tag]:
                open_tag, start_pos = stack.pop()
                open_counts[open_tag] -= 1
                end_positions[start_pos] = pos
                if open_tag == tag:
                    break
            continue
        if tag in target_tags:
            candidates = ((tag, None), (tag, _get_class_attribute(attributes)))
            matches += [
                (index, pos)
                for index, selector in enumerate(selectors)
                if selector in candidates
            ]
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            end_positions[pos] = pos
        else:
            stack.append((tag, pos))
            open_counts[tag] += 1
    return [
        (index, "".join(map(unescape, texts[pos : end_positions.get(pos)])))
        for index, pos in matches
    ]


def element_texts(html: Column, selectors: Sequence[Selector]) -> Column:
    """Return an array of ``(selector, text)`` for the matching elements, in document order.

    ``selector`` is the index into ``selectors``. ``text`` is all descendant text with entities
    decoded, excluding comments, scripts and styles. An element ends at its own closing
    tag, where an enclosing element closes, or else at the end of the page.
    """
    selectors = [(tag.lower(), css_class) for tag, css_class in selectors]

    @F.arrow_udf("array<struct<selector: int, text: string>>")
    def extract(pages: pa.Array) -> pa.Array:
        matches = [find_elements(page.as_py() or "", selectors) for page in pages]
        return pa.array(
            matches,
            pa.list_(pa.struct([("selector", pa.int32()), ("text", pa.string())])),
        )

    return extract(html)
