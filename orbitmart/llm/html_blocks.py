"""Split HTML into leaf blocks: the runs of visible text between block-level tags."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that do not end a text block. All others do, including unknown ones.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as text.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes a <p>.
IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# The innermost path features are enough to describe a block, however deeply it is nested.
_MAX_PATH_FEATURES = 64
_TAG_PATH_DEPTH = 3
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-comments" or "tag-cookies" describe an element's content, not its role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no|tag|category)(?:[-_]|(?=[A-Z]))\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A leaf block with its text, tag path features and link density.

    ``marks`` holds the enclosing tags, the tokens of their classes, ids and roles (``.sidebar``),
    and the innermost tag (``>p``). ``route`` is the relative DOM path from the previous block:
    ``-1+1`` is one level up and one down, to a sibling. It distinguishes containers that have the
    same tags.
    """

    text: str
    marks: tuple[str, ...]
    link_share: float
    route: str


class _Element(NamedTuple):
    tag: str
    block_tag: str
    marks: tuple[str, ...]
    linked: bool
    hidden: bool


def split_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Tolerates missing and unmatched end tags, and runs in time linear in the page length.
    """
    blocks, text_buffer, link_length, levels_up, levels_down = [], [], 0, 0, 0
    stack, open_counts = [_Element("", "", (), False, False)], Counter()

    def flush_block(element: _Element) -> None:
        nonlocal link_length, levels_up, levels_down
        raw_text = "".join(text_buffer)
        if text := " ".join(raw_text.split()):
            path_features = (*element.marks, ">" + element.block_tag)
            relative_path = f"-{min(levels_up, _TAG_PATH_DEPTH)}+{min(levels_down, _TAG_PATH_DEPTH)}"
            blocks.append(
                Block(text, path_features, link_length / len(raw_text), relative_path)
            )
            levels_up = levels_down = 0
        text_buffer.clear()
        link_length = 0

    def close_element(tag: str) -> None:
        nonlocal levels_up, levels_down
        while True:
            element = stack.pop()
            open_counts[element.tag] -= 1
            if element.tag not in INLINE_TAGS:
                if text_buffer and not element.hidden:
                    flush_block(element)
                levels_up, levels_down = (
                    (levels_up, levels_down - 1) if levels_down else (levels_up + 1, 0)
                )
            if element.tag == tag:
                return

    parts = iter([*_MARKUP_PATTERN.split(page), None, None, None, None])
    for text, _, slash, tag, attributes in zip(*[parts] * 5):
        parent = stack[-1]
        if text and not parent.hidden:
            text_buffer.append(html.unescape(text))
            link_length += parent.linked * len(text_buffer[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text_buffer.append(" ")
        elif slash:
            if open_counts[tag]:
                close_element(tag)
        else:
            if tag not in INLINE_TAGS and not (parent.hidden and parent.tag != "p"):
                if text_buffer:
                    flush_block(parent)
                while stack[-1].block_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                    close_element(stack[-1].block_tag)
            if tag not in VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
                stack.append(_open_element(stack[-1], tag, attributes))
                open_counts[tag] += 1
                levels_down += tag not in INLINE_TAGS
            if attributes == "/" and tag not in VOID_TAGS:
                close_element(tag)
    flush_block(stack[-1])
    return blocks


def _open_element(parent: _Element, tag: str, attributes: str) -> _Element:
    hidden = parent.hidden or tag in HIDDEN_TAGS
    attribute_features = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role"):
            parts = _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", value))
            attribute_features += ["." + part.lower() for part in parts]
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hidden = True
    if tag in INLINE_TAGS:
        return _Element(
            tag, parent.block_tag, parent.marks, parent.linked or tag == "a", hidden
        )
    if tag in ("html", "body"):
        return _Element(tag, tag, parent.marks, False, False)
    tag_feature = (
        "article header" if tag == "header" and "article" in parent.marks else tag
    )
    # Some site generators wrap the whole page in a form, which should not count as boilerplate.
    if tag == "form" and not parent.marks:
        tag_feature = "outer form"
    path = dict.fromkeys((*parent.marks, tag_feature, *attribute_features))
    if tag in ("article", "main"):
        path.pop("form", None)
    path_features = tuple(path)[-_MAX_PATH_FEATURES:]
    return _Element(tag, tag, path_features, parent.linked, hidden)
