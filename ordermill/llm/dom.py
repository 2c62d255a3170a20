"""Parses possibly malformed HTML into a tree of block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how the parser handles them.
_PROSE_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer form header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe".split()
)
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME = re.compile("[a-z]+")
_CAMEL_HUMP = re.compile("(?<=[a-z])(?=[A-Z])")


@dataclass(eq=False)
class Node:
    """A block element. Prose siblings with the same label, such as paragraphs, share one node."""

    label: str
    children: list["Node"] = field(default_factory=list)


class Block(NamedTuple):
    """A text block. `region` is 2 inside an article element, 1 inside the main element, else 0.

    `furniture` is the number of enclosing elements marked as boilerplate.
    """

    node: Node
    text: str
    linked_chars: int
    furniture: int
    region: int


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    unseen: bool
    furniture: int
    region: int


def parse(html: str) -> tuple[Node, list[Block]]:
    """Return a page's tree and its visible text blocks in order, decoded and whitespace-normalized."""
    builder = _DomBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.root, builder.blocks


def _extract_attribute_keywords(attrs: dict[str, str], in_article: bool) -> list[str]:
    """Extract keywords from an element's class, role and id attributes."""
    classes, ids, roles = (
        _tokenize_attribute(attrs.get(name, "")) for name in ("class", "id", "role")
    )
    # Within an article, an id such as "related-work" usually just repeats a heading.
    return (
        classes
        + roles
        + ([] if in_article and not _BOILERPLATE_KEYWORDS.issuperset(ids) else ids)
    )


def _tokenize_attribute(value: str) -> list[str]:
    """Tokenize an attribute, emitting camel case both whole (`sideBar`) and split (`commentList`)."""
    if _CAMEL_HUMP.search(value):
        value = f"{value} {_CAMEL_HUMP.sub('-', value)}"
    return _NAME.findall(_DESCRIPTIVE_CLASS.sub("", value.lower()))


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root, self.blocks = Node("page"), []
        self._stack = [_OpenElement("", self.root, False, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._prose: dict[tuple[Node, str], Node] = {}
        self._parts, self._linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
            self.handle_endtag("p")
            while self._stack[-1].tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self.handle_endtag(self._stack[-1].tag)
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._opened(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS and not self._stack[-1].unseen:
                self.end_block()
            self._stack.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, node, _, boilerplate_depth, region = self._stack[-1]
            self.blocks.append(
                Block(node, text, self._linked_chars, boilerplate_depth, region)
            )
        self._parts, self._linked_chars = [], 0

    def _opened(self, tag: str, attrs: dict[str, str]) -> _OpenElement:
        _, node, is_ignored, boilerplate_depth, region = self._stack[-1]
        keywords = (
            [tag, *_extract_attribute_keywords(attrs, in_article=region == 2)]
            if attrs
            else [tag]
        )
        # A header inside the article or main element holds the headline, so it is not boilerplate.
        is_boilerplate = any(
            word in _BOILERPLATE_KEYWORDS and (word != "header" or not region)
            for word in keywords
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_ignored = is_ignored or is_hidden or tag in _IGNORED_TAGS
        if tag not in _BLOCK_TAGS or is_ignored:
            # In a code block, a class such as "comment" is only for syntax highlighting.
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            return _OpenElement(
                tag,
                node,
                is_ignored or (is_boilerplate and not in_code),
                boilerplate_depth,
                region,
            )
        boilerplate_depth += is_boilerplate
        if tag == "main" or attrs.get("role") == "main":
            boilerplate_depth, region = 0, max(region, 1)
        node = self._child(node, tag, ".".join(keywords[:2]))
        return _OpenElement(
            tag, node, False, boilerplate_depth, 2 if tag == "article" else region
        )

    def _child(self, parent: Node, tag: str, label: str) -> Node:
        if (parent, label) in self._prose:
            return self._prose[parent, label]
        parent.children.append(Node(label))
        if tag in _PROSE_TAGS:
            self._prose[parent, label] = parent.children[-1]
        return parent.children[-1]
