"""Wrapper induction: infer a site's template using simple tree matching (Yang, 1991)."""

from collections import Counter, defaultdict
from collections.abc import Iterable

from ordermill.llm.dom import Block, Node, parse
from ordermill.llm.tree_matching import match_trees

_MIN_PAGES = 3  # With fewer pages, matching text may be a coincidence.
_CONSTANT_TEXT_RATIO = 0.8
_LINK_DENSITY_THRESHOLD = 0.6
_NOVEL_TEXT_RATIO = 0.25
_CONTAINER_TEXT_RATIO = 2 / 3
_ARTICLE_TEXT_RATIO = 0.2  # Exceeds a byline's or summary's share of the variable text.


def extract_site(pages: Iterable[str]) -> list[str]:
    """Extract the main text of each page. All pages must come from the same site.

    Each page is aligned with a wrapper tree, which is extended with any unmatched nodes. Text
    that is constant within a slot (a wrapper node) is treated as template. Variable slots are
    treated as content unless they are mostly links, are marked up as boilerplate, are repeated
    records after the article, or fall outside the article.
    """
    wrapper = Node("page")
    aligned = [_align(wrapper, *parse(html)) for html in pages]
    template = _find_template_texts(_select_distinct_pages(aligned))
    menu_slots = _find_menu_slots(aligned)
    candidates = [
        [
            b
            for b in blocks
            if (b.node, b.text) not in template and b.node not in menu_slots
        ]
        for blocks in aligned
    ]
    comment_slots = _find_trailing_record_slots(wrapper, candidates)
    candidates = [
        [b for b in page if b.region == 2 or b.node not in comment_slots]
        for page in candidates
    ]
    content_slots = _find_content_slots(wrapper, candidates)
    return [
        "\n\n".join(
            b.text
            for b in _extract_declared_article(blocks)
            if b.region or b.node in content_slots
        )
        for blocks in candidates
    ]


def _align(wrapper: Node, root: Node, blocks: list[Block]) -> list[Block]:
    """Map a page's blocks to wrapper slots, adding unmatched subtrees to `wrapper` in place."""
    slot_by_node = {node: slot for slot, node in match_trees(wrapper, root)}
    for node, slot in slot_by_node.items():
        position = 0
        for child in node.children:
            if child in slot_by_node:
                position = slot.children.index(slot_by_node[child], position)
            else:
                slot.children.insert(position, child)
            position += 1
    return [
        block._replace(node=slot_by_node.get(block.node, block.node))
        for block in blocks
    ]


def _extract_declared_article(blocks: list[Block]) -> list[Block]:
    """Return the non-boilerplate blocks in the page's most specific declared content region.

    Boilerplate markup enclosing the page's only article with a headline, such as a page-wide
    form, is treated as layout and ignored.
    """
    non_boilerplate = [block for block in blocks if not block.furniture]
    if region := max((block.region for block in non_boilerplate), default=0):
        return [block for block in non_boilerplate if block.region == region]
    article_blocks = [block for block in blocks if block.region == 2]
    layout_level = min(
        (block.furniture for block in article_blocks if _is_headline(block.node)),
        default=0,
    )
    enclosed = [block for block in article_blocks if block.furniture == layout_level]
    if sum(_is_headline(block.node) for block in enclosed) != 1:
        return non_boilerplate
    return max(
        non_boilerplate,
        enclosed,
        key=lambda candidate: sum(len(block.text) for block in candidate),
    )


def _select_distinct_pages(pages: list[list[Block]]) -> list[list[Block]]:
    """Drop near-duplicate pages so that a repeated article is not mistaken for template text."""
    seen: set[str] = set()
    distinct_pages = []
    for blocks in pages:
        article = _extract_declared_article(blocks)
        novel_chars = sum(
            len(block.text) for block in article if block.text not in seen
        )
        if novel_chars > _NOVEL_TEXT_RATIO * sum(
            len(block.text) for block in article if block.region
        ):
            distinct_pages.append(blocks)
        seen.update(block.text for block in article)
    return distinct_pages


def _find_template_texts(pages: list[list[Block]]) -> set[tuple[Node, str]]:
    """Find `(slot, text)` pairs whose text is near-constant or one of a few recurring values."""
    text_counts = Counter(
        pair for blocks in pages for pair in {(b.node, b.text) for b in blocks}
    )
    pages_per_slot = Counter(
        slot for blocks in pages for slot in {block.node for block in blocks}
    )
    total_chars = Counter()
    recurring_chars = Counter()
    for (slot, text), count in text_counts.items():
        total_chars[slot] += count * len(text)
        recurring_chars[slot] += count * len(text) * (count > 1)
    return {
        (slot, text)
        for (slot, text), count in text_counts.items()
        if count > 1
        and pages_per_slot[slot] >= _MIN_PAGES
        and max(count / pages_per_slot[slot], recurring_chars[slot] / total_chars[slot])
        >= _CONSTANT_TEXT_RATIO
    }


def _find_menu_slots(pages: list[list[Block]]) -> set[Node]:
    """Find non-headline slots whose link density exceeds the threshold."""
    excess_link_chars: dict[Node, float] = defaultdict(float)
    for block in (block for blocks in pages for block in blocks):
        excess_link_chars[
            block.node
        ] += block.linked_chars - _LINK_DENSITY_THRESHOLD * len(block.text)
    return {
        slot
        for slot, excess in excess_link_chars.items()
        if excess > 0 and not _is_headline(slot)
    }


def _count_subtree_chars(
    slots: list[Node], pages: list[list[Block]], max_region: int
) -> Counter[Node]:
    """Count the characters in each slot's subtree, excluding regions above `max_region`."""
    char_counts: Counter[Node] = Counter()
    for block in (
        block for blocks in pages for block in _extract_declared_article(blocks)
    ):
        char_counts[block.node] += len(block.text) if block.region <= max_region else 0
    for slot in reversed(slots):
        char_counts[slot] += sum(char_counts[child] for child in slot.children)
    return char_counts


def _find_trailing_record_slots(wrapper: Node, pages: list[list[Block]]) -> set[Node]:
    """Find the slots of identically structured siblings after the article, e.g. reader comments.

    The article is the smallest container that holds both the main headline and body text.
    """
    slots = _subtree(wrapper)
    char_counts = _count_subtree_chars(slots, pages, max_region=1)
    headline = max(
        filter(_is_headline, slots), key=char_counts.__getitem__, default=None
    )
    if headline is None or not char_counts[headline]:
        return set()
    body_slots = (
        s
        for s in slots[::-1]
        if char_counts[s] - char_counts[headline]
        > _ARTICLE_TEXT_RATIO * char_counts[wrapper]
    )
    headline_ancestors = {headline}
    for slot in reversed(slots):
        if not headline_ancestors.isdisjoint(slot.children):
            headline_ancestors.add(slot)
    article_slots = _subtree(
        next((slot for slot in body_slots if slot in headline_ancestors), wrapper)
    )
    trailing_slots = set(slots[slots.index(article_slots[-1]) + 1 :])
    sibling_groups: dict[tuple, list[Node]] = defaultdict(list)
    for parent in slots:
        for slot in parent.children:
            if slot in trailing_slots and len(slot.children) > 1:
                sibling_groups[
                    (parent, slot.label, *(field.label for field in slot.children))
                ].append(slot)
    records = {
        record
        for siblings in sibling_groups.values()
        if len(siblings) > 1
        for record in siblings
    }
    for slot in slots:
        if slot in records:
            records.update(slot.children)
    return records


def _find_content_slots(wrapper: Node, pages: list[list[Block]]) -> set[Node]:
    """Find the headlines and all slots in the smallest container with most of the variable text."""
    slots = _subtree(wrapper)
    char_counts = _count_subtree_chars(slots, pages, max_region=0)
    containers = [
        s
        for s in slots
        if s.children and char_counts[s] > _CONTAINER_TEXT_RATIO * char_counts[wrapper]
    ]
    return {
        *_subtree(containers[-1] if containers else wrapper),
        *filter(_is_headline, slots),
    }


def _subtree(node: Node) -> list[Node]:
    nodes, stack = [], [node]
    while stack:
        nodes.append(stack.pop())
        stack.extend(reversed(nodes[-1].children))
    return nodes


def _is_headline(slot: Node) -> bool:
    return slot.label.startswith("h1")
