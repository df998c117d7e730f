"""Parse a web page into visible text blocks, each tagged with its position in the page layout."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser

# Block zones inferred from markup, ordered from least to most likely to be the main text.
UNSEEN, FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(6)

# HTML elements grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i iframe img input ins kbd label link mark
    meta nobr noscript picture q rp rt ruby s samp script select small source span strike strong style sub sup svg
    template time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select textarea".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords that indicate boilerplate, and prefixes that mark a name as only a modifier (e.g. has-sidebar).
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe topbar""".split()
)
MODIFIER_PREFIXES = frozenset("category has no tag with without".split())

# (slot, zone, text), where the slot is a hash of the block's DOM path and identifies its position in the layout.
Block = tuple[int, int, str]


def extract_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated, and a ``<br>`` ends a block.
    """
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but some HTMLParser versions fail on it.
    parser.feed(
        re.sub(r"&#(?:0\d+|\d{9,})", _shorten_char_reference, html).replace(
            "<![", "<!-["
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks


def _shorten_char_reference(found: re.Match) -> str:
    return re.sub(r"(?<=&#)0+(?=\d)|(?<=&#\d{8})\d+", "", found[0])


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.pending: list[str] = []
        self.open = [("", 0, UNMARKED)]
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if (
            tag not in INLINE_TAGS
            and self.open_tags["p"]
            and self.open[-1][2] != UNSEEN
        ):
            self.handle_endtag("p")
        if tag in SIBLING_CLOSED_TAGS and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        _, slot, parent_zone = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        zone = _classify_zone(tag, attributes, parent_zone)
        if tag in INLINE_TAGS:
            zone = parent_zone if zone >= parent_zone else UNSEEN
        else:
            css_class = (
                ""
                if tag in ("html", "body")
                else re.sub(r"\d+", "", attributes.get("class", ""))
            )
            slot = zlib.crc32(f"/{tag}.{css_class}".encode(), slot)
        self.open.append((tag, slot, zone))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self.open_tags[self.open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        _, slot, zone = self.open[-1]
        if zone != UNSEEN:
            self.place = slot, zone
            self.pending.append(data)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            self.blocks.append((*self.place, text))
        self.pending.clear()


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    role = attributes.get("role", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
    if parent_zone == UNSEEN or tag in HIDDEN_TAGS or is_hidden:
        return UNSEEN
    if tag == "main" or role == "main":
        return max(MAIN, parent_zone)
    if parent_zone == FURNITURE or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return FURNITURE
    names = (
        _get_class_and_id_words(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if names & BOILERPLATE_NAMES or (
        parent_zone < MAIN and (tag == "header" or "header" in names)
    ):
        return FURNITURE
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    return FORM if tag == "form" else parent_zone


def _get_class_and_id_words(attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's classes and id, skipping modifier names such as ``has-sidebar``."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    return set().union(*(words for words in word_sets if not words & MODIFIER_PREFIXES))
