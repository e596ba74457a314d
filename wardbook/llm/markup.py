"""Parse an HTML page into text blocks and the tags between them, in linear time.

Malformed HTML is handled roughly as in browsers: unmatched end tags are ignored, a new paragraph or list item closes
the open one, and unclosed elements extend to the end of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center details div html main section table tbody td tfoot th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_NEVER_BOILERPLATE_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html main".split())

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_CLASS_ATTR_PATTERN = re.compile(
    r"""\sclass\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"\shidden(?:=|\s*/?$|\s+[\w-]+=)|display\s*:\s*none", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Block:
    """A paragraph-level text block, or an entire boilerplate element such as a menu, ad or comment section.

    ``before`` lists the block-level tags since the previous block, with end tags prefixed by a slash.
    ``is_furniture`` flags boilerplate. ``marks`` holds the ids of the outermost enclosing ``<article>`` and ``<main>``
    elements, or 0 if absent. ``lineage`` is a hash of the tag names and classes of the block's ancestor containers.
    """

    before: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    link_words: int = 0
    links: int = 0
    inline_tags: int = 0
    is_furniture: bool = False
    marks: tuple[int, int] = (0, 0)
    lineage: int = 0

    @property
    def is_link(self) -> bool:
        return (
            5 * self.link_words >= 4 * (self.words - max(self.links - 1, 0))
            and self.link_words > 0
        )

    @property
    def is_menu(self) -> bool:
        return self.is_link and (self.links > 2 or "li" in self.before)


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    html = _OVERLONG_CHARREF_PATTERN.sub("�", html) if "&#" in html else html
    parser = _BlockParser(html, trusted=set())
    wrapper_ids = parser.wrappers()
    return _BlockParser(html, wrapper_ids).blocks if wrapper_ids else parser.blocks


class _Element(NamedTuple):
    """An open element and its context. ``furniture`` is the id of the outermost open boilerplate element, or 0."""

    name: str
    number: int = 0
    furniture: int = 0
    marks: tuple[int, int] = (0, 0)
    lineage: int = 0
    lineage_inside: int = 0


class _BlockParser:
    def __init__(self, html: str, trusted: set[int]):
        self.blocks: list[Block] = []
        self._trusted = trusted
        self._around_title = {}
        self._furniture_words = Counter()
        self._stack = [_Element("")]
        self._open = Counter()
        self._block = Block()
        self._texts = []
        self._unread = 0
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for element_id, (slash, tag, attributes, text) in enumerate(
            zip(*(parts[i::5] for i in (2, 3, 4, 5))), 1
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes, element_id)
            if text:
                self._add_text(text)
        self._finish_block()

    def wrappers(self) -> set[int]:
        """The elements that look like furniture but hold the title and most of the text, as a page-wide form does."""
        min_words = sum(block.words for block in self.blocks) / 2
        return {
            n
            for root, path in self._around_title.items()
            if self._furniture_words[root] > min_words
            for n in path
        }

    def _add_text(self, text: str) -> None:
        if not self._unread:
            self._texts.append(unescape(text))
            if self._open["a"]:
                self._block.link_words += len(text.split())

    def _start(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes, element_id)
            return
        self._block.inline_tags += 1
        if tag == "br":
            self._texts.append(" ")
        elif tag == "a":
            self._end("a")
            self._block.links += 1
        if (tag == "a" and "href" in attributes.lower()) or (
            tag in _SKIPPED_TAGS and not attributes.endswith("/")
        ):
            self._push(_Element(tag, *self._stack[-1][1:]))

    def _start_block(self, tag: str, attributes: str, element_id: int) -> None:
        if self._open["p"]:
            self._end("p")
        if tag in _CLOSED_BY_SIBLING and self._stack[-1].name == tag:
            self._end(tag)
        _, _, boilerplate_id, (article_id, main_id), _, path_hash = self._stack[-1]
        if boilerplate_id:
            self._texts.append(" ")
            if tag in ("h1", "main") and boilerplate_id not in self._around_title:
                self._around_title[boilerplate_id] = [
                    element.number for element in self._stack[-64:]
                ]
        else:
            self._finish_block()
            if element_id not in self._trusted and _is_boilerplate(
                tag, attributes, bool(article_id or main_id)
            ):
                boilerplate_id = element_id
            self._block.before.append("furniture" if boilerplate_id else tag)
        if tag not in _VOID_TAGS:
            landmark_ids = (
                article_id or (tag == "article") * element_id,
                main_id or (tag == "main") * element_id,
            )
            child_path_hash = (
                hash((path_hash, tag, *_CLASS_ATTR_PATTERN.findall(attributes)))
                if tag in _CONTAINER_TAGS
                else path_hash
            )
            self._push(
                _Element(
                    tag,
                    element_id,
                    boilerplate_id,
                    landmark_ids,
                    path_hash,
                    child_path_hash,
                )
            )

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            if tag == "p":
                self._finish_block()
            return
        while True:
            element, parent = self._stack[-1], self._stack[-2]
            if element.name in _BLOCK_TAGS and not parent.furniture:
                self._finish_block()
                if not element.furniture:
                    self._block.before.append(f"/{element.name}")
            self._stack.pop()
            self._open[element.name] -= 1
            self._unread -= element.name in _SKIPPED_TAGS
            if element.name == tag:
                return

    def _push(self, element: _Element) -> None:
        self._stack.append(element)
        self._open[element.name] += 1
        self._unread += element.name in _SKIPPED_TAGS

    def _finish_block(self) -> None:
        words = "".join(self._texts).split()
        self._texts.clear()
        if words:
            block, element = self._block, self._stack[-1]
            block.text, block.words = " ".join(words), len(words)
            block.is_furniture, block.marks, block.lineage = (
                bool(element.furniture),
                element.marks,
                element.lineage,
            )
            self._furniture_words[element.furniture] += len(words)
            self.blocks.append(block)
            self._block = Block()


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _NEVER_BOILERPLATE_TAGS:
        return False
    keywords = {
        word.lower()
        for value in _NAME_ATTR_PATTERN.findall(attributes)
        for word in _NAME_WORD_PATTERN.findall(value)
    }
    # An article's header contains its title, so it isn't boilerplate.
    exempt = {"header"} if in_article or keywords & _ARTICLE_NAMES else set()
    indicators = {"comment"} if tag == "article" else _BOILERPLATE_NAMES
    return bool(
        ({tag} & _BOILERPLATE_TAGS | keywords & indicators) - exempt
        or _HIDDEN_PATTERN.search(attributes)
    )
