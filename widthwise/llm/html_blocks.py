"""Parse an HTML page into text blocks, each attached to a branch of a simplified DOM tree.

A branch is a container element, or a block element with a class or id. Plain paragraphs and headings belong to
the enclosing branch. Each branch is keyed by a hash of the host and its path from the root, so the same branch
has the same key on every page of a site.

All visible text is kept, and boilerplate is only *flagged*. Some sites wrap the whole page in a form, a header
or a boilerplate-like class, so these flags are cleared on the ancestors of the headline.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# HTML tag groups, and the class, role and id keywords that indicate boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_PARAGRAPH_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th tr".split()
)
_CONTAINER_TAGS = set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table ul".split()
)
_NON_TEXT_TAGS = set("button object select svg template".split())
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar".split()
)
# Words that only describe position or layout, and are ignored when classifying a name.
_NEUTRAL_WORDS = set(
    "area article articles bar block body bottom box button buttons container content form inline inner item left "
    "links list main page panel post posts reader right section site slot thread top unit user widget wrapper".split()
)
_HEADER_WORDS = {"header", "masthead"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Bit flags, in order: name has a boilerplate word; name has only boilerplate words; header; boilerplate tag.
HINTED, NAMED, HEADER, TAGGED = 1, 2, 4, 8
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]*[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")


@dataclass(eq=False, slots=True)
class Branch:
    """A node of the simplified DOM tree.

    ``own_marks`` holds the flags set by its own markup, and ``marks`` also includes those inherited from ancestors.
    ``article`` is the nearest enclosing ``<article>`` branch, which may be this branch itself.
    """

    key: int
    parent: "Branch | None" = None
    tag: str = ""
    label: str = ""
    own_marks: int = 0
    marks: int = 0
    article: "Branch | None" = None
    style: list[str] = field(default_factory=list)
    siblings: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> list["Branch"]:
        """Return this branch followed by its ancestors, up to the root."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def inherit_marks(self) -> None:
        self.marks = 0 if self.tag == "main" else self.own_marks | self.parent.marks


@dataclass(eq=False, slots=True)
class Block:
    branch: Branch
    tag: str
    text: str
    link_chars: int
    in_main: bool


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state inherited from its ancestors."""

    tag: str
    block: str
    branch: Branch
    skipped: bool = False
    link: bool = False
    in_main: bool = False


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> tuple[str, int, bool]:
    """Return an element's class and id without digits, the flags from its class, id and role, and whether it is hidden.

    Ids are often generated from heading text, so an id only sets ``NAMED`` for comment sections.
    """
    attrs = {
        match[1].lower(): match[2] or match[3] or match[4] or ""
        for match in _ATTRIBUTE_PATTERN.finditer(source)
    }
    marks = 0
    for attribute in attrs.keys() & {"class", "role", "id"}:
        for name in _STATE_CLASS_PATTERN.sub("", attrs[attribute]).split():
            words = {
                word.lower() for word in _NAME_WORD_PATTERN.findall(name)
            } - _NEUTRAL_WORDS
            keywords = (
                {"comments", "disqus"} if attribute == "id" else _BOILERPLATE_WORDS
            )
            marks |= HINTED * bool(words & _BOILERPLATE_WORDS) | HEADER * bool(
                words & _HEADER_WORDS
            )
            marks |= NAMED * bool(words and words <= keywords)
    has_display_none = "display:none" in attrs.get("style", "").replace(" ", "").lower()
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or has_display_none
    return (
        re.sub("[0-9]+", "", f"{attrs.get('class', '')} {attrs.get('id', '')}").strip(),
        marks,
        hidden,
    )


class Page:
    """A parsed HTML page with its ``blocks``, ``branches`` and ``headline``."""

    def __init__(self, html: str, host: str):
        root = Branch(xxh64_intdigest(host.encode()) >> 1)
        self.title = ""
        self.blocks: list[Block] = []
        self.branches = [root]
        self._stack = [_OpenElement("", "", root)]
        self._open = Counter()
        self._parts, self._link_chars = [], 0
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[match.end() : pos]).split()
                    )
            elif tag and tag not in ("html", "head", "body"):
                self._start(tag, match[3])
        self._add_text(html[pos:])
        self._end_block()
        self.headline = self._find_headline()
        self._unmark_wrappers()

    def is_title(self, block: Block) -> bool:
        return (
            self.title.startswith(block.text)
            or 3 * len(block.text) >= len(self.title)
            and block.text in self.title
        )

    def _find_headline(self) -> Block | None:
        """Return the highest-level heading, preferring a page title match, then one in an article, then the first."""

        def in_site_header(block: Block) -> bool:
            return (
                bool(block.branch.marks & HEADER)
                and not block.branch.article
                and not block.in_main
            )

        def is_candidate(block: Block) -> bool:
            return (
                not block.branch.marks
                or self.is_title(block)
                or block.tag == "h1"
                and not in_site_header(block)
            )

        def sort_key(block: Block) -> tuple:
            branch = block.branch
            return (
                block.tag,
                in_site_header(block),
                not self.is_title(block),
                bool(branch.marks),
                not branch.article,
            )

        headings = (
            block
            for block in self.blocks
            if block.tag in HEADING_TAGS and not block.branch.marks & TAGGED
        )
        return min(filter(is_candidate, headings), key=sort_key, default=None)

    def _unmark_wrappers(self) -> None:
        """Clear the flags on the branches enclosing the headline, except ``HEADER`` on the article's own header."""
        inside_article = True
        for branch in self.headline.branch.lineage() if self.headline else ():
            inside_article &= branch.tag not in ("article", "main")
            branch.own_marks &= HEADER * inside_article
        for branch in self.branches[1:]:
            branch.inherit_marks()

    def _add_text(self, text: str) -> None:
        top = self._stack[-1]
        if text and not top.skipped:
            self._parts.append(text := _decode_entities(text))
            self._link_chars += len(text.strip()) if top.link else 0

    def _end_block(self) -> None:
        if self._parts and (
            text := " ".join("".join(self._parts).lstrip("\ufeff").split())
        ):
            top = self._stack[-1]
            self.blocks.append(
                Block(top.branch, top.block, text, self._link_chars, top.in_main)
            )
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            closing_tag = self._stack[-1].tag
            if closing_tag in _PARAGRAPH_TAGS or closing_tag in _CONTAINER_TAGS:
                self._end_block()
            self._stack.pop()
            self._open[closing_tag] -= 1
            if closing_tag == tag:
                break

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and not is_block
            and tag != "a"
        ):
            return
        if is_block:
            self._close("p")
            while self._stack[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].block)
        elif tag == "a":
            self._close("a")

        parent = self._stack[-1]
        names, marks, hidden = (
            _parse_attributes(attributes)
            if attributes and not parent.skipped
            else ("", 0, False)
        )
        if self._open["pre"] or self._open["code"]:
            # Classes inside code come from a syntax highlighter, so they do not indicate boilerplate.
            marks = 0
        elif tag in _PARAGRAPH_TAGS:
            # The class of a heading or table cell describes its topic rather than its role on the page.
            marks &= ~(HEADER | NAMED * (tag not in ("p", "li")))
        marks |= (
            NAMED * (tag == "form")
            | HEADER * (tag == "header")
            | TAGGED * (tag in _BOILERPLATE_TAGS)
        )
        skipped = tag != "main" and bool(
            parent.skipped
            or hidden
            or tag in _NON_TEXT_TAGS
            or marks & NAMED
            and not is_block
        )
        branch = (
            self._branch(parent.branch, tag, names, marks)
            if is_block and not skipped
            else parent.branch
        )
        in_link = parent.link or tag == "a"
        in_main = parent.in_main or tag == "main"
        self._stack.append(
            _OpenElement(
                tag,
                tag if is_block else parent.block,
                branch,
                skipped,
                in_link,
                in_main,
            )
        )
        self._open[tag] += 1

    def _branch(self, parent: Branch, tag: str, names: str, marks: int) -> Branch:
        label = f"{tag} {names}"
        parent.style.append(label)
        if tag in _PARAGRAPH_TAGS and not names and not marks:
            return parent
        # Containers without a class or id can only be distinguished by their position among siblings.
        parent.siblings[label] = position = parent.siblings.get(label, 0) + (not names)
        branch = Branch(
            xxh64_intdigest(f"{label} {position}".encode(), parent.key) >> 1,
            parent,
            tag,
            label,
            marks,
        )
        branch.article = branch if tag == "article" else parent.article
        branch.inherit_marks()
        self.branches.append(branch)
        return branch
