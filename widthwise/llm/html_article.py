"""Assign each block to a page zone, which sets how much evidence the style tree needs to remove or keep it."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

from widthwise.llm.html_blocks import HEADER, HEADING_TAGS, HINTED, Block, Branch, Page

# The article's main text. Removed only if it is identical on all of the site's pages.
ZONE_CORE = 0
# Other branches of an article that is not delimited by markup. Removed if their importance is low.
ZONE_ARTICLE = 1
# Unmarked text outside the article. Kept only if the site usually has more content there than in the article.
ZONE_PERIPHERAL = 2
# Content identified as non-article by its markup, a caption or a comment signature.
ZONE_BOILERPLATE = 3

# Outside a declared article, a branch whose link density exceeds this is treated as a menu.
MAX_LINK_DENSITY = 0.7

# Captions that introduce ads, comments and teasers, in English, German, French and Spanish.
_CAPTION_PATTERN = re.compile(
    r"(?:[0-9]+ )?(?:advertisements?|sponsored(?: content| links)?|(?:reader )?comments?"
    r"|[0-9]+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|most (?:popular|read)"
    r"|anzeige|werbung|kommentare?|publicité|commentaires?|publicidad|comentarios?)(?: \([0-9]+\))?:?",
    re.IGNORECASE,
)
# A short line that is not a sentence may name a comment's author. A username or a verb like "says" confirms it.
_LABEL_PATTERN = re.compile(r".{0,60}[^.!?]")
_SIGNATURE_PATTERN = re.compile(
    r"@[\w.-]+|[a-z][a-z_.-]*[0-9][\w.-]*"
    r"|.* (?:says|wrote|replied|commented|sagt|schrieb|a écrit|dit|dice|escribió) ?:?"
)
_STRUCTURE_TAGS = {"dl", "figure", "ol", "table", "ul"}


def _extents(page: Page) -> dict[Branch, range]:
    """Map each branch whose subtree contains text to the range of block indices it covers."""
    extents: dict[Branch, range] = {}

    def extend_range(branch: Branch, added: range) -> None:
        current = extents.get(branch, added)
        extents[branch] = range(
            min(current.start, added.start), max(current.stop, added.stop)
        )

    for i, block in enumerate(page.blocks):
        extend_range(block.branch, range(i, i + 1))
    for branch in reversed(page.branches[1:]):
        if branch in extents:
            extend_range(branch.parent, extents[branch])
    return extents


def _with_descendants(page: Page, branches: set[Branch]) -> set[Branch]:
    for branch in page.branches[1:] if branches else ():
        if branch.parent in branches:
            branches.add(branch)
    return branches


class Article:
    """Layout analysis of a page: its block ``zones``, the branches that are ``asides``, and the article's ``units``.

    A unit is a table, list or figure. Its labels may repeat on every page, so it is only evaluated as a whole.
    """

    def __init__(self, page: Page):
        self.page, self._extents = page, _extents(page)
        self._top = page.blocks.index(page.headline) if page.headline else 0
        self.asides = _with_descendants(page, self._captioned())
        self._menus = self._made_of_links()
        plain_blocks = [block for block in page.blocks if self._is_plain(block)]
        self._plain = [block for block in plain_blocks if block.in_main] or plain_blocks

        self.holder, self.is_declared = self._find_holder()
        self._inside = _with_descendants(page, {self.holder})
        self.asides = _with_descendants(page, self.asides | self._comments())
        self.zones = self._find_zones()
        self.units: dict[Branch, Branch] = {}
        for branch in page.branches[1:]:
            if (
                branch.parent in self.units
                or branch.tag in _STRUCTURE_TAGS
                and branch.parent in self._inside
            ):
                self.units[branch] = self.units.get(branch.parent, branch)
        if not self.is_declared:
            self._find_core()

    def _is_plain(self, block: Block) -> bool:
        return (
            block is self.page.headline
            or not block.branch.marks
            and block.branch not in self.asides
        )

    def _beside_headline(self) -> list[tuple[Branch, range, Block]]:
        """Return the branch, extent and first block for each branch that contains text but not the headline."""
        blocks = self.page.blocks
        has_headline = self.page.headline is not None
        return [
            (branch, extent, blocks[extent.start])
            for branch in self.page.branches[1:]
            if (extent := self._extents.get(branch))
            and not (
                self._top in extent and (has_headline or len(extent) == len(blocks))
            )
        ]

    def _captioned(self) -> set[Branch]:
        return {
            branch
            for branch, _, first_block in self._beside_headline()
            if first_block.tag not in ("td", "th", "li", "dt")
            and _CAPTION_PATTERN.fullmatch(first_block.text)
        }

    def _made_of_links(self) -> set[int]:
        link_chars, total_chars = Counter(), Counter()
        for block in self.page.blocks:
            link_chars[block.branch.key] += block.link_chars
            total_chars[block.branch.key] += len(block.text)
        return {
            key
            for key, n_chars in total_chars.items()
            if link_chars[key] > MAX_LINK_DENSITY * n_chars
        }

    def _comments(self) -> set[Branch]:
        """Find comment threads: runs of similar label-and-text siblings that follow the body's start and end their parent.

        Inside the article, every label must be a signature. Outside it, two posts with any labels form a thread.
        """
        blocks = self.page.blocks
        candidates = defaultdict(list)
        comments = set()
        body_start = next(
            (
                i
                for i in range(self._top, len(blocks))
                if blocks[i].tag not in HEADING_TAGS
            ),
            len(blocks),
        )
        for branch, extent, first_block in self._beside_headline():
            is_candidate = (
                len(extent) > 1
                and extent.start > body_start
                and branch.tag in ("article", "div", "li")
            )
            if (
                is_candidate
                and first_block.tag not in HEADING_TAGS
                and _LABEL_PATTERN.fullmatch(first_block.text)
            ):
                candidates[branch.parent, branch.label].append(
                    (branch, extent, first_block.text)
                )
        for (parent, _), thread in candidates.items():
            posts, extents, labels = zip(*thread)
            is_contiguous = all(
                extent.stop == next_extent.start
                for extent, next_extent in pairwise(extents)
            )
            ends_parent = all(
                blocks[i].branch.marks
                for i in range(extents[-1].stop, self._extents[parent].stop)
            )
            is_thread = (
                all(map(_SIGNATURE_PATTERN.fullmatch, labels))
                or len(posts) > 1
                and parent not in self._inside
            )
            if is_contiguous and ends_parent and is_thread:
                comments.update(posts)
        return comments

    def _find_holder(self) -> tuple[Branch, bool]:
        """Return the article's container branch and whether the markup declares it as the article.

        Use the article element enclosing the headline or the first body text, or else their lowest common ancestor.
        A lower-level heading that is not the page title may introduce just one section, so in that case fall back
        to the longest article element or the page root.
        """
        page, headline = self.page, self.page.headline
        if headline and (headline.tag == "h1" or page.is_title(headline)):
            article = headline.branch.article
            if article and len(self._extents[article]) > 1:
                return article, True
            plain_blocks = set(self._plain)
            body = (
                block
                for block in page.blocks[self._top :]
                if block in plain_blocks and block.tag not in HEADING_TAGS
            )
            first = next(
                (
                    b
                    for b in body
                    if b.branch.key not in self._menus or b.branch is headline.branch
                ),
                headline,
            )
            if first.branch.article:
                return first.branch.article, True
            ancestors = set(headline.branch.lineage())
            return (
                next(
                    branch for branch in first.branch.lineage() if branch in ancestors
                ),
                False,
            )
        lengths = Counter()
        for block in self._plain:
            if block.branch.article:
                lengths[block.branch.article] += len(block.text)
        if not lengths:
            return page.branches[0], False
        return [
            branch
            for branch in max(lengths, key=lengths.get).lineage()
            if branch.tag == "article"
        ][-1], True

    def _sequel(self, prose: list[Block]) -> set[Block]:
        """Return the blocks that continue an undeclared article past the end of its container.

        Bare text in a ``div`` is treated as a sidebar, unless the article also uses bare text or their labels match.
        """
        ancestors = set(self.holder.lineage())
        subtree_root = {branch: branch for branch in ancestors}
        for branch in self.page.branches[1:]:
            subtree_root.setdefault(
                branch,
                branch if branch.parent in ancestors else subtree_root[branch.parent],
            )
        article_indices = [
            i for i, block in enumerate(prose) if block.branch in self._inside
        ]
        uses_bare_text = (
            next(
                (
                    prose[i].tag
                    for i in article_indices
                    if prose[i].tag not in HEADING_TAGS
                ),
                "",
            )
            == "div"
        )
        is_named = self.holder.label.strip() != self.holder.tag
        trailing = [
            block
            for block in prose[max(article_indices, default=-1) + 1 :]
            if not block.branch.article
        ]

        def is_continuation(block: Block) -> bool:
            same_label = (
                is_named and subtree_root[block.branch].label == self.holder.label
            )
            return block.tag not in HEADING_TAGS and (
                block.tag != "div" or uses_bare_text or same_label
            )

        included = {
            subtree_root[block.branch] for block in trailing if is_continuation(block)
        }
        last = max(
            (
                i
                for i, block in enumerate(trailing)
                if subtree_root[block.branch] in included
            ),
            default=-1,
        )
        return {
            block
            for block in trailing[: last + 1]
            if subtree_root[block.branch] in included or block.tag in HEADING_TAGS
        }

    def _find_zones(self) -> list[int]:
        headline = self.page.headline
        prose = [
            block
            for block in self._plain
            if block.branch not in self.asides
            and (
                block.branch.key not in self._menus
                or headline
                and block.branch is headline.branch
            )
        ]
        continuation = set() if self.is_declared else self._sequel(prose)
        is_prose = set(prose).__contains__
        has_title = headline and (
            headline.branch in self._inside
            or headline.tag == "h1"
            or self.page.is_title(headline)
        )

        def classify_block(block: Block) -> int:
            if block is headline and has_title:
                return ZONE_CORE
            if block.branch in self._inside and self.holder.parent:
                # A keyword hint alone is not enough evidence here, and headings in section headers are kept.
                marks = block.branch.marks & ~(
                    HINTED | (HEADER if block.tag in HEADING_TAGS else 0)
                )
                if marks or block.branch in self.asides:
                    return ZONE_BOILERPLATE
                return ZONE_CORE if self.is_declared else ZONE_ARTICLE
            if not is_prose(block) or self.is_declared and has_title:
                return ZONE_BOILERPLATE
            return (
                ZONE_ARTICLE
                if block in continuation or not self.holder.parent
                else ZONE_PERIPHERAL
            )

        return list(map(classify_block, self.page.blocks))

    def _find_core(self) -> None:
        """Mark the core of an undeclared article: the branch of its first text, multi-paragraph branches, and units.

        Without a headline the start of the text is unknown, so the longest block is used instead of the first.
        """
        blocks = self.page.blocks
        headline = self.page.headline
        body = [
            block
            for block, zone in zip(blocks[self._top :], self.zones[self._top :])
            if zone == ZONE_ARTICLE
        ]
        prose = [block for block in body if block.tag not in HEADING_TAGS]
        lead_blocks = (
            prose[:1]
            if headline
            else sorted(prose, key=lambda block: -len(block.text))[:1]
        )
        paragraph_counts = Counter(block.branch for block in prose if block.tag == "p")
        core = {block.branch for block in lead_blocks} | {
            branch for branch, n in paragraph_counts.items() if n > 1
        }
        for i, block in enumerate(blocks):
            if self.zones[i] == ZONE_ARTICLE and (
                block.branch in core or headline and block.branch in self.units
            ):
                self.zones[i] = ZONE_CORE
