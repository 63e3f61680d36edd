"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
SURGE = 40
# Elements whose content is never main text.
DROPPED = frozenset("head script style noscript template svg math iframe object canvas nav header footer aside button select textarea dialog menu".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on in a line of text; all others start a new line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset({"article", "main"})
# Start tags that end an open element whose end tag may be left out: the elements, and those that shield them.
_CELLS, _GROUPS, _TABLE = frozenset({"td", "th"}), frozenset({"thead", "tbody", "tfoot"}), frozenset({"table"})
_ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd"}), frozenset({"dl"}))),
    **dict.fromkeys(_CELLS, (_CELLS, _TABLE | {"tr"})),
    "tr": (frozenset({"tr"}), _TABLE),
    **dict.fromkeys(_GROUPS, (_GROUPS, _TABLE)),
}
_END_P = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_TABLE_PARTS = _CELLS | _GROUPS | _TABLE | {"tr", "caption"}
# Words in a class, id or role that mark boilerplate, unless they tell what a page has or lacks.
_NOISE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|contentinfo|complementary|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# An attribute: a name, and a value in double quotes, in single quotes or without any.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*+)))?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|</[^a-zA-Z>][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + re.sub(r"\((?![?*+])", "(?:", _ATTRIBUTE) + r")*+)(?:>|\Z)", re.S)  # a tag without end takes the rest of the page, as in browsers
_STYLED_AWAY = re.compile(r"display\s*:\s*none", re.I)
# A slash ends an element at once only in drawings and formulas, and not as a part of a value.
_FOREIGN, _SLASH = frozenset({"svg", "math"}), re.compile(r"""(?:^|[\s"'])/\Z""")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}


def attributes(tag: str) -> dict[str, str]:
    """The attributes of a start tag, names in lower case; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTES.findall(tag):
        found.setdefault(name.lower(), double or single or bare)
    return found


def _hidden(own: dict[str, str]) -> bool:
    return "hidden" in own or own.get("aria-hidden", "").lower() == "true" or bool(_STYLED_AWAY.search(own.get("style", "")))


class Page:
    """A page without markup, one line per block.

    ``lines`` holds each line's text, its innermost article and its innermost marked element, as
    numbers from 1, or 0 for none. ``articles`` and ``marked`` hold the number around each.
    ``headed`` are the marked elements with an article or a first heading. Articles and boilerplate
    have ``WINDOW`` empty lines around them, so that no window reaches across.
    """

    def __init__(self, page: str) -> None:
        self.lines: list[tuple[str, int, int]] = []
        self.articles, self.marked, self.headed = [0], [0], set()
        self._line: list[str] = []
        # Open elements, and for each its article, its marked element and whether it is dropped.
        self._open: list[str] = []
        self._states: list[tuple[int, int, bool]] = [(0, 0, False)]
        at = 0
        while at < len(page):
            tag = _TOKEN.search(page, at)
            if not self._states[-1][2]:
                self._line.append(page[at : tag.start() if tag else len(page)])
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._end(name)
            elif self._start(name, tag[3]) and name in _RAW_END:
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
                self._cut(len(self._open) - 1)
        self._close()

    def _close(self) -> None:
        text = " ".join(html.unescape("".join(self._line)).split())
        if text:
            self.lines.append((text, *self._states[-1][:2]))
        self._line.clear()

    def _gap(self) -> None:
        self._close()
        self.lines.extend([("", 0, 0)] * WINDOW)

    def _cut(self, n: int) -> None:
        """Ends all open elements from the ``n``-th on."""
        if self._states[n] != self._states[-1]:
            self._gap()
        del self._open[n:], self._states[n + 1 :]

    def _start(self, name: str, tag: str) -> bool:
        """Opens an element; true if its content is dropped."""
        if self._open and self._open[-1] == "head" and name not in _IN_HEAD:
            self._cut(len(self._open) - 1)
        if name in _END_P:
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i] == "p":
                    self._cut(i)
                if i >= len(self._open) or self._open[i] not in INLINE:
                    break
        if name in _ENDS:
            ended, shields = _ENDS[name]
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i] in ended:
                    self._cut(i)
                    break
                if self._open[i] in shields:
                    break
        article, mark, dropped = self._states[-1]
        if name not in INLINE and not dropped:
            self._close()
        if name in VOID or name in _FOREIGN and _SLASH.search(tag):
            return False
        if not dropped:
            own = attributes(tag) if tag else {}
            dropped = name in DROPPED or _hidden(own)
            if not dropped and (name == "form" or name not in ("html", "body") and any(_NOISE.search(own.get(a, "")) for a in ("class", "id", "role"))):
                self.marked.append(mark)
                mark = len(self.marked) - 1
            if not dropped and name in MAIN:
                self.articles.append(article)
                article = len(self.articles) - 1
            if not dropped and (name in MAIN or name == "h1"):
                self.headed.add(mark)
        state = (article, mark, dropped)
        if state != self._states[-1]:
            self._gap()
        self._open.append(name)
        self._states.append(state)
        return dropped

    def _end(self, name: str) -> None:
        """Ends the innermost element of this name, and those in it that were left open."""
        if name not in INLINE and not self._states[-1][2]:
            self._close()
        if name not in self._open:
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i] == name:
                return self._cut(i)
            if name in INLINE and self._open[i] not in INLINE or self._open[i] in (_TABLE if name in _TABLE_PARTS else _CELLS):
                return


def _around(numbers: list[int], i: int) -> set[int]:
    """``i``, all that lies around it, and 0."""
    found = {0}
    while i:
        found.add(i)
        i = numbers[i]
    return found


def _unmarked(page: Page) -> set[int]:
    """The marked elements that are no boilerplate but hold the page's text, and 0.

    Some pages have a mark on what lies around everything, or are one large form. So the marked
    element with the most text counts as unmarked if no unmarked article has text, and if it has
    more text than all that is unmarked; four times more if it has neither article nor heading,
    as long discussions below a text do.
    """
    size, told = [0] * len(page.marked), 0
    for text, article, mark in page.lines:
        size[mark] += len(text)
        told += len(text) if article and not mark else 0
    if len(size) == 1 or told >= SURGE:
        return {0}
    most = max(range(1, len(size)), key=lambda m: size[m] * (4 if m in page.headed else 1))
    return _around(page.marked, most) if size[most] > size[0] * (1 if most in page.headed else 4) else {0}


def main_text(page: str | None) -> str:
    """The text between the surges and dives of the page's line lengths.

    The lengths of the lines in a sliding window are summed. A stretch of text begins at the first
    line where the sum leaves zero and ends where it is zero again; it surges if its highest sum
    reaches ``SURGE`` characters. All surging stretches are kept, or the longest if none surges.
    A shorter stretch is kept too if the article right around it holds a kept one. Without any
    text the result is empty.
    """
    parsed = Page(page or "")
    shown = _unmarked(parsed)
    found = [text if mark in shown else "" for text, _, mark in parsed.lines]
    sizes = [len(text) for text in found]
    stretches: list[tuple[int, int, int, int]] = []  # first line, end, highest window, length
    first, high, window = None, 0, 0
    for i, size in enumerate([*sizes, *[0] * WINDOW]):
        window += size - (sizes[i - WINDOW] if i >= WINDOW else 0)
        if window and first is None:
            first, high = i, 0
        high = max(high, window)
        if not window and first is not None:
            stretches.append((first, i, high, sum(sizes[first:i])))
            first = None
    if not stretches:
        return ""
    surging = {s for s in stretches if s[2] >= SURGE} or {max(stretches, key=lambda s: s[3])}
    told = set().union(*(_around(parsed.articles, parsed.lines[s[0]][1]) for s in surging)) - {0}
    kept = [s for s in stretches if s in surging or parsed.lines[s[0]][1] in told]
    return "\n".join(text for a, b, _, _ in kept for text in found[a:b] if text)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page counts as empty.

    ``n_chars`` counts code points. Other columns are left out, and repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
