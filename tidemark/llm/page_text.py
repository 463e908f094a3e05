"""The main text of web pages, from the ratio of text to tags.

A streaming parser turns a page into lines, one for each block of text, and
counts the tags around each. The ratios of text to tags are smoothed along the
page and parted by a threshold. The lines above it mark the content region: the
innermost part of the page that holds them without leaving out other text. All
its lines count as text, short ones too, apart from menus, notices, forms and other
parts that say what they are. Only the whole name of a part says so: ``related-posts``
does, ``related-work`` doesn't. Headings and words in a sentence never go by name.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import with_scores

#: Elements that start and end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead title tr ul""".split())
#: Elements whose nesting matters here; others may stay open.
CONTAINERS = frozenset("""article aside blockquote body details dialog div dl fieldset figure footer form head header
main menu nav ol section table ul""".split())
#: Elements that never hold the main text.
ASIDES = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object select svg template
textarea title script style""".split())
#: Words in a class, id or role that say the same, if the rest of the name is among the companions.
MARKS = frozenset("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice notices popup promo
promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
COMPANIONS = frozenset("""area articles bar block body bottom box buttons container content div form global group holder icons
inner item items left line links list main media message outer overlay page panel post posts primary right secondary
section signup site slot stories thread top unit wrap wrapper""".split())
#: Words that hint at the main text or at what wraps it.
CONTENT = frozenset("article body column container content entry layout main page post story text wrap wrapper".split())
#: On pages without an article element, a named part stays from this share of the text on, and from the second if it looks like content.
KEPT_SHARE, KEPT_CONTENT_SHARE = 0.8, 0.2
#: Links of a menu have fewer characters than this on average, and a menu has at least so many links.
MENU_LABEL, MENU_LINKS = 25, 3
STORY = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACES = re.compile(r"\s+")


@dataclass
class Part:
    """An element that parts the page; ``within`` is the number of the one around it."""

    tag: str
    within: int
    in_story: bool = False
    hidden: bool = False
    named: bool = False
    #: Looks like content: by another name, or as it holds the headline or the main element.
    content: bool = False
    headline: bool = False


@dataclass
class Line:
    """A block of text, the part that holds it, and the tags, links and linked characters in it."""

    part: int
    heading: bool
    text: str = ""
    tags: int = 0
    linked: int = 0
    links: int = 0

    @property
    def label(self) -> bool:
        """Whether the line is little but short links."""
        return self.linked >= 0.8 * len(self.text) and self.linked < MENU_LABEL * max(self.links, 1)


@dataclass
class _State:
    #: Numbers of the open parts, and how many of each tag there are.
    stack: list[int] = field(default_factory=lambda: [0])
    open: Counter[str] = field(default_factory=Counter)
    texts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    links: int = 0
    anchors: int = 0
    heading: bool = False


def side_names(named: dict[str, str | None]) -> tuple[bool, bool]:
    """Whether a whole name of an element says that it is a side part, and whether another one hints at content."""
    names = [{w.lower() for w in _NAME_WORDS.findall(name)}
             for k in ("class", "id", "role") for name in (named.get(k) or "").split()]
    side = [bool(n & MARKS) and n <= MARKS | COMPANIONS for n in names]
    return any(side), any(n & CONTENT and not s for n, s in zip(names, side, strict=True))


class PageReader(HTMLParser):
    """Collects the lines and parts of a page as they stream by. A part's number is greater than that of the one around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts = [Part("", -1)]
        self._now = _State()

    def _end_line(self) -> None:
        now = self._now
        text = _SPACES.sub(" ", "".join(now.texts)).strip()
        if text:
            self.lines.append(Line(now.stack[-1], now.heading, text, now.tags, now.linked, now.anchors))
            now.tags = 0
        now.texts, now.linked, now.anchors = [], 0, 0

    def _close_to(self, depth: int) -> None:
        now = self._now
        now.open.subtract(self.parts[number].tag for number in now.stack[depth:])
        del now.stack[depth:]

    def _part(self, tag: str, named: dict[str, str | None]) -> Part:
        within = self._now.stack[-1]
        around = self.parts[within]
        in_story = around.in_story or around.tag in STORY
        part = Part(tag, within, in_story, around.hidden)
        if tag in ASIDES or tag == "header" and not in_story:
            part.hidden = True
        elif tag not in ("html", "body", "main"):
            part.hidden |= "hidden" in named or bool(re.search(r"display\s*:\s*none", named.get("style") or ""))
            if tag in CONTAINERS or tag in ("p", "li", "td") and not in_story:
                part.named, part.content = side_names(named)
        return part

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        now = self._now
        if tag in BLOCKS:
            self._end_line()
            now.heading = tag in HEADINGS
            if self.parts[now.stack[-1]].tag in {"p", tag} & {"p", "li", "td"}:
                self._close_to(-1)
        now.tags += 1
        if tag == "br":
            now.texts.append(" ")
        if tag == "a":
            now.links += 1
            now.anchors += 1
        if tag in VOID:
            return
        part = self._part(tag, dict(attrs))
        if tag in ("h1", "main") and not part.hidden:
            self.parts[part.within].headline = True
        if tag in CONTAINERS or part.named or part.hidden and not self.parts[part.within].hidden:
            now.stack.append(len(self.parts))
            now.open[tag] += 1
            self.parts.append(part)

    def handle_endtag(self, tag: str) -> None:
        now = self._now
        if tag in BLOCKS:
            self._end_line()
            now.heading = False
        now.tags += 1
        if tag == "a":
            now.links = max(0, now.links - 1)
        if not now.open[tag]:
            return
        for depth in range(len(now.stack) - 1, 0, -1):
            found = self.parts[now.stack[depth]].tag
            if found == tag:
                self._close_to(depth)
                break
            if found in CONTAINERS and tag not in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        now = self._now
        if self.parts[now.stack[-1]].hidden:
            return
        now.texts.append(data)
        if now.links:
            now.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()

    def totals(self, lines: list[Line], values: list[float]) -> list[float]:
        """For each part, the sum of a value over the lines that it holds, those of parts inside it included."""
        sums = [0.0] * len(self.parts)
        for line, value in zip(lines, values, strict=True):
            sums[line.part] += value
        for number in range(len(sums) - 1, 0, -1):
            sums[self.parts[number].within] += sums[number]
        return sums

    def spread(self, chosen: list[bool]) -> list[bool]:
        """The chosen parts and all parts inside them."""
        for number in range(1, len(chosen)):
            chosen[number] = chosen[number] or chosen[self.parts[number].within]
        return chosen

    def article_lines(self) -> list[Line]:
        """The lines outside forms and named side parts.

        In an article every such part goes, unless the headline is in it. Elsewhere one with much of the text
        stays, but beside an article only if it also looks like content. A form stays if it wraps an article or main element.
        """
        parts = self.parts
        for part in reversed(parts[1:]):
            parts[part.within].headline |= part.headline
        named = self.spread([part.named for part in parts])
        story = [part.in_story or part.tag in STORY for part in parts]
        stories = self.totals(self.lines, [float(story[line.part] and not named[line.part]) for line in self.lines])
        sizes = self.totals(self.lines, [float(len(line.text)) for line in self.lines])

        def goes(number: int, part: Part) -> bool:
            if part.tag == "form" and (part.in_story or not stories[number]):
                return True
            if not part.named or part.in_story and part.headline:
                return False
            likely = part.content or part.headline
            if part.in_story or stories[0] and not likely:
                return True
            return sizes[number] < (KEPT_CONTENT_SHARE if likely else KEPT_SHARE) * sizes[0]

        gone = self.spread([goes(number, part) for number, part in enumerate(parts)])
        return [line for line in self.lines if not gone[line.part]]


def without_menus(lines: list[Line]) -> list[Line]:
    """The lines but for runs of short links before the first paragraph or after the last."""
    texts = [k for k, line in enumerate(lines) if not line.label and not line.heading]
    first, last = (texts[0], texts[-1]) if texts else (len(lines), -1)
    kept = []
    for label, run in groupby(enumerate(lines), key=lambda placed: placed[1].label):
        run = list(run)
        if not label or first < run[0][0] < last or sum(max(line.links, 1) for _, line in run) < MENU_LINKS:
            kept += [line for _, line in run]
    return kept


def content_lines(lines: list[Line], spread: float = 1.0) -> np.ndarray:
    """Which lines lie in a text-rich stretch of the page.

    The ratio of characters to tags is smoothed by a Gaussian over the
    neighbouring lines. A threshold parts the smoothed ratios into two clusters:
    it lies midway between their means.
    """
    ratios = np.array([len(line.text) / (line.tags + 1) for line in lines])
    reach = int(np.ceil(3 * spread))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth = np.convolve(ratios, kernel, "same" if len(ratios) > 2 * reach else "full")
    if len(smooth) > len(ratios):
        smooth = smooth[reach:reach + len(ratios)]
    threshold = smooth.mean()
    for _ in range(20):
        above = smooth > threshold
        if above.all() or not above.any():
            break
        threshold = (smooth[above].mean() + smooth[~above].mean()) / 2
    return smooth >= threshold


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line. Empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    lines = reader.article_lines()
    if not lines:
        return ""
    weights = reader.totals(lines, [len(line.text) * rich for line, rich in zip(lines, content_lines(lines), strict=True)])
    texts = reader.totals(lines, [float(not line.label) for line in lines])
    inner: dict[int, int] = {}
    for number, part in enumerate(reader.parts[1:], 1):
        if part.within not in inner or weights[number] > weights[inner[part.within]]:
            inner[part.within] = number
    region = 0
    while reader.parts[region].tag not in STORY:
        best = inner.get(region)
        if best is None or weights[best] < 0.9 * weights[0]:
            break
        if reader.parts[best].tag not in STORY and texts[best] < texts[region]:
            break
        region = best
    inside = reader.spread([number == region for number in range(len(reader.parts))])
    found = [line for line in lines if inside[line.part]]
    return "\n".join(line.text for line in (found if reader.parts[region].tag in STORY else without_menus(found)))


def extract_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``; empty for a null page or one without text."""
    names = [c for c in pages.columns if c != "text" and (keep is None or c in keep)]

    def extract(pages: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([main_text((p or b"").decode()) for p in pages], pa.string())]

    return with_scores(pages.select(*names, F.col("html").alias("text")), extract, "text string", names)
