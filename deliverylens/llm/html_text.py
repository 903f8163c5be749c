"""Main text of web pages by belief propagation over the DOM tree.

A page's block elements form a tree.  Each has a hidden label, main text or not;
its features (tag, names in its attributes, amount of text and links) speak for
one of the two, and potentials between parent and child make neighbours agree.
On a tree, one sum-product pass upward and one downward give every element's
exact probability of being main text.  All potentials are counted from labelled
pages, a few of which come with the library (:mod:`.labelled_pages`).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame

from .frames import with_computed

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-main="([01])"')

#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript svg iframe object textarea select title head".split())
RAW = frozenset("script style textarea title".split())  # of these, whose content is no markup at all
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; every other element begins and ends a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br del input".split())
#: An element that is closed by the start of one of these.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements that group others; main text rarely begins or ends but at one of these.
CONTAINERS = frozenset("article aside body center details div fieldset footer form header html main nav section td".split())
_LISTS = frozenset("ul ol dl table".split())

#: Parts of class, id and role names, by what they announce.
HINTS = {
    "main": re.compile(r"\b(?:article|post|story|entry|content|main|body|text)\b"),
    "other": re.compile(r"\b(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|masthead|footer|"
                        r"sidebar|aside|related|recommend\w*|share|social|cookies?|consent|notice|alert|popup|modal|"
                        r"newsletter|subscribe|signup|login|search|form|widget|toolbar|pagination|copyright|legal|tags?)\b"),
    "comments": re.compile(r"\b(?:comments?|comment-\w+|replies|reply|disqus|respond|discussion|reviews?)\b"),
}


class Block:
    """A block element: its parent's number, tag, names and counts of text."""
    __slots__ = ("parent", "tag", "names", "chars", "linked", "label")

    def __init__(self, parent: int, tag: str, names: str = "", label: int | None = None):
        self.parent, self.tag, self.names, self.label = parent, tag, names, label
        self.chars = self.linked = 0


def _end_of(tag: str, around: list[str], page: str, at: int) -> int:
    """Where a hidden element's content ends: at its own end tag, or else where the closest of the elements around it ends."""
    if closing := re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at):
        return closing.end()
    for parent in reversed(around):
        if closing := re.compile(rf"</{parent}\b", re.I).search(page, at):
            return closing.start()
    return len(page) if tag in RAW else at


def parse(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The page's blocks, parents first, and its runs of text, each with the number of its block.

    Unclosed and misnested tags are tolerated.  A line of text ends where a block begins or ends.
    """
    blocks, runs, held = [Block(-1, "#page")], [], []
    stack = [("#page", 0)]  # open elements with the block that their text belongs to
    links, at, end = 0, 0, len(page)

    def flush() -> None:
        if held:
            text = " ".join("".join(held).split())
            held.clear()
            if text:
                runs.append((stack[-1][1], text))

    def close(depth: int) -> None:
        nonlocal links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    while at < end:
        found = _MARKUP.search(page, at)
        raw = page[at:found.start() if found else end]
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            held.append(text)
            block, size = blocks[stack[-1][1]], len(text.strip())
            block.chars += size
            block.linked += size if links else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
        elif tag == "br":
            held.append(" ")
        elif tag in HIDDEN and tag != "head":
            if not found[3].endswith("/"):
                at = _end_of(tag, [t for t, _ in stack if t not in INLINE], page, at)
        elif tag in INLINE:
            if tag not in VOID:
                stack.append((tag, stack[-1][1]))
                links += tag == "a"
        elif tag != "head":
            flush()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or tag in CLOSED_BY.get(stack[i][0], ()):
                    close(i)
                    break
                if stack[i][0] in _LISTS:
                    break
            if tag not in VOID:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
                label = _LABEL.search(found[3]) if found[3] else None
                blocks.append(Block(stack[-1][1], tag, names.lower().replace("_", "-"), int(label[1]) if label else None))
                stack.append((tag, len(blocks) - 1))
    flush()
    return blocks, runs


def observe(block: Block) -> tuple:
    """The block's features, each a value that the model has counted."""
    named = f"{block.names} {block.tag}"
    hints = tuple(kind for kind, names in HINTS.items() if names.search(named))
    amount = 0 if not block.chars else 1 if block.chars < 25 else 2 if block.chars < 100 else 3
    return ("tag", block.tag), ("names", hints[-1] if hints else ""), ("text", amount), (
        "links", block.chars and 2 * block.linked > block.chars)


class TreeModel:
    """Potentials counted from labelled pages: of each feature under either label, and of a child's label
    under its parent's, the latter apart for containers and other elements."""

    def __init__(self, pages: list[str]):
        seen, labels, steps = Counter(), Counter(), Counter()
        values: dict[str, set] = {}
        for page in pages:
            blocks, _ = parse(page)
            for block in blocks:
                if block.label is None:
                    block.label = blocks[block.parent].label if block.parent >= 0 else 0
                labels[block.label] += 1
                if block.parent >= 0:
                    steps[block.tag in CONTAINERS, blocks[block.parent].label, block.label] += 1
                for name, value in observe(block):
                    seen[block.label, name, value] += 1
                    values.setdefault(name, set()).add(value)
        self.step = [[[(steps[k, p, c] + 0.1) / (steps[k, p, 0] + steps[k, p, 1] + 0.2) for c in (0, 1)] for p in (0, 1)]
                     for k in (False, True)]
        self.ratio = {(name, value): tuple((seen[label, name, value] + 0.1) / (labels[label] + 0.1 * len(known)) for label in (0, 1))
                      for name, known in values.items() for value in known}

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Each block's probability of being main text."""
        own = []
        for block in blocks:
            no = yes = 1.0
            for feature in observe(block):
                a, b = self.ratio.get(feature, (1.0, 1.0))
                no, yes = no * a, yes * b
            own.append([no / (no + yes), yes / (no + yes)])
        steps = [self.step[block.tag in CONTAINERS] for block in blocks]
        up = [(1.0, 1.0)] * len(blocks)  # message from each block to its parent
        for i in range(len(blocks) - 1, 0, -1):  # children come after their parents
            (nn, ny), (yn, yy) = steps[i]
            no, yes = own[i]
            a, b = nn * no + ny * yes, yn * no + yy * yes
            up[i] = a, b = a / (a + b), b / (a + b)
            above = own[blocks[i].parent]
            no, yes = above[0] * a, above[1] * b
            above[0], above[1] = no / (no + yes), yes / (no + yes)
        # own now holds each block's evidence with all below it; the page itself is never main text as a whole.
        belief = [(1.0, 0.0)]
        for i in range(1, len(blocks)):
            (nn, ny), (yn, yy) = steps[i]
            no, yes = belief[blocks[i].parent]
            a, b = no / max(up[i][0], 1e-300), yes / max(up[i][1], 1e-300)  # the parent without this child's message
            no, yes = own[i][0] * (a * nn + b * yn), own[i][1] * (a * ny + b * yy)
            belief.append((no / (no + yes), yes / (no + yes)))
        return [yes for _, yes in belief]


@lru_cache(maxsize=1)
def default_model() -> TreeModel:
    from .labelled_pages import PAGES
    return TreeModel(PAGES)


def main_text(page: str | None, model: TreeModel | None = None) -> str:
    """The blocks of main text in page order, one per line; empty if the page has none."""
    if not page:
        return ""
    blocks, runs = parse(page)
    likely = (model or default_model()).marginals(blocks)
    return "\n".join(text for block, text in runs if likely[block] > 0.5)


def extract(pages: DataFrame, model: TreeModel | None = None, keep: list | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points.

    A null, empty or textless page has an empty text.  Repeated rows are extracted
    each; columns named ``text`` or ``n_chars`` are replaced.
    """
    def compute(found: list) -> list:
        texts = [main_text(page, model) for page in found]
        return [texts, list(map(len, texts))]

    return with_computed(pages, ["html"], compute, "text string, n_chars long", keep)
