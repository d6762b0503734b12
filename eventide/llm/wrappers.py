"""The main text of web pages, found with a wrapper inferred for each host.

Pages of a host come from a few templates. A wrapper is a regular expression
without unions that describes them all: elements in their order, groups that
are optional or repeat, and text slots. It starts as the first page and is aligned
with one page after another. Where the two differ, an element that only one of
them has becomes optional, and elements that come again or in another order
become a repeated group. Text that differs turns a fixed text into a slot.

    <body>(<nav>...</nav>)?<article><h1>#</h1>(<p>#</p>)+</article></body>

Each slot keeps how much text it holds, how much of that is links, and whether
it always says the same. From this and from the elements around it follows
which slots are main text, and a page's main text is what it has in these.

Aligning two wrappers works as aligning a wrapper with a page does. Every task
therefore infers wrappers from its own pages, and only these small results are
shuffled and aligned again; a host with a third of all pages costs no more.
What a slot holds is summed up, so the text found doesn't depend on the order.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import new_dir, table

#: Elements within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page; it is skipped without being parsed.
UNSEEN = frozenset("iframe noembed noframes noscript script select style svg template textarea title".split())
#: Elements that an opening tag ends, if they are still open: itself within its own list or table, and paragraphs.
PARAGRAPH_ENDS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "tr": ({"tr"}, {"table"})}

#: Elements that never hold main text, and words in the class, id or role of others like them.
ASIDE = frozenset("aside button dialog footer form header menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header"
    " masthead menu modal nav navbar navigation newsletter notice notices pagination paywall popup promo recommended related replies search share sharing sidebar social sponsored"
    " subscribe toolbar".split())
#: The same for the main text itself.
MAIN_WORDS = frozenset("article entry main post story".split())

#: A slot that says the same so often, or is links for more than this part, is no main text unless it is marked as such.
SAME_PAGES, MOST_LINKS = 3, 0.5
#: Elements nested deeper are read as part of the one around them.
DEPTH = 100
#: A task keeps so many hosts' wrappers before it hands them on.
HOSTS_HELD = 5_000

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=100_000)
def label(tag: str, attributes: str) -> str:
    """An element's name in wrappers: its tag, with the words of its class, id and role that tell what it holds."""
    words = set()
    for names in _NAMES.findall(attributes):
        for name in "".join(names).split():
            # "has-sidebar" speaks of something elsewhere.
            if not re.match(r"(has|no|with|without)[-_]", name):
                words |= {w.lower() for w in _WORD.findall(name)} & (ASIDE_WORDS | MAIN_WORDS)
    return ".".join([tag, *sorted(words)])


def parse(html: str) -> list:
    """The elements of a page as nested [label, children], where text is (text, characters in links).

    Tags that are missing or in excess are treated as browsers do. Character
    references are decoded, white space becomes one space, and every element
    but those within a line ends a text.
    """
    root: list = ["", []]
    open_tags, open_nodes, parts, links, in_link, at, end = [""], [root], [], 0, False, 0, len(html)
    still_open: Counter[str] = Counter()

    def close(tag: str) -> None:
        """End the last open ``tag``, and all that is open within it."""
        while still_open[tag]:
            ended = open_tags.pop()
            open_nodes.pop()
            still_open[ended] -= 1
            if ended == tag:
                return

    def flush() -> None:
        nonlocal links
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                open_nodes[-1][1].append((text, min(links, len(text))))
            parts.clear()
        links = 0

    while at < end:
        found = _MARKUP.search(html, at)
        stop = found.start() if found else end
        if stop > at:
            text = html[at:stop]
            text = unescape(text) if "&" in text else text
            parts.append(text)
            links += len(text) * in_link
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if not closing and tag in UNSEEN and not attributes.endswith("/"):
            last = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
            at = last.end() if last else end
            continue
        flush()
        if closing:
            close(tag)
            continue
        if tag in PARAGRAPH_ENDS:
            close("p")
        elif tag in SIBLINGS:
            ended, within = SIBLINGS[tag]
            near = next((x for x in reversed(open_tags) if x in within or x in ended), "")
            if near in ended:
                close(near)
        if tag in EMPTY:
            continue
        node = [label(tag, attributes), []]
        if len(open_tags) <= DEPTH:
            open_nodes[-1][1].append(node)
            open_nodes.append(node)
        else:
            open_nodes.append(open_nodes[-1])
        open_tags.append(tag)
        still_open[tag] += 1
    flush()
    return root[1]


# A wrapper is a list of groups in order. A group is [repeated, members], its members by label; each label stands in one
# group of a list. An element is [optional, groups], and a text slot, labelled "#", is [optional, texts, characters,
# characters in links, checksum of the text or -1 where texts differ].


def wrapper_of(nodes: list) -> list:
    """The wrapper of one page, or of what one element holds."""
    found: list = []
    for node in nodes:
        if isinstance(node, tuple):
            one = ["#", [0, 1, len(node[0]), node[1], zlib.crc32(node[0].encode("utf-8", "replace"))]]
        else:
            one = [node[0], [0, wrapper_of(node[1])]]
        # An element that was here before repeats, with all that came since.
        for i, (_, members) in enumerate(found):
            if one[0] in members:
                if i + 1 < len(found):
                    members = {k: v for _, more in found[i:] for k, v in more.items()}
                    for v in members.values():
                        v[0] = 1
                members[one[0]] = aligned(members[one[0]], one[1])
                found[i:] = [[1, members]]
                break
        else:
            found.append([0, {one[0]: one[1]}])
    return found


def aligned(a: list, b: list) -> list:
    """Two elements, or two text slots, as one."""
    optional = a[0] | b[0]
    if len(a) == 2:
        return [optional, align(a[1], b[1])]
    return [optional, a[1] + b[1], a[2] + b[2], a[3] + b[3], a[4] if a[4] == b[4] else -1]


def align(a: list, b: list) -> list:
    """The wrapper of all that ``a`` or ``b`` describes."""
    where_a, where_b = ({k: i for i, (_, members) in enumerate(x) for k in members} for x in (a, b))
    out, i, j = [], 0, 0

    def alone(group: list) -> list:
        return [group[0], {k: [1, *v[1:]] for k, v in group[1].items()}]

    while i < len(a) or j < len(b):
        if i < len(a) and not any(k in where_b for k in a[i][1]):
            out.append(alone(a[i]))
            i += 1
        elif j < len(b) and not any(k in where_a for k in b[j][1]):
            out.append(alone(b[j]))
            j += 1
        else:
            # The next group, with all groups on either side that share an element with it or come before one that does.
            to_a, to_b, before = i + 1, j, None
            while (to_a, to_b) != before:
                before = to_a, to_b
                to_b = max([to_b, *(where_b[k] + 1 for _, members in a[i:to_a] for k in members if k in where_b)])
                to_a = max([to_a, *(where_a[k] + 1 for _, members in b[j:to_b] for k in members if k in where_a)])
            ours, theirs = ({k: v for _, members in x for k, v in members.items()} for x in (a[i:to_a], b[j:to_b]))
            members = {k: aligned(ours[k], theirs[k]) if k in ours and k in theirs else [1, *(ours.get(k) or theirs[k])[1:]] for k in ours | theirs}
            mixed = to_a - i > 1 or to_b - j > 1
            if mixed:
                members = {k: [1, *v[1:]] for k, v in members.items()}
            out.append([int(mixed or a[i][0] or b[j][0]), members])
            i, j = to_a, to_b
    return out


def expression(wrapper: list) -> str:
    """A wrapper as a regular expression over tags and text slots."""
    out = []
    for repeated, members in wrapper:
        inner = [("#" if k == "#" else f"<{k}>{expression(v[1])}</{k.split('.')[0]}>", v[0]) for k, v in members.items()]
        if len(inner) == 1:
            text, optional = inner[0]
            sign = ("*" if optional else "+") if repeated else "?" * optional
            out.append(f"({text}){sign}" if sign else text)
        else:
            out.append(f"({''.join(f'({t})?' if o else t for t, o in inner)}){'+' * repeated}")
    return "".join(out)


def main_slots(wrapper: list) -> dict[str, int]:
    """The slots that may hold main text, by their path: 2 within an article, 1 within another element named for the main text, else 0."""
    out: dict[str, int] = {}

    def rank(tag: str, words: set[str]) -> int:
        return 2 if tag == "article" else int(tag == "main" or bool(MAIN_WORDS & words) and tag not in ("html", "body"))

    def holds_main(groups: list) -> bool:
        return any(k != "#" and (k.split(".")[0] in ("article", "main") or holds_main(v[1])) for _, members in groups for k, v in members.items())

    def visit(groups: list, path: str, marked: int) -> None:
        for _, members in groups:
            for k, v in members.items():
                if k == "#":
                    _, texts, characters, links, same = v
                    fixed = same >= 0 and texts >= SAME_PAGES
                    if marked or not (fixed or links > MOST_LINKS * characters):
                        out[path] = marked
                    continue
                tag, *names = k.split(".")
                words, own = set(names), max(marked, rank(tag, set(names)))
                # A header within the main text holds its title, and some sites put the whole page into a form.
                aside = tag in ASIDE and not (tag == "header" and marked) and not (tag == "form" and holds_main(v[1]))
                if (aside or ASIDE_WORDS & words - ({"header"} if own else set())) and tag not in ("html", "body"):
                    continue
                visit(v[1], f"{path}/{k}", own)

    visit(wrapper, "", 0)
    return out


def main_text(html: str, slots: dict[str, int]) -> str:
    """What a page has in those of ``slots`` that are marked most clearly, among the ones it fills; one line for each text."""
    found: list[tuple[int, str]] = []

    def visit(nodes: list, path: str) -> None:
        mark = slots.get(path)
        for node in nodes:
            if not isinstance(node, tuple):
                visit(node[1], f"{path}/{node[0]}")
            elif mark is not None:
                found.append((mark, node[0]))

    visit(parse(html), "")
    best = max((mark for mark, _ in found), default=0)
    return "\n".join(text for mark, text in found if mark == best)


def host(url: Column) -> Column:
    """The host of an address, in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _held(rows: Iterable[tuple[str, list]]) -> Iterator[pa.RecordBatch]:
    """The aligned wrappers of each host, in batches. A host whose rows come in a row is in one batch."""
    held: dict[str, list] = {}

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([json.dumps(w, separators=(",", ":")) for w in held.values()], pa.string())], ["host", "wrapper"])

    for name, wrapper in rows:
        if name not in held and len(held) >= HOSTS_HELD:
            yield batch()
            held.clear()
        held[name] = align(held[name], wrapper) if name in held else wrapper
    if held:
        yield batch()


def infer(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for each host in ``pages`` (url, html); the wrapper is JSON text, see :func:`expression`."""

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _held((name.as_py(), wrapper_of(parse(html.as_py() or ""))) for b in batches for name, html in zip(b["host"], b["html"]))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _held((name.as_py(), json.loads(w.as_py())) for b in batches for name, w in zip(b["host"], b["wrapper"]))

    found = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(from_pages, "host string, wrapper string")
    # A host's wrappers from all tasks: first in 64 groups, then these. Sorting keeps one host at a time in memory.
    found = found.repartition("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).sortWithinPartitions("host").mapInArrow(again, "host string, wrapper string")
    return found.repartition("host").sortWithinPartitions("host").mapInArrow(again, "host string, wrapper string")


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text): the main text of each page, empty if it has none.

    Null pages are empty, and pages without an address share a wrapper.
    Repeated rows stay repeated; other columns are left aside.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["host"], pa.array([json.dumps(main_slots(json.loads(w.as_py()))) for w in b["wrapper"]], pa.string())], ["_host", "_slots"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=10_000)(json.loads)
        for b in batches:
            texts = [main_text(html.as_py() or "", known(own.as_py())) for html, own in zip(b["html"], b["_slots"])]
            yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    # A written table has a known size, so Spark sends it to all tasks where it is small and pages stay where they are.
    path = new_dir(pages.sparkSession, "wrappers")
    infer(own).mapInArrow(slots, "_host string, _slots string").write.parquet(path)
    wrappers = pages.sparkSession.read.parquet(path)
    return own.withColumn("_host", host(F.col("url"))).join(wrappers, "_host").select("page_id", "url", "html", "_slots").mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
