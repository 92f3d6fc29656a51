"""Main text of web pages, from the template that the pages of a host share.

A template's elements occur together: the vector of their counts over a host's
pages is the same.  Elements are told apart by their path, those with equal
vectors form a class, and the classes whose members stand once on a page are
nested by path into the host's template.  What lies between its elements are the
slots that each page fills in its own way; the slot of the article is the main
text, without what is marked as navigation, advertising, a form or a comment.
On a host that doesn't mark its articles, title, lead and body may be slots of
their own, so the main text is the element around all text that differs from page to page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipline.sources.tables import materialize

#: Elements whose content isn't text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title", "select", "textarea", "button"}
#: Elements around the article rather than in it, and names in class, id or role that mark the same: alone or
#: with a word of layout, so that a section of the article called "related-work" isn't taken for links.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
LAYOUT = (r"(?:area|bar|block|bottom|box|button|buttons|container|content|form|global|header|item|left|links?|list|main|mobile|page|panel|post|reader|right"
          r"|section|side|site|slot|thread|top|user|widget|wrap|wrapper|\d+)")
AROUND_NAMES = re.compile(
    rf"(?:^|\s)(?:{LAYOUT}[_-])*(?:ads?|advert\w*|banners?|sponsor\w*|promo\w*|cookies?|consent|notices?|alerts?|popup|modal|sidebar|menu|nav|navbar|navigation"
    rf"|breadcrumbs?|footer|comments?|replies|share|social|related|newsletter|subscribe|search|contentinfo|complementary)(?:[_-]{LAYOUT})*(?:$|\s)", re.I)
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a line; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
#: Elements that end when another of their group begins.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*["']?\s*([\w-]+)""", re.I)
DIGITS = re.compile(r"\d+")


class Element:
    """An open element: its tag, path, and whether it or one around it is silent or outside the article."""

    __slots__ = ("tag", "path", "silent", "around")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        name = CLASS.search(attributes) if attributes else None
        own = f"{tag}.{DIGITS.sub('#', name[1])}" if name else tag
        self.tag, self.path = tag, f"{parent.path}/{own}" if parent else own
        self.silent = tag in SILENT or bool(parent and parent.silent)
        marked = any(AROUND_NAMES.search("".join(m)) for m in NAMED.findall(attributes)) if attributes and tag not in ("body", "html") else False
        heading = tag == "header" and not (parent and ARTICLE & set(re.split(r"[/.]", parent.path)))
        self.around = tag in AROUND or marked and tag not in ARTICLE or heading or bool(parent and parent.around)


def blocks(page: str) -> tuple[list[tuple[str, str, bool]], Counter]:
    """The blocks of a page in order, as (path, text, outside the article), and how often each element path occurs."""
    found: list[tuple[str, str, bool]] = []
    stack: list[Element] = []
    paths: Counter = Counter()
    text: list[str] = []
    at = 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((stack[-1].path if stack else "", joined, bool(stack and stack[-1].around)))
        text.clear()

    # Behind the last ">" no tag can end; looking for one from every "<" there would take forever.
    ended = page.rfind(">") + 1
    if (comment := page.find("<!--", ended)) >= 0:
        page = page[:comment]
    while (tag := TAG.search(page, at) if at < ended else None) or at < len(page):
        if not (stack and stack[-1].silent):
            text.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name in INLINE:
            continue
        close()
        if tag[1] or tag[4]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == name:
                    del stack[i:]
                    break
            continue
        if stack and stack[-1].tag in ENDED_BY.get(name, ()) or stack and stack[-1].tag == "p":
            stack.pop()
        if name in VOID:
            continue
        stack.append(Element(name, tag[3] or tag[6] or "", stack[-1] if stack else None))
        paths[stack[-1].path] += 1
        if name in ("script", "style", "textarea", "title"):  # their content has no tags
            end = re.compile(rf"</{name}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    close()
    return found, paths


def host_of(url) -> F.Column:
    """Host of an address, lower case; the empty string without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_templates(pages: DataFrame) -> DataFrame:
    """The element path that holds the article on each host: ``host``, ``slot``.

    Occurrence vectors are compared by a sum of page hashes, so each path of a host
    is one row and no task gathers a host's pages.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        for batch in batches:
            rows = []
            for host, page, key in zip(*(c.to_pylist() for c in batch.columns)):
                found, paths = blocks(page or "")
                own, said = Counter(), defaultdict(xxhash.xxh3_64)
                for path, text, around in found:
                    if not around:
                        said[path].update(text + "\n")
                        while path:  # an element holds the text of those within it
                            own[path] += len(text)
                            path = path.rpartition("/")[0]
                if "" in said:  # text outside all elements
                    paths[""] = 1
                rows += [(host, path, n, key, own[path], (said[path].intdigest() >> 1 or 1) if path in said else 0) for path, n in paths.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (pa.string(), pa.string(), *[pa.int64()] * 4))],
                                             ["host", "path", "n", "page", "chars", "said"])

    seen = pages.select("host", "html", F.xxhash64("html").alias("page")).mapInArrow(
        occurrences, "host string, path string, n long, page long, chars long, said long")
    vector = F.sum((F.xxhash64("page", "n") % (1 << 40)).cast("decimal(38,0)"))
    same = (F.min("said") == F.max("said")) & (F.min("page") != F.max("page"))
    paths = materialize(seen.groupBy("host", "path").agg(
        vector.alias("vector"), F.count("*").alias("pages"), F.max("n").alias("most"), F.sum("chars").alias("chars"),
        (F.max("said") > 0).alias("worded"), same.alias("same")))
    classes = paths.where("path <> ''").groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.max("most").alias("most"), F.collect_list(F.struct("path", "chars")).alias("members"))
    # The template: classes that stand once on a page, on at least half as many pages as the most common one.
    common = classes.groupBy("host").agg(F.max("pages").alias("all"))
    template = classes.join(common, "host").where("most = 1 and 2 * pages >= all").select("host", F.explode("members").alias("m")).select("host", "m.*")
    last = F.regexp_extract("path", r"([a-z0-9]+)[^/]*$", 1)
    depth = F.size(F.split("path", "/"))
    # The article's own element if there is one; else the innermost that holds most of the text.
    text = template.groupBy("host").agg(F.max("chars").alias("total"))
    article = last.isin(*sorted(ARTICLE))
    chosen = template.join(text, "host").where("chars > 0").groupBy("host").agg(F.max(F.struct(
        article.alias("article"), F.col("chars") * 10 >= F.col("total") * 8, depth.alias("depth"), "chars", "path")).alias("best")).select(
        "host", "best.article", F.col("best.path").alias("slot"))
    # Without an article, widened to all text but what is the same on every page of the host.
    own = F.concat("path", F.lit("/"))
    differing = paths.join(common, "host").where("worded and not (same and pages >= all)").groupBy("host").agg(F.min(own).alias("first"), F.max(own).alias("last"))
    slot = F.concat("slot", F.lit("/"))
    widened = common_path(F.least("first", slot), F.greatest("last", slot))
    return chosen.join(differing, "host", "left").select("host", F.when(F.col("article"), F.col("slot")).otherwise(widened).alias("slot"))


def common_path(first: Column, last: Column) -> Column:
    """The innermost path around all paths that sort from ``first`` to ``last``, each of which ends in a slash."""
    a, b = F.split(first, "/"), F.split(last, "/")
    apart = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.rtrim(F.array_join(F.when(apart > 0, F.slice(a, 1, (apart - 1).cast("int"))).otherwise(a), "/"), F.lit("/"))


def extract_main_text(pages: DataFrame, broadcast_rows: int = 200_000) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of the article are joined by an empty line, white space within them is one
    space.  A page that lacks its host's article element gives all text that isn't
    marked as something else.  Null, empty or markup-free pages give the text they
    have, maybe none.  Templates are broadcast up to ``broadcast_rows`` hosts.
    """
    own = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    slots = materialize(host_templates(own))
    placed = own.join(F.broadcast(slots) if slots.count() <= broadcast_rows else slots, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, slot in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                found = [b for b in blocks(page or "")[0] if not b[2]]
                within = [b for b in found if slot and (b[0] == slot or b[0].startswith(slot + "/"))]
                texts.append("\n\n".join(text for _, text, _ in within or found))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return placed.select("page_id", "url", "html", "slot").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
