"""Main text of web pages, by deducing the template of each site.

Pages of one host come from one or a few templates.  Elements and fixed texts
of a template are tokens that occur in the same pages the same number of times.
The vector of a token's occurrences over all pages is summed up in one number
(the sum of page hashes, each times the occurrences there), so that equal
vectors are found by grouping, whatever the number of pages.  Tokens with equal
vectors are a class.  Classes that stand on a fair share of a host's pages make
up its templates; a page has those classes whose elements it holds, so every
layout of a host gets its own, and odd pages change nothing for the others.
What a template leaves open are its slots, named by the innermost template
element around them.  The slots that hold the article are extracted, the others
(menus, adverts, comments and so on) are not.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|[^<]+|<""", re.S)
#: What can follow the last > of a page.
TAIL = re.compile(r"<!--.*|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content isn't markup.
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: An opening tag of the first ends an open element of the others.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = ("article", "main")
#: Elements that are text blocks and not regions of a page.
TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
NEVER = set("head script style textarea title noscript iframe template nav footer aside form button select svg canvas object menu dialog".split())
#: Words in a class, id or role that tell what isn't part of an article.
ASIDE = set("ad ads advert advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
            "header footer cookie cookies consent notice newsletter subscribe subscription popup modal overlay comment comments respond "
            "disqus share sharing social related recommended login signup search toolbar widget complementary contentinfo".split())
#: Those of them that also name what an article is about.  They only tell if the words beside them do
#: too, or belong to a layout: related-posts is no part of an article, but related-work may be.
ORDINARY = set("ad ads banner comment comments complementary consent header menu navigation notice promo recommended related respond "
               "search share sharing social subscribe subscription sponsor sponsored toolbar".split())
LAYOUT = set("area article articles bar block body bottom box btn button buttons card col column container content desktop entry form group "
             "head icons inner item items left link links list main mobile outer page panel post posts region right row section site slot "
             "stories story text thread title top unit widget widgets wrap wrapper".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements nested more deeply count as part of the one around them.
DEEPEST = 200
#: On hosts of fewer pages than the first, texts that most pages share may be a copied article.  They are if
#: a page has less text of its own than the shared ones, and fewer characters than the second.
FEW_PAGES, OWN_TEXT = 10, 200
#: Tokens and words on a smaller share of a host's pages belong to single pages and not to a template.
SHARE = 0.1


def name_words(values: list[str]) -> set[str]:
    return {w.lower() for value in values for w in re.findall(r"[^\W\d_]+", value)}


def telling_words(values: list[str]) -> set[str]:
    """The words of classes, ids and roles that tell what isn't part of an article."""
    told: set[str] = set()
    for name in " ".join(value.strip("\"'") for value in values).split():
        words = name_words([name])
        told |= (ASIDE if words <= ASIDE | LAYOUT else ASIDE - ORDINARY) & words
    return told


def page_blocks(page: str, known: frozenset[str] | None = None) -> tuple[list[str], list[tuple[str, str]]]:
    """All elements of a page as paths, and its text blocks, each with the path
    around it.  A path names every element with the words of its class, id and
    role, less their digits; of these only the ``known`` ones, if given, and
    those that tell what isn't part of an article."""
    stack: list[tuple[str, str]] = [("", "")]
    paths: list[str] = []
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    opened: Counter[str] = Counter()
    around = ""

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((around, text))
            parts.clear()

    def close(names: set[str], within: set[str] = frozenset()) -> None:
        if not any(opened[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                opened.subtract(tag for tag, _ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    at, last = 0, page.rfind(">")
    while found := (TOKEN if at <= last else TAIL).match(page, at):
        at = found.end()
        name = found[2] if found.re is TOKEN else None
        if name is None:
            if found[0][0] != "<" or found[0] == "<":
                if not parts:
                    around = next(path for tag, path in reversed(stack) if tag not in INLINE)
                parts.append(found[0])
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        if found[1]:
            close({name})
            continue
        if name in ENDS:
            close(ENDS[name], {"ul", "ol", "dl", "table", "select"})
        elif name not in INLINE:
            close({"p"}, {"table", "button", "object"})
        names = NAMES.findall(found[3])
        words = sorted(telling_words(names) | {w for w in name_words(names) - ASIDE if known is None or w in known})
        path = f"{stack[-1][1]}/{'.'.join([name, *words])}" if len(stack) <= DEEPEST else stack[-1][1]
        if name not in INLINE and len(stack) <= DEEPEST:
            paths.append(path)
        if name in RAW:
            ended = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = ended.end() if ended else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            stack.append((name, path))
            opened[name] += 1
    end_block()
    return paths, blocks


def aside_at(path: str, wrappers: set[str] = frozenset(), slot: str = "") -> str | None:
    """The outermost element of a path, below a content slot if given, that is
    no part of an article.  Wrappers hold the article whatever their name."""
    at, inside = slot, any(element.split(".")[0] in MAIN for element in slot.split("/"))
    for element in path[len(slot):].split("/")[1:]:
        at += "/" + element
        name, *words = element.split(".")
        if name in MAIN:
            inside = True
        if name in NEVER and name != "form":
            return at
        told = set() if name in HEADINGS else ASIDE.intersection(words) - ({"header"} if inside else set())
        if (name == "form" or name == "header" and not inside or name not in ("html", "body") and told) and at not in wrappers:
            return at
    return None


def element_name(path: str) -> str:
    return path.rpartition("/")[2].split(".")[0]


def article_wrappers(template: list[tuple[str, int, bool]]) -> set[str]:
    """Elements named like something beside the article (has-sidebar,
    comments-open) or forms that yet enclose it: they are or hold the main
    element, or the only article element, with more text than all that is
    surely usable, or nearly all text of the page."""
    hidden = lambda path: any(element.split(".")[0] in NEVER - {"form"} for element in path.split("/"))
    seen = [element for element in template if not hidden(element[0])]
    articles = [path + "/" for path, _, once in seen if once and element_name(path) == "article"]
    wrappers: set[str] = set()
    while True:
        usable, whole, named, main, found_article = 0, Counter(), Counter(), set(), False
        for path, size, _ in seen:
            at = aside_at(path, wrappers)
            if at is None:
                usable += size
                found_article |= element_name(path) in MAIN
                continue
            whole[at] += size
            if element_name(path) == "main":
                main.add(at)
            if size and any(f"{path}/".startswith(a) and a.startswith(at + "/") for a in articles):
                named[at] += size
        holds_article = {at for at, size in named.items() if size > usable and not found_article}
        found = main or holds_article or {at for at, size in whole.items() if size > 10 * usable}
        if not found:
            return wrappers
        # The largest first: what it holds then counts as usable.
        wrappers.add(max(found, key=lambda at: (whole[at], at)))


def content_slots(template: list[tuple[str, int, bool]], wrappers: set[str]) -> list[str]:
    """Template elements that hold the article, from the path of each element,
    the characters in its own blocks, and whether it stands once on a page:
    those named so, else the innermost one that stands once and holds more than
    half of the text that could belong to an article."""
    usable = [element for element in template if not aside_at(element[0], wrappers)]
    named = [path for path, _, _ in usable if element_name(path) in MAIN]
    if named:
        return [path for path in named if not any(path.startswith(other + "/") for other in named)]
    inside = lambda path: sum(size for other, size, _ in usable if (other + "/").startswith(path + "/"))
    total = sum(size for _, size, _ in usable)
    large = [path for path, _, once in usable if once and element_name(path) not in TEXT and 2 * inside(path) > total]
    return [max(large, key=lambda path: (path.count("/"), path))] if large else [""]


class Template:
    """What the pages of a host have in common, from the JSON text that
    ``deduce_templates`` makes."""

    def __init__(self, description: str):
        found = json.loads(description)
        self.words = frozenset(found["words"])
        self.classes = [(c["pages"], c["times"] == c["pages"], [(e["path"], e["size"]) for e in c["elements"]]) for c in found["classes"]]
        self.pages = {path: pages for pages, _, elements in self.classes for path, _ in elements}
        self.texts = {text: c["pages"] for c in found["classes"] for text in c["texts"]}
        self.layouts: dict[tuple[int, ...], tuple[list[str], set[str]]] = {}

    def slots(self, paths: list[str]) -> tuple[list[str], set[str]]:
        """The content slots of a page with these elements, and the wrappers.
        Elements of a class stand on the same pages, so one of them tells for
        all."""
        there = {"", *paths}
        layout = tuple(n for n, (_, _, elements) in enumerate(self.classes) if elements and elements[0][0] in there)
        if layout not in self.layouts:
            elements = [(path, size, self.classes[n][1]) for n in layout for path, size in self.classes[n][2]]
            wrappers = article_wrappers(elements)
            self.layouts[layout] = content_slots(elements, wrappers), wrappers
        return self.layouts[layout]

    def is_fixed(self, text: str, slot: str) -> bool:
        """Whether a text stands on most pages that have the slot."""
        while slot not in self.pages:
            slot = slot.rpartition("/")[0]
        return 2 * self.texts.get(token_hash(text), 0) > self.pages[slot]


@lru_cache(256)
def read_template(description: str) -> Template:
    return Template(description)


def article(page: str, template: Template | None) -> str:
    """The text in the content slots of a page.  A page without any of them,
    or of a host whose template has none, has a template of its own."""

    def within(slots: list[str], wrappers: set[str], blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
        found = [(next((slot for slot in slots if (path + "/").startswith(slot + "/")), None), path, text) for path, text in blocks]
        return [(slot, text) for slot, path, text in found if slot is not None and not aside_at(path, wrappers, slot)]

    found: list[tuple[str, str]] = []
    if template:
        paths, blocks = page_blocks(page, template.words)
        slots, wrappers = template.slots(paths)
        if not {"", "html", "body"}.intersection(map(element_name, slots)):
            found = within(slots, wrappers, blocks)
    if not found:
        paths, blocks = page_blocks(page)
        times, sizes = Counter(["", *paths]), Counter()
        for path, text in blocks:
            sizes[path] += len(text)
        elements = [(path, sizes[path], n == 1) for path, n in times.items()]
        wrappers = article_wrappers(elements)
        found = within(content_slots(elements, wrappers), wrappers, blocks)
    own = [text for slot, text in found if element_name(slot) in MAIN or not template or not template.is_fixed(text, slot)]
    texts = [text for _, text in found]
    size = sum(map(len, own))
    copied = template and template.pages[""] < FEW_PAGES and size < min(OWN_TEXT, sum(map(len, texts)) - size)
    return "\n\n".join(texts if copied else own)


def token_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def common_words(pages: DataFrame) -> DataFrame:
    """The words in classes, ids and roles that a fair share of a host's pages
    have, as one text per host (``site``) of several pages with elements."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[str, str]] = Counter()
            for host, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text and re.search("<[a-zA-Z]", text):
                    seen.update((host, word) for word in name_words(NAMES.findall(text)) | {""})
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in seen], pa.string()), pa.array([w for _, w in seen], pa.string()), pa.array(seen.values(), pa.int64())],
                ["host", "word", "pages"])

    words = stored(pages.select(host_of().alias("host"), "html").mapInArrow(count, "host string, word string, pages long")
                   .groupBy("host", "word").agg(F.sum("pages").alias("pages")).filter("pages > 1"), "site-words")
    whole = words.filter("word = ''").select("host", F.col("pages").alias("all_pages"))
    return stored(words.join(whole, "host").filter(F.col("pages") >= SHARE * F.col("all_pages")).groupBy(F.col("host").alias("site")).agg(
        F.array_join(F.sort_array(F.collect_list("word")), " ").alias("words")), "site-words")


@lru_cache(256)
def word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The templates of each host (``site``) of several pages, as a JSON text:
    its common words and its classes of elements (path and mean characters of
    its own text) and fixed texts (hashes)."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, page, path, fixed, times, size = [], [], [], [], [], []
            for name, key, text, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                paths, blocks = page_blocks(text or "", word_set(words))
                if not paths:
                    continue
                seen: dict[tuple, list[int]] = {("", None): [1, 0]}
                for p in paths:
                    seen.setdefault((p, None), [0, 0])[0] += 1
                for p, block in blocks:
                    seen.setdefault((p, None), [0, 0])[1] += len(block)
                    seen.setdefault((None, token_hash(block)), [0, 0])[0] += 1
                for (p, f), (n, chars) in seen.items():
                    host.append(name)
                    page.append(key)
                    path.append(p)
                    fixed.append(f)
                    times.append(n)
                    size.append(chars)
            yield pa.RecordBatch.from_arrays(
                [pa.array(host, pa.string()), pa.array(page, pa.int64()), pa.array(path, pa.string()), pa.array(fixed, pa.int64()),
                 pa.array(times, pa.int64()), pa.array(size, pa.int64())], ["host", "page", "path", "fixed", "times", "size"])

    words = common_words(pages)
    page_hash = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 32))
    vectors = stored(
        pages.select(host_of().alias("host"), page_hash.alias("page"), "html")
        .join(words, F.col("host") == F.col("site")).select("host", "page", "html", "words")
        .mapInArrow(tokens, "host string, page long, path string, fixed long, times long, size long")
        .groupBy("host", "path", "fixed").agg(
            F.sum((F.col("page") * F.col("times")).cast("decimal(20,0)")).alias("vector"), F.sum("times").alias("times"), F.count("*").alias("pages"), F.sum("size").alias("size"))
        .filter("pages > 1"), "page-tokens")
    # The page itself has the empty path.
    whole = vectors.filter("path = ''").select("host", F.col("pages").alias("all_pages"))
    classes = vectors.join(whole, "host").filter(F.col("pages") >= SHARE * F.col("all_pages")).groupBy("host", "vector", "times", "pages").agg(
        F.collect_list(F.when(F.col("path").isNotNull(), F.struct("path", F.ceil(F.col("size") / F.col("pages")).alias("size")))).alias("elements"),
        F.collect_list("fixed").alias("texts"))
    return classes.groupBy("host").agg(F.collect_list(F.struct("pages", "times", "elements", "texts")).alias("classes")).join(
        words, F.col("host") == F.col("site")).select("site", F.to_json(F.struct(F.split("words", " ").alias("words"), "classes")).alias("template"))


def host_of() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages(page_id, url, html)``.

    White space within a block becomes one space, and blocks are joined by an
    empty line.  A null or empty page gives an empty text; pages without a
    host share one template."""
    templates = stored(deduce_templates(pages), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(page or "", read_template(template) if template else None)
                     for page, template in zip(*(batch.column(c).to_pylist() for c in ("html", "template")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html", host_of().alias("host")).join(
        templates, F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
