"""Main text of web pages by wrapper inference: pages of one host are aligned into a union-free pattern of their markup."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import table, unused, with_computed
from demandlens.sources.workspace import staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
#: Tags inside a line of text; all others end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
ALONE = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that a following tag of the same kind closes.
SELF_CLOSED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
MAIN = frozenset(("article", "main"))
AROUND = frozenset("nav aside footer form button dialog menu head".split())
#: Names of classes, ids and roles that mark what stands around an article.
AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|paywall|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])"
)

#: A text belongs to the site, not to an article, if this share of the host's unmarked pages holds it at the same path.
SHARED = 0.9


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's blocks of text in order, each with the path of the block elements around it."""
    open_tags: list[str] = []
    out, text, last = [], [], 0

    def end_block() -> None:
        if words := " ".join(html.unescape("".join(text)).split()):
            out.append((tuple(open_tags), words))
        text.clear()

    for m in TOKEN.finditer(page):
        text.append(page[last : m.start()])
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        name = lambda label: label.split(".", 1)[0]
        if m[2]:
            if tag in map(name, open_tags):
                while name(open_tags.pop()) != tag:
                    pass
            continue
        if open_tags and (name(open_tags[-1]) in SELF_CLOSED.get(tag, ()) or name(open_tags[-1]) == "p" and tag in ENDS_P):
            open_tags.pop()
        if tag not in ALONE:
            label = " ".join(LABEL.findall(m[4])).lower() if m[4] else ""
            open_tags.append(f"{tag}.{re.sub(r'\d+', '', label)}" if label else tag)
    text.append(page[last:])
    end_block()
    return out


# A wrapper is a list of nodes [label, repeated, optional, children].  The label "#" stands for a text.


def pattern_of(found: list[tuple[tuple[str, ...], str]]) -> list:
    """The pattern of one page: its tree of blocks, with neighbours of the same kind folded into repeated groups."""
    root: list = []
    for path, _ in found:
        level = root
        for label in path:
            if not level or level[-1][0] != label:
                level.append([label, False, False, []])
            level = level[-1][3]
        level.append(["#", False, False, []])
    return folded(root)


def folded(nodes: list) -> list:
    out: list = []
    for node in nodes:
        node[3] = folded(node[3])
        if out and out[-1][0] == node[0]:
            out[-1] = joined(out[-1], node)
            out[-1][1] = True
        else:
            out.append(node)
    return out


def joined(a: list, b: list) -> list:
    return [a[0], a[1] or b[1], a[2] or b[2], aligned(a[3], b[3])]


def aligned(a: list, b: list) -> list:
    """One pattern for both: matching nodes are joined, and what only one side has becomes optional."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [joined(x, y) for x, y in zip(a, b, strict=True)]
    out: list = []
    for kind, i, k, j, n in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [joined(x, y) for x, y in zip(a[i:k], b[j:n], strict=True)]
        else:
            out += [[x[0], x[1], True, *x[3:]] for x in a[i:k] + b[j:n]]
    return folded(out)


def content_paths(wrapper: list) -> dict[tuple[str, ...], bool]:
    """Paths of the wrapper that may hold text of the article, and whether they lie inside a marked one.

    Menus, comments and the like never count, inside a marked article or elsewhere.
    """

    def walk(nodes: list, path: tuple[str, ...], inside: bool) -> Iterator[tuple[tuple[str, ...], bool]]:
        for label, _, _, children in nodes:
            if label == "#":
                yield path, inside
                continue
            tag, _, names = label.partition(".")
            if tag in AROUND or tag == "header" and not inside or names and AROUND_NAME.search(names) and tag not in ("html", "body", *MAIN):
                continue
            yield from walk(children, (*path, label), inside or tag in MAIN or names == "main")

    return dict(walk(wrapper, (), False))


def place_and_text(path: tuple[str, ...], words: str) -> int:
    """A signed 64-bit hash of a text and its path."""
    return xxhash.xxh64_intdigest("\n".join((*path, words)).encode("utf-8", "surrogatepass")) - (1 << 63)


def article(found: list[tuple[tuple[str, ...], str]], paths: dict[tuple[str, ...], bool], shared: set[int]) -> str:
    """The article among a page's blocks: what the page marks as such or, if it marks nothing, all content that is not ``shared``."""
    content = [(path, words) for path, words in found if path in paths]
    if any(paths[path] for path, _ in content):
        return "\n".join(words for path, words in content if paths[path])
    return "\n".join(words for path, words in content if not shared or place_and_text(path, words) not in shared)


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the article's ``text`` added: its blocks in page order, one per line.

    Each task aligns the pages of a host one after the other into a wrapper: a
    pattern without alternatives, in which mismatches have become optional or
    repeated groups and text slots.  The wrappers of a host are aligned in two
    steps, so that a host with a third of all pages never meets in one task as
    pages, only as wrappers.  The wrapper then tells which slots hold the article.

    Where a page marks no article, texts that nearly all such pages of the host
    hold at the same path are left out.  They are counted over the whole host.  If
    all its texts are of that kind, as on copies of one page, they stay.

    A null or empty page gives an empty text.  A null url counts as a host of its
    own.  All other columns pass through unchanged, except one named ``text``.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    rest = pages.drop("text")
    name_of = {name: unused(name, rest) for name in ("host", "wrapper", "shared")}
    source = rest.withColumn(name_of["host"], host)

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["_host", "pages", "wrapper", "string"]
        found: dict[str, list] = {}
        for batch in batches:
            strings: Counter = Counter()
            for name, page in zip(batch["_host"], batch["_html"], strict=True):
                if page:
                    texts = blocks(page)
                    wrapper = pattern_of(texts)
                    paths = content_paths(wrapper)
                    unmarked = bool(paths) and not any(paths.values())
                    if unmarked:
                        strings.update({(name, place_and_text(path, words)) for path, words in texts if path in paths})
                    known = found.get(name)
                    found[name] = [int(unmarked), wrapper] if known is None else [known[0] + unmarked, aligned(known[1], wrapper)]
            if strings:
                yield pd.DataFrame([(name, n, None, string) for (name, string), n in strings.items()], columns=columns).astype({"string": "Int64"})
        yield pd.DataFrame([(name, n, json.dumps(wrapper), None) for name, (n, wrapper) in found.items()], columns=columns).astype({"string": "Int64"})

    def align(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = json.loads(group["wrapper"].iloc[0])
        for other in group["wrapper"].iloc[1:]:
            wrapper = aligned(wrapper, json.loads(other))
        return pd.DataFrame({"_host": group["_host"].iloc[:1], "pages": [group["pages"].sum()], "wrapper": [json.dumps(wrapper)]})

    kind = "_host string, pages long, wrapper string"
    found = staged(source.select(F.col(name_of["host"]).alias("_host"), F.col(html_col).alias("_html")).mapInPandas(infer, f"{kind}, string long"), "page_patterns")
    parts = found.filter("wrapper is not null").drop("string")
    totals = parts.groupBy("_host").agg(F.sum("pages").alias("total"))
    strings = found.filter("string is not null").groupBy("_host", "string").agg(F.sum("pages").alias("n")).join(totals, "_host")
    strings = strings.groupBy("_host").agg(F.collect_list(F.when(F.col("n") >= SHARED * F.col("total"), F.col("string"))).alias("shared"), F.count("*").alias("n"))
    strings = strings.filter(F.size("shared") < F.col("n")).drop("n")
    parts = parts.groupBy("_host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(align, kind)
    wrappers = parts.groupBy("_host").applyInPandas(align, kind).drop("pages").join(strings, "_host", "left")

    def start() -> Callable[[pa.RecordBatch], dict[str, list[str]]]:
        known: dict[str, tuple[dict, set]] = {}

        def extract(batch: pa.RecordBatch) -> dict[str, list[str]]:
            texts = []
            names, wrappers, shared = (batch.column(name_of[name]) for name in ("host", "wrapper", "shared"))
            for i, (name, page) in enumerate(zip(names.to_pylist(), batch.column(html_col).to_pylist(), strict=True)):
                if page and name not in known:
                    known[name] = content_paths(json.loads(wrappers[i].as_py())), set(shared[i].as_py() or ())
                texts.append(article(blocks(page), *known[name]) if page else "")
            return {"text": texts}

        return extract

    wrappers = wrappers.select(*(F.col(column).alias(name_of[name]) for name, column in (("host", "_host"), ("wrapper", "wrapper"), ("shared", "shared"))))
    return with_computed(source.join(wrappers, name_of["host"], "left"), "text string", start, drop=tuple(name_of.values()))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
