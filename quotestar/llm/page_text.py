"""Main text of web pages: a linear-chain conditional random field labels the leaf blocks of each page.

Blocks are described by what their ancestors are for and by their text.  The model is
trained on pages whose markup states where the article is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.tables import read_table

#: What an element is for, by the words in its tag, class, id or role.
PURPOSES = {
    "article": "article main content post entry story articlebody body-text blog",
    "menu": "nav menu navigation breadcrumb breadcrumbs toc pagination pager tabs toolbar",
    "header": "header masthead banner topbar logo",
    "footer": "footer copyright colophon legal imprint",
    "side": "aside sidebar side related recommended trending widget complementary promo teaser",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay dialog subscribe newsletter paywall",
    "advert": "ad ads advert adverts advertisement sponsor sponsored adsense",
    "form": "form search login signup fieldset button select label input",
    "comment": "comment comments discussion disqus replies reply respond reviews",
    "share": "share sharing social tags metadata byline-links",
}
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without text of their own to show; their content is not markup in the first four.
HIDDEN_TAGS = frozenset("script style textarea title head noscript template svg iframe object select option button".split())
#: Elements that can stand in the head of a page; any other, or text, starts its body.
HEAD_TAGS = frozenset("html head base link meta title noscript noframes style script template".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Training pages, and the most blocks of one.
SAMPLE = 400
SAMPLE_BLOCKS = 400
STEPS = 300

_PURPOSE_OF = {word: i for i, words in enumerate(PURPOSES.values()) for word in words.split()}
_TEXT = ["heading", "paragraph", "item", "links", "short", "long", "sentence", "rights", "first", "any"]
FEATURES = [*PURPOSES, *_TEXT]
#: Comments and declarations, or a tag with its name and attributes.  As in browsers, a quote counts only where a value begins, and
#: what the page leaves open reaches to its end, so that no part is scanned twice.
_BODY = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+"
    r"(?:\s*+=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+)?+)?+)*+)(?:>|\Z)", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in ("script", "style", "textarea", "title")}


def _purposes(tag: str, attributes: str) -> frozenset[int]:
    words = [tag]
    for value in _NAMED.findall(attributes) if "=" in attributes else ():
        for name in "".join(value).lower().split():
            words += [name, *re.split(r"[-_]+", name)]
    return frozenset(_PURPOSE_OF[w] for w in words if w in _PURPOSE_OF)


def leaf_blocks(page: str) -> list[tuple[str, frozenset[int]]]:
    """(text, features) of every block with text, in page order."""
    blocks, pieces, linked, hidden, at = [], [], 0, 0, 0
    # Open elements, each with the tags and purposes of itself and all around it, and how often each tag is open.
    stack, opened = [], Counter()

    def enter(name: str, own: frozenset[int]) -> None:
        nonlocal hidden
        _, tags, found = stack[-1] if stack else ("", frozenset(), frozenset())
        if 0 in found:
            own -= {2}  # the heading part of an article belongs to it
        stack.append((name, tags if name in tags else tags | {name}, found if own <= found else found | own))
        opened[name] += 1
        hidden += name in HIDDEN_TAGS

    def leave() -> None:
        nonlocal hidden
        name = stack.pop()[0]
        opened[name] -= 1
        hidden -= name in HIDDEN_TAGS

    def start_body() -> None:
        nonlocal hidden
        hidden = 0
        stack.clear()
        opened.clear()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, tags, found = stack[-1] if stack else ("", frozenset(), frozenset())
            words = text.count(" ") + 1
            tests = [tags & {"h1", "h2", "h3", "h4", "h5", "h6"}, "p" in tags, tags & {"li", "td", "dd", "dt"},
                     2 * linked > len(text), words < 6, words > 25, text[-1] in ".!?…", "©" in text, not blocks, True]
            blocks.append((text, found | {len(PURPOSES) + i for i, t in enumerate(tests) if t}))
        pieces.clear()
        linked = 0

    while True:
        tag = _BODY.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if stack and stack[-1][0] == "head" and (
                piece.strip() or tag and tag[2] and not tag[1] and tag[2].lower() not in HEAD_TAGS):
            start_body()
        if piece and not hidden:
            pieces.append(piece)
            linked += len(piece) if any(t == "a" for t, *_ in stack[-4:]) else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCK_TAGS:
            close()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            if opened[name]:
                while stack[-1][0] != name:
                    leave()
                leave()
        elif name in _RAW_END:
            end = _RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in EMPTY_TAGS and not tag[3].endswith("/"):
            if name in ("p", "li") and any(t == name for t, *_ in stack[-3:]):
                while stack[-1][0] != name and stack[-1][0] not in BLOCK_TAGS:
                    leave()
                if stack[-1][0] == name:
                    leave()
            if name == "body":
                start_body()
            enter(name, _purposes(name, tag[3]) if name not in ("html", "body") else frozenset())
    close()
    return blocks


def _training_page(page: str, seed: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Features and labels of a page whose markup states the article.

    The purposes around its blocks are varied, as pages name the same parts in many ways: some articles lose their
    mark, other parts change purpose or read like the article, and some of them move between its paragraphs.
    """
    found = [f for _, f in leaf_blocks(page)]
    other = range(1, len(PURPOSES))
    label = np.array([0 in f and not any(o in f for o in other) for f in found])
    if not label.any() or len(found) > SAMPLE_BLOCKS:
        return None
    rng = np.random.default_rng(seed)
    x = np.zeros((len(found), len(FEATURES)), bool)
    unmarked, moved = rng.random() < 0.3, rng.random() < 0.3
    purpose = {}
    for i, f in enumerate(found):
        x[i, list(f)] = True
        if label[i]:
            x[i, 0] &= not unmarked
        else:
            old = tuple(o for o in other if o in f)
            x[i, list(old)] = False
            x[i, purpose.setdefault(old, rng.integers(1, len(PURPOSES)))] = True
            x[i, 0] = moved and not unmarked
            if rng.random() < 0.5:
                x[i, len(PURPOSES):] = False
                x[i, [f for f in found[rng.choice(np.flatnonzero(label))] if f >= len(PURPOSES)]] = True
    order = np.arange(len(label))
    for part in np.flatnonzero(~label)[rng.random((~label).sum()) < 0.2]:
        order = np.insert(order[order != part], rng.choice(np.flatnonzero(label[order[order != part]])), part)
    return x[order], label[order]


def learn(pages: DataFrame, text: str = "html", key: str = "page_id", sample: int = SAMPLE) -> dict:
    """Weights of the field from about ``sample`` pages, chosen by hash; pages that do not mark an article are passed over."""
    rows = pages.where(F.col(text).isNotNull()).select(F.xxhash64(key, text).alias("draw"), F.col(text).alias("page"))
    share = min(1.0, sample / max(1, rows.count()))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [_training_page(p, abs(d)) for p, d in zip(batch["page"], batch["draw"])]
            yield pd.DataFrame([(x.tobytes(), y.tobytes()) for x, y in filter(None, made)], columns=["x", "y"])

    drawn = (rows.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
             .mapInPandas(describe, "x binary, y binary").orderBy("x", "y").collect())
    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    if not drawn:
        weights[0], weights[1:len(PURPOSES)] = 4.0, -8.0  # nothing to learn from: the stated purposes decide
        return {"weights": weights, "steps": steps}
    lengths = np.array([len(r["y"]) for r in drawn])
    x = np.zeros((len(drawn), lengths.max(), len(FEATURES)))
    y = np.zeros((len(drawn), lengths.max()), int)
    for i, r in enumerate(drawn):
        x[i, :lengths[i]] = np.frombuffer(r["x"], bool).reshape(lengths[i], -1)
        y[i, :lengths[i]] = np.frombuffer(r["y"], bool)
    there = np.arange(lengths.max()) < lengths[:, None]
    rate_w, rate_s = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(STEPS):
        score = np.stack([np.zeros(y.shape), x @ weights], 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, y.shape[1]):
            ahead[:, t] += np.logaddexp(*np.moveaxis(ahead[:, t - 1, :, None] + steps, 1, 0))
        for t in range(y.shape[1] - 2, -1, -1):
            after = np.logaddexp(*np.moveaxis((steps + (score + behind)[:, t + 1, None, :]), 2, 0))
            behind[:, t] = np.where(there[:, t + 1, None], after, 0)
        both = ahead + behind
        chance = np.exp(both - np.logaddexp(both[..., 0], both[..., 1])[..., None])
        total = np.logaddexp(both[:, :1, 0], both[:, :1, 1])[..., None, None]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total) * there[:, 1:, None, None]
        truth = np.zeros_like(steps)
        np.add.at(truth, (y[:, :-1][there[:, 1:]], y[:, 1:][there[:, 1:]]), 1)
        step_w = np.einsum("ptf,pt->f", x, (chance[..., 1] - y) * there) / len(drawn) + 0.0005 * weights
        step_s = (pair.sum((0, 1)) - truth) / len(drawn) + 0.0005 * steps
        rate_w, rate_s = rate_w + step_w ** 2, rate_s + step_s ** 2
        weights -= 0.8 * step_w / np.sqrt(rate_w + 1e-9)
        steps -= 0.3 * step_s / np.sqrt(rate_s + 1e-9)
    return {"weights": weights, "steps": steps}


def _main_blocks(scores: list[float], steps: list[list[float]]) -> list[bool]:
    """Viterbi: which blocks the best labelling calls main text."""
    back, no, yes = [], 0.0, 0.0
    for i, s in enumerate(scores):
        if i:
            from_no, from_yes = no + steps[0][0] < yes + steps[1][0], no + steps[0][1] < yes + steps[1][1]
            back.append((from_no, from_yes))
            no, yes = max(no + steps[0][0], yes + steps[1][0]), max(no + steps[0][1], yes + steps[1][1])
        yes += s
    label = [bool(yes > no)]
    for step in reversed(back):
        label.append(step[label[-1]])
    return label[::-1]


def extract_text(pages: DataFrame, model: dict, text: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page, its blocks joined by a space; empty if there is none or the page is null."""

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        weights, steps = model["weights"].tolist(), model["steps"].tolist()
        out = []
        for page in column.fillna(""):
            blocks = leaf_blocks(page)
            main = _main_blocks([sum(weights[f] for f in features) for _, features in blocks], steps) if blocks else []
            out.append(" ".join(t for (t, _), m in zip(blocks, main) if m))
        return pd.Series(out, dtype=object)

    return pages.withColumn(into, run.asNondeterministic()(text))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, folder, "pages")
    return (extract_text(pages.select("page_id", "url", "html"), learn(pages)).select("page_id", "url", "text")
            .withColumn("n_chars", F.length("text").cast("long")))
