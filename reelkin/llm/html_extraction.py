"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages give the probability that each token kind belongs to the main text. A word scores that probability
(positive) and a tag scores its logarithm (negative). A linear scan then finds the token span with the highest sum.

A token's kind depends on its enclosing element, so the same pages are first used to learn which element names (role,
id or class) indicate boilerplate.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from reelkin.llm.arrays import as_bytes
from reelkin.llm.batches import Columns, map_batches, map_texts
from reelkin.llm.markup import (
    HEADLINE,
    INLINE_TAGS,
    LINK,
    PLAIN,
    WRAPPED,
    ZONES,
    BoilerplateNames,
    Token,
    extract_block_texts,
    parse_outline,
    tokenize_page,
)
from reelkin.sources.scratch import materialize

MAX_LABELLED_PAGES = 2000
MAX_NAMES = 4096

# A name must appear on this many pages to be classified. It is boilerplate if almost none of those pages have main or
# unsure text under it.
_MIN_PAGES_PER_NAME = 10
_MAX_BOILERPLATE_MAIN_SHARE = 0.02
_MAX_NAME_LENGTH = 100
_MIN_PARAGRAPH_CHARS = 80

# Prior probability that each token kind is main text. The prior is weighted as this many pseudo-counts, so it
# dominates only for kinds that are rare in the labelled pages.
_PRIOR_TOKENS = 50
_PROSE_TAGS = "p br h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tr th td figure figcaption hr"
_CONTAINER_TAGS = "html head body main article section div"
_OTHER_TAG = "<?>"
_ELEMENT_PRIORS = {
    **dict.fromkeys([*_PROSE_TAGS.split(), *INLINE_TAGS], 0.9),
    "a": 0.6,
    **dict.fromkeys(_CONTAINER_TAGS.split(), 0.3),
    **dict.fromkeys(ZONES, 0.2),
}
_PRIOR_SHARES = {
    PLAIN: 0.9,
    WRAPPED: 0.8,
    HEADLINE: 0.9,
    LINK: 0.3,
    **dict.fromkeys(ZONES, 0.001),
    **{
        f"<{slash}{name}>": prior
        for name, prior in _ELEMENT_PRIORS.items()
        for slash in ("", "/")
    },
    _OTHER_TAG: 0.5,
}
# Caps the penalty of a single tag, so that an advert between two paragraphs does not truncate the article.
_MIN_TAG_SHARE = 0.2
# Extra words credited to an article's headline, to offset the penalty of the byline and other elements below it.
_HEADLINE_BONUS = 10


class PageModel(NamedTuple):
    """The learned boilerplate element names and the main-text probability of each token kind."""

    names: BoilerplateNames
    shares: Mapping[str, float]


def label_by_markup(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Derive weak labels (`html`, `main_text`, `unsure_text`) from semantic markup, for when no manual labels exist.

    Up to `max_pages` page ids are sampled. The label is the text in <article> or <main>, excluding nested <nav>,
    <aside> and similar elements. It never depends on the value of a role, id or class: a named element inside the
    article could be an advert or a quotation, so its text is marked unsure unless the element is the article body.
    """
    sampled_ids = pages.select("page_id").orderBy(xxhash64("page_id")).limit(max_pages)
    sampled = pages.join(broadcast(sampled_ids), "page_id", "left_semi").selectExpr(
        "string(html) AS html"
    )

    def label_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        labels = [
            _extract_article_texts(page) for page in _decode_strings(batch["html"])
        ]
        yield [
            batch["html"],
            [main for main, _ in labels],
            [unsure for _, unsure in labels],
        ]

    labelled = map_batches(
        sampled, label_batch, "html string, main_text string, unsure_text string"
    )
    return materialize(labelled.filter("main_text != '' OR unsure_text != ''"))


def fit_page_model(labelled: DataFrame, max_names: int = MAX_NAMES) -> PageModel:
    """Fit a model on pages with `html` and `main_text` (one line per block). The input is scanned twice.

    Lines in the optional `unsure_text` column count as neither positive nor negative examples. Rows with a null
    `main_text` are ignored, and empty input returns the built-in priors. The `max_names` most frequent names are kept.
    """
    unsure_expr = (
        "coalesce(unsure_text, '')" if "unsure_text" in labelled.columns else "''"
    )
    train = labelled.filter("main_text IS NOT NULL").selectExpr(
        "html", "main_text", f"{unsure_expr} AS unsure_text"
    )
    names = _fit_boilerplate_names(train, max_names)
    # A page whose article is mostly unsure would contribute only boilerplate and bias all probabilities downwards.
    return PageModel(
        names,
        _fit_token_shares(
            train.filter("length(main_text) >= length(unsure_text)"), names
        ),
    )


def _fit_boilerplate_names(train: DataFrame, max_names: int) -> dict[str, bool]:
    """Classify frequent element names as boilerplate (True) or main content (False), omitting ambiguous ones.

    Counts are per page, not per element, so a name that a layout puts on all its elements counts as main content.
    """

    def count_names(batch: pa.RecordBatch) -> Iterator[Columns]:
        seen = Counter()
        with_main = Counter()
        with_any = Counter()
        for page, *labels in zip(*map(_decode_strings, batch.columns), strict=True):
            tokens, elements = parse_outline(page)
            main, unsure = _match_labelled_blocks(tokens, labels)
            seen.update(
                {
                    name
                    for el in elements
                    for name in el.names
                    if 0 < len(name) <= _MAX_NAME_LENGTH
                }
            )
            for counter, blocks in (
                (with_main, sorted(main)),
                (with_any, sorted(main | unsure)),
            ):
                counter.update(
                    {
                        name
                        for el in elements
                        if _find_index_range(blocks, el.blocks)
                        for name in el.names
                    }
                )
        yield [
            list(seen),
            *(
                [counter[name] for name in seen]
                for counter in (seen, with_main, with_any)
            ),
        ]

    counts = map_batches(
        train, count_names, "name string, seen long, with_main long, with_any long"
    )
    name_stats = counts.groupBy("name").agg(
        expr("sum(seen) AS n_pages"),
        expr(
            f"sum(with_any) <= {_MAX_BOILERPLATE_MAIN_SHARE} * sum(seen) AS is_outside"
        ),
        expr("2 * sum(with_main) > sum(seen) AS is_inside"),
    )
    confident = name_stats.filter(
        f"n_pages >= {_MIN_PAGES_PER_NAME} AND (is_outside OR is_inside)"
    )
    return dict(
        confident.orderBy(desc("n_pages"), "name")
        .limit(max_names)
        .select("name", "is_outside")
        .collect()
    )


def _fit_token_shares(train: DataFrame, names: BoilerplateNames) -> dict[str, float]:
    """Estimate the main-text probability of each token kind, smoothed towards the priors.

    A tag counts as main text if the words on both sides of it do.
    """

    def count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        seen, in_main = Counter(), Counter()
        for page, *labels in zip(*map(_decode_strings, batch.columns), strict=True):
            tokens = tokenize_page(page, names)
            for kind, n_tokens, is_main in _label_tokens(
                tokens, *_match_labelled_blocks(tokens, labels)
            ):
                seen[kind] += n_tokens
                in_main[kind] += n_tokens * is_main
        yield [list(seen), list(seen.values()), [in_main[kind] for kind in seen]]

    totals = (
        map_batches(train, count_tokens, "kind string, seen long, inside long")
        .groupBy("kind")
        .sum("seen", "inside")
    )
    return _PRIOR_SHARES | {
        kind: (n_main + _PRIOR_TOKENS * _PRIOR_SHARES[kind]) / (n_seen + _PRIOR_TOKENS)
        for kind, n_seen, n_main in totals.collect()
    }


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Replace the `html` column with the page's main `text`, one line per block. Requires no shuffle.

    Character references are decoded and whitespace is collapsed. Adverts and other zones inside the best span are
    dropped, unless the labelled pages mostly count that zone as main text. Ties go to the first span. A null or empty
    page, or one without main text, yields an empty string, and an existing `text` column is overwritten.
    All other columns and duplicate rows are preserved, and empty input returns no rows.
    """

    def extract_batch(html_column: pa.Array) -> Columns:
        return [
            [extract_page_text(page, model) for page in _decode_strings(html_column)]
        ]

    return map_texts(pages.drop("text"), "html", extract_batch, "text string")


def extract_page_text(page: str, model: PageModel) -> str:
    """Return the text of all blocks that overlap the page's highest-scoring span, excluding boilerplate zones."""
    tokens = tokenize_page(page, model.names)
    probs = model.shares
    best_span = tokens[best_stretch([_score(token, probs) for token in tokens])]
    blocks = range(best_span[0].block, best_span[-1].block + 1) if best_span else ()
    excluded_zones = {zone for zone in ZONES if probs[zone] < 0.5}
    return _tokens_to_text(
        [
            token
            for token in tokens
            if token.block in blocks and token.kind not in excluded_zones
        ]
    )


def best_stretch(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum subarray (Kadane's algorithm), or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def _score(token: Token, probs: Mapping[str, float]) -> float:
    if token.text is None:
        return math.log(max(probs.get(token.kind, probs[_OTHER_TAG]), _MIN_TAG_SHARE))
    return probs[token.kind] * (
        _count_words(token.text) + _HEADLINE_BONUS * (token.kind == HEADLINE)
    )


def _count_words(text: str) -> int:
    """Count words, assuming one word per ten characters for scripts that are written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)


def _extract_article_texts(page: str) -> tuple[str, str]:
    """Return the article's main text and unsure text.

    Text in a named element is unsure unless that element is the article body, meaning that it contains the first
    paragraph and most of the text.
    """
    tokens, elements = parse_outline(page)
    block_texts = extract_block_texts(
        [token for token in tokens if token.in_article and token.kind not in ZONES]
    )
    blocks = list(block_texts)
    texts = list(block_texts.values())
    char_offsets = [0, *accumulate(map(len, texts))]
    first_paragraph = next(
        (i for i, text in enumerate(texts) if len(text) >= _MIN_PARAGRAPH_CHARS), 0
    )
    depth_deltas = [0] * len(char_offsets)
    for element in elements:
        span = _find_index_range(blocks, element.blocks)
        if (
            first_paragraph not in span
            or 2 * (char_offsets[span.stop] - char_offsets[span.start])
            <= char_offsets[-1]
        ):
            depth_deltas[span.start] += 1
            depth_deltas[span.stop] -= 1
    main, unsure = [], []
    for text, depth in zip(texts, accumulate(depth_deltas[:-1]), strict=True):
        (unsure if depth else main).append(text)
    return "\n".join(main), "\n".join(unsure)


def _find_index_range(sorted_values: Sequence[int], value_range: range) -> range:
    return range(
        bisect_left(sorted_values, value_range.start),
        bisect_left(sorted_values, value_range.stop),
    )


def _match_labelled_blocks(
    tokens: list[Token], labels: Sequence[str]
) -> list[set[int]]:
    """Return, for each label, the blocks whose text matches one of its lines."""
    blocks = extract_block_texts(tokens)
    label_lines = [set(label.split("\n")) for label in labels]
    return [
        {block for block, text in blocks.items() if text in lines}
        for lines in label_lines
    ]


def _label_tokens(
    tokens: list[Token], main: set[int], unsure: set[int]
) -> Iterator[tuple[str, int, bool]]:
    pending_tags, prev_is_main = [], False
    for token in tokens:
        if token.text is None:
            pending_tags.append(
                token.kind if token.kind in _PRIOR_SHARES else _OTHER_TAG
            )
        elif token.block not in unsure and (n_words := _count_words(token.text)):
            is_main = token.block in main
            yield from ((tag, 1, prev_is_main and is_main) for tag in pending_tags)
            yield token.kind, n_words, is_main
            pending_tags, prev_is_main = [], is_main
    yield from ((tag, 1, False) for tag in pending_tags)


def _tokens_to_text(tokens: list[Token]) -> str:
    return "\n".join(extract_block_texts(tokens).values())


def _decode_strings(column: pa.Array) -> Iterator[str]:
    return (value.as_py().decode(errors="replace") for value in as_bytes(column))
