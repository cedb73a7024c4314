"""HTML main text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that each type of word and tag is in the main
text. Words are scored by that probability (positive) and tags by its logarithm (negative). A single
linear scan finds the contiguous region with the highest total score. Boilerplate inside that
region, such as an advert between two paragraphs, is removed. Extraction is map-only and requires no
shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from grantlake.llm.batches import iter_utf8_bytes, make_text_udf
from grantlake.llm.html_tokens import INLINE_TAGS, MAIN_TAGS, Token, blocks, tokenize
from grantlake.llm.labelled import bounded_sample
from grantlake.operators.ranking import keep_first

BLOCK_BREAK = "\n\n"

# Block elements that typically contain prose. All other block elements share one feature value.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table td th tr ul".split()
)

# Smoothing pseudo-count: the prior has the same weight as this many labelled tokens.
PRIOR_WEIGHT = 5

# Probability floor, so that no single tag outweighs more than about three words of prose.
MIN_TAG_SHARE = 0.04

# Bonus for each region boundary that aligns with the article markup, worth about one paragraph.
MARKUP_BONUS = 40


class TokenFeatures(NamedTuple):
    """Features that determine a token's score.

    ``zone`` is "inside" within the page's article markup, "furniture" for boilerplate, and
    "unmarked" otherwise. ``name`` is the tag name for tags; for words it is "link" or the name of
    the enclosing block element.
    """

    zone: str
    is_word: bool
    name: str

    def guess(self) -> float:
        """Return the prior probability that a token with these features is in the main text."""
        if self.zone != "unmarked":
            return 0.95 if self.zone == "inside" else 0.01
        name = self.name.lstrip("/")
        if self.is_word:
            return 0.1 if name == "link" else 0.95 if name in PROSE_TAGS else 0.6
        return (
            0.3
            if name == "a"
            else 0.7 if name in PROSE_TAGS or name in INLINE_TAGS else 0.1
        )


@dataclass(frozen=True)
class ContentModel:
    """Main text probabilities for each combination of token features in the labelled pages."""

    shares: dict[TokenFeatures, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame, label: Column, max_rows: int = 2_000) -> Self:
        """Fit the model on at most ``max_rows`` pages, sampled by ``page_id``.

        ``label`` is a column of ground-truth text, or the result of `extract_marked_text`. Pages
        with a null id or no label are ignored, and duplicate ids count once. If there are no pages,
        the model falls back to the priors.
        """
        sampled_ids = broadcast(
            bounded_sample(pages.select("page_id"), "page_id", max_rows)
        )
        sample = pages.join(sampled_ids, "page_id", "left_semi").select(
            "page_id", "html", label
        )
        feature_counts = (
            keep_first(
                sample.toDF("page_id", "html", "label"), ["page_id"], ["html", "label"]
            )
            .mapInArrow(
                _count_token_features,
                "zone string, is_word boolean, name string, main long, all long",
            )
            .groupBy(*TokenFeatures._fields)
            .agg(F.sum("main"), F.sum("all"))
        )
        counts = {
            TokenFeatures(*features): (main_count, total)
            for *features, main_count, total in feature_counts.collect()
        }
        return cls(
            {
                features: (main_count + PRIOR_WEIGHT * features.guess())
                / (total + PRIOR_WEIGHT)
                for features, (main_count, total) in counts.items()
            }
        )

    def extract(self, html: Column | str) -> Column:
        """Return each full page's main text, or an empty string if it has none or is null."""
        extract_udf = make_text_udf(
            lambda data: self.main_text(data.decode(errors="replace")), pa.string()
        )
        return extract_udf(html)

    def main_text(self, html: str) -> str:
        """Return the top-scoring region's blocks, with entities decoded, joined by blank lines."""
        tokens = tokenize(html)
        region = find_max_score_region(self._scores(tokens))
        return BLOCK_BREAK.join(text for _, text in blocks(tokens[region]))

    def _scores(self, tokens: list[Token]) -> list[float]:
        """Score each token. Text outside the article is scored as if there were no such markup."""
        scores = list(
            map(self._score, tokens, _extract_token_features(tokens, use_markup=True))
        )
        article_indices = [i for i, token in enumerate(tokens) if token.main]
        if best_indices := article_indices[
            find_max_score_region(scores[i] for i in article_indices)
        ]:
            for inside, outside in (
                (best_indices[0], article_indices[0] - 1),
                (best_indices[-1], article_indices[-1] + 1),
            ):
                scores[inside] += MARKUP_BONUS
                if 0 <= outside < len(scores):
                    scores[outside] -= MARKUP_BONUS
        return scores

    def _score(self, token: Token, features: TokenFeatures) -> float:
        prob = self.shares.get(features) or features.guess()
        return _token_weight(token) * (
            prob if features.is_word else math.log(max(prob, MIN_TAG_SHARE))
        )


def extract_marked_text(html: Column | str) -> Column:
    """Extract the text inside a page's article markup, for use as a weak label."""

    def extract_text(data: bytes) -> str:
        tokens = [
            token for token in tokenize(data.decode(errors="replace")) if token.main
        ]
        return BLOCK_BREAK.join(text for _, text in blocks(tokens))

    return make_text_udf(extract_text, pa.string())(html)


def find_max_score_region(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the highest positive sum, or an empty one if none."""
    best_region = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_total:
            best_region = slice(start, i + 1)
            best_total = total
    return best_region


def _extract_token_features(
    tokens: list[Token], use_markup: bool
) -> Iterator[TokenFeatures]:
    for token in tokens:
        in_article = use_markup and token.main
        zone = "inside" if in_article else "unmarked"
        name = token.tag.lstrip("/") or token.block
        if name in MAIN_TAGS and token.tag and in_article:
            name = "article"
        elif name not in PROSE_TAGS and name not in INLINE_TAGS:
            name = "div"
        name = "link" if token.link else "/" * token.tag.startswith("/") + name
        yield TokenFeatures(
            "furniture" if token.furniture else zone, not token.tag, name
        )


def _token_weight(token: Token) -> int:
    """Return a token's weight. For boilerplate elements, only the outer tags and words count."""
    return int(not token.furniture) if token.tag else token.words


def _count_token_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count token features in the main text and overall, both with and without article markup."""
    main_counts: Counter[TokenFeatures] = Counter()
    total_counts: Counter[TokenFeatures] = Counter()
    for batch in batches:
        for html, label in zip(
            iter_utf8_bytes(batch["html"]), batch["label"].to_pylist()
        ):
            tokens = tokenize(html.decode(errors="replace"))
            label_blocks = set((label or "").split(BLOCK_BREAK))
            matched_spans = [
                span for span, text in blocks(tokens) if text in label_blocks
            ]
            for use_markup in (True, False) if matched_spans else ():
                for i, (token, features) in enumerate(
                    zip(tokens, _extract_token_features(tokens, use_markup))
                ):
                    if use_markup and not token.main:
                        continue
                    total_counts[features] += _token_weight(token)
                    if (
                        matched_spans[0].start <= i < matched_spans[-1].stop
                        and not token.furniture
                    ):
                        main_counts[features] += _token_weight(token)
    if rows := [
        {
            **features._asdict(),
            "main": main_counts[features],
            "all": total_counts[features],
        }
        for features in total_counts
    ]:
        yield pa.RecordBatch.from_pylist(rows)
