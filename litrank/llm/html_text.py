"""Extracts the article text of a web page using tag path ratios (Wu, Li, Hu and Wu, 2013).

An article's text blocks share a few tag paths that contain long, well-punctuated text. Menus, notices
and comments are on other paths, with little text per block or per enclosing element.

1. Sum text length and punctuation per path, and divide each by the path's block count and region count.
2. Combine these four ratios into one score using their geometric mean.
3. Smooth the scores over the path tree, so that an article's headings, lists and tables are boosted by
   the surrounding paragraphs.
4. Select the blocks of the paths that score close to the maximum.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from litrank.llm.batches import map_texts
from litrank.llm.html_blocks import (
    MAX_BYLINE_CHARS,
    HEADINGS,
    TEXT_TAGS,
    TagPath,
    parse_page,
)

# Score multiplier for paths inside `article` or `main`, applied again in or directly below a headline's region.
LANDMARK_WEIGHT = 3.0

# Fraction of a region's score retained at each level as it propagates to descendant paths.
SMOOTHING_DECAY = 0.95

# Paths with a lower fraction of non-link text are treated as link lists and are not boosted by smoothing.
MIN_PROSE_SHARE = 0.3

# Elements treated as user comments when there are several on a path and all of them start with a byline.
POST_TAGS = ("article", "div", "li")


def extract_articles(
    pages: DataFrame, threshold: float = 0.5, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the article's blocks in document order, joined by single spaces.

    Character references are decoded and whitespace within a block is collapsed. A path is selected if its
    smoothed score is at least `threshold` times the maximum, so tied paths are all included. Null, empty
    and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Each row's result depends only on its own full page.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")

    def extract_batch(htmls: list[bytes]) -> list[str]:
        return [extract_article_text(html.decode(), threshold) for html in htmls]

    return pages.withColumn("text", map_texts(html_col, extract_batch, pa.string()))


def extract_article_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    paths, blocks = parse_page(html)
    tree = _PathTree(paths)
    scores = {
        path: tree.weight(path) * _score_path(path, tree.region[path])
        for path in tree.paths
        if path.n_blocks
    }
    smoothed = tree.smooth(scores)
    min_score = threshold * max(scores.values(), default=0)
    selected = [
        i
        for i, (path, _) in enumerate(blocks)
        if path in scores and smoothed[path] >= min_score > 0
    ]
    if (
        selected
        and selected[0] > 0
        and tree.is_headline_of(blocks[selected[0] - 1][0], blocks[selected[0]][0])
    ):
        selected.insert(0, selected[0] - 1)
    return " ".join(blocks[i][1] for i in selected)


def _non_link_ratio(path: TagPath) -> float:
    return max(1 - path.n_link_chars / path.n_chars, 0)


def _is_link_list(path: TagPath) -> bool:
    return path.tag not in HEADINGS and _non_link_ratio(path) < MIN_PROSE_SHARE


def _iter_path_to_root(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _score_path(path: TagPath, region: TagPath) -> float:
    """Return the geometric mean of length and punctuation per block and per region, scaled by the non-link ratio."""
    return _non_link_ratio(path) * math.sqrt(
        path.n_chars * (path.n_punctuation + 1) / (path.n_blocks * region.n_elements)
    )


class _PathTree:
    """The tree of a page's tag paths, with boilerplate pruned."""

    def __init__(self, paths: list[TagPath]):
        self._chars_below: Counter[TagPath] = Counter()
        self._with_landmark = {path for path in paths if path.tag in ("h1", "main")}
        for path in reversed(paths):
            self._chars_below[path] += path.n_chars
            self._chars_below[path.parent] += self._chars_below[path]
            if path in self._with_landmark and path.parent:
                self._with_landmark.add(path.parent)
        content_paths = (
            path
            for path in paths
            if path.tag == "h1" or (path.tag == "p" and path.n_chars > MAX_BYLINE_CHARS)
        )
        self._with_story = {path.parent for path in content_paths}
        self._has_lead_article = any(
            path.tag == "article" for path in self._with_landmark
        )

        root = paths[0]
        self.paths = [root]
        self.region = {root: root}
        self._article: dict[TagPath, TagPath | None] = {root: None}
        self._marked: set[TagPath] = set()
        for path in paths[1:]:
            if path.parent in self.region and not self._is_furniture(path):
                self.paths.append(path)
                self.region[path] = (
                    self.region[path.parent] if path.tag in TEXT_TAGS else path
                )
                self._article[path] = (
                    path if path.tag == "article" else self._article[path.parent]
                )
                if path.tag in ("article", "main") or path.parent in self._marked:
                    self._marked.add(path)
        self._headed = {self.region[path] for path in self.paths if path.tag == "h1"}

    def weight(self, path: TagPath) -> float:
        region = self.region[path]
        is_near_headline = (
            not self._headed.isdisjoint((region, region.parent))
            or self._article[path] in self._with_landmark
        )
        return LANDMARK_WEIGHT ** ((path in self._marked) + is_near_headline)

    def smooth(self, scores: dict[TagPath, float]) -> dict[TagPath, float]:
        """Raise each path's score to the best score propagated from an enclosing region or article, if higher."""
        context_scores: dict[TagPath | None, float] = defaultdict(float)
        child_scores: dict[TagPath | None, float] = defaultdict(float)
        for path, score in scores.items():
            region = self.region[path]
            for container in (region, self._article[path] or region):
                context_scores[container] = max(context_scores[container], score)
            child_scores[region.parent] = max(child_scores[region.parent], score)
        for path in self.paths[1:]:
            context_scores[path] = max(
                context_scores[path], SMOOTHING_DECAY * context_scores[path.parent]
            )
        boilerplate_headings = self._headings_of_furniture(scores)
        smoothed = {}
        for path, score in scores.items():
            # A headline is often one level above the region that contains the article body.
            propagated = max(
                context_scores[path],
                child_scores[self.region[path]] if path.tag == "h1" else 0,
            )
            smoothed[path] = (
                score
                if _is_link_list(path) or path in boilerplate_headings
                else max(score, propagated)
            )
        return smoothed

    def is_headline_of(self, path: TagPath, first_path: TagPath) -> bool:
        """Return whether an unselected block directly before an article with no leading heading is its headline.

        A site name, by contrast, is inside boilerplate and has no common ancestor with the article below `body`.
        """
        if path.tag != "h1" or first_path.tag in HEADINGS:
            return False
        common_ancestors = set(_iter_path_to_root(path)).intersection(
            _iter_path_to_root(first_path)
        )
        return path in self.region or any(
            ancestor.tag not in ("", "html", "body") for ancestor in common_ancestors
        )

    def _headings_of_furniture(self, text_paths: Collection[TagPath]) -> set[TagPath]:
        """Return the subheadings of regions that otherwise contain only boilerplate or link lists."""
        headings = {
            path for path in text_paths if path.tag in HEADINGS and path.tag != "h1"
        }
        heading_chars = Counter({path: path.n_chars for path in headings})
        n_prose = Counter(
            path
            for path in text_paths
            if path not in headings and not _is_link_list(path)
        )
        for path in reversed(self.paths):
            heading_chars[path.parent] += heading_chars[path]
            n_prose[path.parent] += n_prose[path]
        heading_regions = ((path, self.region[path]) for path in headings)
        return {
            path
            for path, region in heading_regions
            if not n_prose[region] and self._chars_below[region] > heading_chars[region]
        }

    def _is_furniture(self, path: TagPath) -> bool:
        """Return whether a path is boilerplate: flagged by its markup, user comments, or a secondary article.

        The markup flag is unreliable for elements that wrap most of the page or contain an article's headline.
        """
        if path in self._with_landmark:
            wraps_page = 2 * self._chars_below[path] > self._chars_below[self.paths[0]]
            is_in_article = path.tag == "article" or path.parent in self._marked
            return path.looks_like_furniture and not (wraps_page or is_in_article)
        is_comment_list = (
            path.tag in POST_TAGS
            and path.n_signed == path.n_elements > 1
            and not self._is_in_story(path)
        )
        return (
            path.looks_like_furniture
            or is_comment_list
            or (path.tag == "article" and self._has_lead_article)
        )

    def _is_in_story(self, path: TagPath) -> bool:
        """Return whether a path may be article content (e.g. interview turns), being next to the headline or prose."""
        return not self._with_landmark or self.region[path.parent] in self._with_story
