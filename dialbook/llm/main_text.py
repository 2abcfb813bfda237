"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Article paragraphs share a tag path and have high text and punctuation density per node.
Boilerplate such as menus and teasers has many nodes with little text or punctuation.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from dialbook.llm.batches import map_text_batches
from dialbook.llm.html_blocks import Block, extract_text_blocks

# Clause-ending punctuation in Latin, Chinese, Arabic and Indic scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Gaussian smoothing kernel, keyed by the offset between runs of blocks that share a tag path.
_KERNEL = {offset: math.exp(-(offset**2) / 32) for offset in range(-4, 5)}
# Weights for paths outside the page's declared main content and outside the headline's section.
# The latter applies only if that section holds at least the given fraction of the text.
_OUTSIDE_MAIN = 0.1
_OUTSIDE_HEADLINED = 0.3
_LEAST_HEADLINED_SHARE = 0.1


def with_main_text(
    pages: DataFrame, threshold: float = 0.5, html_column: str = "html"
) -> DataFrame:
    """Add ``text``, the article extracted from each full page, minus menus, ads, comments and tags.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds in document order. A ``br`` ends a block. Null, empty or boilerplate-only HTML
    yields an empty string, and malformed HTML is repaired. Rows are processed independently, so
    there is no shuffle and duplicate rows get the same text.

    :param threshold: minimum score for keeping a tag path, as a fraction of the highest score. Tied
        paths are kept together.
    """

    def extract_batch(batch: list[bytes]) -> list[str]:
        return [
            extract_main_text(html.decode(errors="replace"), threshold)
            for html in batch
        ]

    return pages.withColumn(
        "text", map_text_batches(extract_batch, html_column, "string")
    )


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page."""
    blocks = extract_text_blocks(html)
    scores = _score_paths(blocks)
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in blocks if scores[block.path] >= min_score > 0
    )


def _score_paths(blocks: Sequence[Block]) -> dict[int, float]:
    """Score each tag path by its smoothed text and punctuation ratios, penalizing link density."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    outside_main_weight = (
        _OUTSIDE_MAIN if any(block.declared_main for block in blocks) else 1
    )
    headlined_blocks = list(_iter_headlined_blocks(blocks))
    headlined_paths = {block.path for block in headlined_blocks}
    use_headline = _count_body_chars(
        headlined_blocks
    ) >= _LEAST_HEADLINED_SHARE * _count_body_chars(blocks)

    non_link_ratios = {}
    text_ratios = {}
    punct_ratios = {}
    for path, nodes in blocks_by_path.items():
        n_chars = sum(len(node.text) for node in nodes)
        n_punct = 1 + sum(
            len(_PUNCTUATION_PATTERN.findall(node.text)) for node in nodes
        )
        non_link_ratios[path] = (
            1 - sum(len(node.text) * node.link_share for node in nodes) / n_chars
        )
        # Use the geometric mean of the per-node and per-section counts. Article paragraphs share
        # a section, whereas each comment or teaser has its own.
        weight = 1 / math.sqrt(len(nodes) * len({node.section for node in nodes}))
        weight *= 1 if nodes[0].declared_main else outside_main_weight
        weight *= (
            _OUTSIDE_HEADLINED if use_headline and path not in headlined_paths else 1
        )
        text_ratios[path] = n_chars * weight * non_link_ratios[path]
        punct_ratios[path] = n_punct * weight * non_link_ratios[path]

    weights = _compute_smoothing_weights(blocks, headlined_paths)
    text_scores = _smooth_ratios(text_ratios, weights)
    punct_scores = _smooth_ratios(punct_ratios, weights)
    return {
        path: math.sqrt(text_scores[path] * punct_scores[path]) * non_link_ratios[path]
        for path in blocks_by_path
    }


def _iter_headlined_blocks(blocks: Sequence[Block]) -> Iterator[Block]:
    """Yield each headline and the blocks that follow it in its section."""
    section_end = 0
    for block in blocks:
        section_end = (
            max(section_end, block.section.stop) if block.is_headline else section_end
        )
        if block.number < section_end:
            yield block


def _count_body_chars(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks if not block.is_headline)


def _compute_smoothing_weights(
    blocks: Sequence[Block], headlined_paths: set[int]
) -> dict[tuple[int, int], float]:
    """Compute the weight applied to the neighbor's ratios for each (path, neighbor path) pair.

    Ratios propagate only within a path's own section and to a preceding headlined path, so an
    article body boosts its title, lead, headings and lists, but not an adjacent ad.
    """
    runs = [list(run) for _, run in groupby(blocks, lambda block: block.path)]
    weights: dict[tuple[int, int], float] = defaultdict(float)
    for index, run in enumerate(runs):
        for offset, weight in _KERNEL.items():
            if 0 <= index + offset < len(runs):
                neighbor = runs[index + offset]
                target, source = (
                    (run[-1], neighbor[0]) if offset > 0 else (run[0], neighbor[-1])
                )
                is_related = target.number in source.section or (
                    offset > 0 and target.path in headlined_paths
                )
                if is_related and not target.is_loose:
                    weights[target.path, source.path] = max(
                        weights[target.path, source.path], weight
                    )
    return weights


def _smooth_ratios(
    ratios: dict[int, float], weights: dict[tuple[int, int], float]
) -> dict[int, float]:
    smoothed = dict(ratios)
    for (path, neighbor_path), weight in weights.items():
        smoothed[path] = max(smoothed[path], weight * ratios[neighbor_path])
    return smoothed
