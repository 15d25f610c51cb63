"""Extract the main text of web pages using tag path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's text blocks share a few tag paths, which are rich in text and punctuation both in total and per block.
Boilerplate such as menus and notices is not. Block statistics are therefore aggregated per path, smoothed with those
of neighboring paths to boost the article's headings and lists, and combined into a single ratio. Paths whose ratio is
close enough to the page maximum are classified as content.

Python only parses the HTML. Everything else runs as per-row Spark expressions, so there is no shuffle.
"""

from collections.abc import Callable
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadwright.functions.expressions import let
from loadwright.llm.corpus import validate_range
from loadwright.llm.tag_paths import extract_regions

# Clause and sentence delimiters in Latin, East Asian, Arabic and Indic scripts.
PUNCTUATION = "[.,;:!?…。，、；：！？،؛؟।]"

_PATH_TYPE = pa.struct(
    {
        "is_furniture": pa.bool_(),
        "is_landmark": pa.bool_(),
        "is_headline": pa.bool_(),
        "kin": pa.list_(pa.struct({"region": pa.int32(), "weight": pa.float64()})),
        "nodes": pa.list_(
            pa.struct(
                {"position": pa.int32(), "text": pa.string(), "link_chars": pa.int32()}
            )
        ),
    }
)
_REGIONS_TYPE = pa.list_(pa.list_(_PATH_TYPE))
_SUM_FIELDS = ("chars", "marks", "blocks")


class PathRatioSettings(NamedTuple):
    """Settings for scoring tag paths and classifying them as content.

    A path is content if its ratio is at least ``threshold`` times the page maximum, which is floored at 1 (the ratio of
    a single letter). ``smoothing`` is the weight given to neighboring regions in a path's statistics.

    The other settings multiply a path's ratio based on markup hints: ``landmark`` inside an article or main section,
    ``headline`` next to the headline, and ``furniture`` inside boilerplate such as menus, ads and comments. With all
    three set to 1, scoring uses only text and punctuation.
    """

    threshold: float = 0.5
    smoothing: float = 0.75
    landmark: float = 4.0
    headline: float = 2.0
    furniture: float = 0.0005


def extract_main_text(
    pages: DataFrame, settings: PathRatioSettings = PathRatioSettings()
) -> DataFrame:
    """Add ``text``, the main content of each page's ``html``, as blocks in document order separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles, controls and hidden
    elements are ignored. Markup may be unbalanced, truncated or arbitrarily nested, and long pages are parsed in full.
    The threshold is inclusive. A null or empty page, or one without an article, produces an empty string. Rows are
    processed independently, including duplicates. Other columns pass through without being inspected, except that an
    existing ``text`` column is replaced. Empty input produces an empty result.
    """
    validate_range("threshold", settings.threshold, 0, 1)
    validate_range("smoothing", settings.smoothing, 0, 1)
    regions = F.arrow_udf(_parse_pages, from_arrow_type(_REGIONS_TYPE))(
        F.col("html").cast("binary")
    )
    region_stats = F.transform(
        regions,
        lambda paths: let(F.transform(paths, _aggregate_path), _aggregate_region),
    )
    scored = let(
        region_stats,
        lambda page: F.transform(
            F.flatten(page["paths"]), lambda path: _score_path(path, page, settings)
        ),
    )
    return pages.drop("text").withColumn(
        "text", let(scored, lambda paths: _select_content(paths, settings.threshold))
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed = (
        extract_regions((page.as_py() or b"").decode(errors="replace"))
        for page in pages
    )
    return pa.concat_arrays(
        [
            pa.array([], _REGIONS_TYPE),
            *(pa.array(batch, _REGIONS_TYPE) for batch in batched(parsed, 64)),
        ]
    )


def _array_sum(values: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value_fn(value))


def _aggregate_path(path: Column) -> Column:
    """Aggregate a path's block statistics. Link text is excluded from ``chars``."""
    nodes = path["nodes"]
    return F.struct(
        path.alias("markup"),
        _array_sum(
            nodes, lambda node: F.length(node["text"]) - node["link_chars"]
        ).alias("chars"),
        _array_sum(
            nodes, lambda node: F.regexp_count(node["text"], F.lit(PUNCTUATION))
        ).alias("marks"),
        _array_sum(nodes, lambda node: node["link_chars"]).alias("link_chars"),
        F.size(nodes).alias("blocks"),
    )


def _aggregate_region(paths: Column) -> Column:
    sums = [
        _array_sum(paths[name], lambda value: value).alias(name) for name in _SUM_FIELDS
    ]
    return F.struct(
        *sums,
        F.array_max(paths["markup"]["is_headline"]).alias("has_headline"),
        paths.alias("paths")
    )


def _score_path(path: Column, regions: Column, settings: PathRatioSettings) -> Column:
    """Score a path by its highest smoothed ratio across neighboring regions, with a penalty if it is mostly links."""
    markup = path["markup"]

    def multiplier_if(condition: Column, value: float) -> Column:
        return F.when(condition, value).otherwise(1.0)

    def compute_smoothed_ratio(neighbor: Column) -> Column:
        region = regions[neighbor["region"]]
        alpha = settings.smoothing
        sums = [
            (1 - alpha) * path[name] + alpha * neighbor["weight"] * region[name]
            for name in _SUM_FIELDS
        ]
        return _combine_features(*sums) * multiplier_if(
            region["has_headline"], settings.headline
        )

    link_penalty = F.least(
        2 * path["chars"] / (path["chars"] + path["link_chars"]), F.lit(1.0)
    )
    prior = multiplier_if(markup["is_furniture"], settings.furniture) * multiplier_if(
        markup["is_landmark"], settings.landmark
    )
    ratio = (
        F.array_max(F.transform(markup["kin"], compute_smoothed_ratio))
        * link_penalty
        * prior
    )
    return F.struct(ratio.alias("ratio"), markup["nodes"].alias("nodes"))


def _combine_features(
    char_count: Column, punctuation_count: Column, block_count: Column
) -> Column:
    """Return the geometric mean of the total and per-block character and punctuation counts.

    The end of each block counts as one punctuation mark.
    """
    return F.sqrt(char_count * (punctuation_count + block_count) / block_count)


def _select_content(paths: Column, threshold: float) -> Column:
    min_ratio = threshold * F.greatest(F.array_max(paths["ratio"]), F.lit(1.0))
    content = let(
        min_ratio, lambda cutoff: F.filter(paths, lambda path: path["ratio"] >= cutoff)
    )
    return F.array_join(F.sort_array(F.flatten(content["nodes"]))["text"], "\n\n")
