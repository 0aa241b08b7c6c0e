"""Learn a tree of path templates for each host, with the rate of bad pages per template.

Variable segments, such as numbers and hexadecimal ids, are first replaced with placeholders, and
pages are counted per host and resulting shape. The tree is then built level by level from those
counts. Under each node, rare segments and those with a bad rate similar to their siblings' merge
into the wildcard `*`. Significantly different segments merge only with siblings that deviate in
the same direction and fall in the same rate band.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    greatest,
    ifnull,
    lit,
    regexp_replace,
    repeat,
    signum,
    size,
    split,
    sqrt,
    try_divide,
    when,
)

from accesslake.operators.joins import lookup_join
from accesslake.sources.storage import checkpoint_dataframe

_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{8,}+(?![0-9a-z])"
)
_NODE_KEYS = ["host", "template"]
_RATE_BANDS = 5


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building a template tree.

    The tree has at most `max_depth` levels, and the last holds the remainder of the path. To stay
    out of the wildcard, a segment needs at least `min_pages` pages and a bad rate at least `min_z`
    standard errors from its siblings'. Template rates are smoothed towards the host rate, and host
    rates towards the corpus rate, using `smoothing` as the pseudocount.
    """

    max_depth: int = 6
    min_pages: int = 5
    min_z: float = 3.0
    smoothing: float = 4.0


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree of URL path templates.

    `levels` holds the named branches at each depth: host, parent template, segment and branch.
    `templates` has host, template, pages, labelled, bad and `purity` (the smoothed bad rate).
    """

    max_depth: int
    levels: list[DataFrame]
    templates: DataFrame

    def route(self, shapes: DataFrame) -> DataFrame:
        """Add `template`, `labelled` and `purity` to each host and shape, including unseen ones."""
        routed = shapes.withColumn("template", lit(""))
        for depth, branches in enumerate(self.levels):
            routed = _extend_templates(routed, depth, branches)
        wildcard_suffix = repeat(lit("/*"), size("shape") - len(self.levels))
        routed = routed.withColumn("template", concat("template", wildcard_suffix))
        return lookup_join(
            routed, self.templates.drop("pages", "bad"), _NODE_KEYS, "left"
        )


def normalize_path_segments(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing hexadecimal ids with `{id}` and numbers with `{n}`."""
    normalized = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return split(btrim(normalized, lit("/")), "/+", max_depth)


def build_template_tree(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Build a template tree from all rows of host, path and `is_bad` (null if unlabelled)."""
    shape = normalize_path_segments(col("path"), settings.max_depth)
    shapes = checkpoint_dataframe(
        examples.groupBy("host", shape.alias("shape"), lit("").alias("template")).agg(
            count("*").alias("pages"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
    )
    depth, _, labelled, bad = shapes.agg(
        F.max(size("shape")), *_sum_page_counts()
    ).first()
    levels = []
    for level in range(depth or 0):
        levels.append(
            checkpoint_dataframe(_find_named_branches(shapes, level, settings))
        )
        shapes = checkpoint_dataframe(_extend_templates(shapes, level, levels[-1]))

    def smooth_rate(prior: Column) -> Column:
        weight = settings.smoothing
        return try_divide(col("bad") + weight * prior, col("labelled") + weight)

    corpus_rate = lit(((bad or 0) + 1) / ((labelled or 0) + 2))
    host_priors = (
        shapes.groupBy("host")
        .agg(*_sum_page_counts())
        .select("host", smooth_rate(corpus_rate).alias("prior"))
    )
    templates = lookup_join(
        shapes.groupBy(*_NODE_KEYS).agg(*_sum_page_counts()), host_priors, ["host"]
    )
    templates = templates.withColumn("purity", smooth_rate(col("prior"))).drop("prior")
    return TemplateTree(settings.max_depth, levels, checkpoint_dataframe(templates))


def _sum_page_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("pages", "labelled", "bad")]


def _find_named_branches(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Return the non-wildcard segments at `depth` and the branch assigned to each."""
    at_depth = shapes.withColumn("segment", get("shape", depth)).dropna(
        subset="segment"
    )
    child_counts = at_depth.groupBy(*_NODE_KEYS, "segment").agg(*_sum_page_counts())
    parent_counts = at_depth.groupBy(*_NODE_KEYS).agg(*_sum_page_counts("all_"))

    labelled, bad = col("labelled"), col("bad")
    all_labelled = col("all_labelled")
    all_bad = col("all_bad")
    rate = try_divide(bad, labelled)
    pooled_rate = try_divide(all_bad, all_labelled)
    sibling_labelled = all_labelled - labelled
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(try_divide(all_labelled, labelled), sibling_labelled)
    )
    z_score = try_divide(
        rate - try_divide(all_bad - bad, sibling_labelled), sqrt(variance)
    )
    band = signum(z_score) * greatest(ceil(rate * _RATE_BANDS), lit(1))
    significant_segments = checkpoint_dataframe(
        lookup_join(
            child_counts.filter(col("pages") >= settings.min_pages),
            parent_counts,
            _NODE_KEYS,
        )
        .filter(F.abs(z_score) >= settings.min_z)
        .select(*_NODE_KEYS, "segment", band.alias("band"))
    )
    first_segment = F.min("segment")
    extra_count = count("*") - 1
    branch_name = when(extra_count == 0, first_segment).otherwise(
        format_string("{%s and %d more}", first_segment, extra_count)
    )
    branches = significant_segments.groupBy(*_NODE_KEYS, "band").agg(
        branch_name.alias("branch")
    )
    return lookup_join(significant_segments, branches, [*_NODE_KEYS, "band"]).drop(
        "band"
    )


def _extend_templates(shapes: DataFrame, depth: int, branches: DataFrame) -> DataFrame:
    """Extend each shape's template with the branch matching its segment at `depth`."""
    with_segment = shapes.withColumn("segment", get("shape", depth))
    branch = when(col("segment").isNotNull(), ifnull("branch", lit("*")))
    return (
        lookup_join(with_segment, branches, [*_NODE_KEYS, "segment"], "left")
        .withColumn("template", concat_ws("/", "template", branch))
        .drop("segment", "branch")
    )
