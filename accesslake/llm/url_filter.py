"""Allow or block pages by URL using explicit rules, falling back to learned path templates.

Everything is plain Spark SQL. Pages are pre-aggregated by host and path shape before any shuffle,
and the page rows are joined only once, to the decision for their group. Rules are matched by
joining on parent domains and path prefixes, so a host may have any number of them.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    ifnull,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from accesslake.llm.url_templates import (
    TemplateTree,
    TreeSettings,
    build_template_tree,
    normalize_path_segments,
)
from accesslake.operators.joins import lookup_join
from accesslake.sources.storage import checkpoint_dataframe

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Extract the ASCII-lowercased host (from the first `://` to `/`, `?` or `#`) and the path.

    Both are empty for a URL that is null or has no `://`.
    """
    host, path = (
        ifnull(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    return [_lowercase_host(host).alias("host"), path.alias("path")]


def learn_url_templates(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Build the template tree from rows of `url` and `is_bad` (null if unlabelled)."""
    return build_template_tree(
        examples.select(*parse_host_and_path("url"), "is_bad"), settings
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    tree: TemplateTree,
    max_purity: float = 0.7,
    min_labelled: int = 3,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity per page (page_id, url).

    A rule (verdict, host, path) matches by path prefix on its host and all subdomains. The longest
    rule takes precedence, with ties going to the longer host and then to `block`. If no rule
    matches, a page is blocked when its template has at least `min_labelled` labels and a smoothed
    bad rate of at least `max_purity`. All other pages are allowed, including those on unseen hosts.

    A null URL yields an empty host and path. Rules with a null host, or a verdict other than
    `allow` or `block`, are ignored, and a null rule path matches every path. Duplicate rules have
    no extra effect; duplicate pages and null ids pass through. Other columns are ignored.
    """
    rules = rules.filter(
        col("verdict").isin("allow", "block") & col("host").isNotNull()
    ).select(
        _lowercase_host("host").alias("domain"),
        ifnull("path", lit("")).alias("path"),
        "verdict",
    )
    max_host_labels, max_path_length = rules.agg(
        F.max(_count_host_labels("domain")), F.max(length("path"))
    ).first()
    # `head` is the path truncated to the longest rule path, which is enough to match any rule.
    join_keys = ["host", "head", "shape"]
    parsed_pages = pages.select("page_id", *parse_host_and_path("url")).withColumns(
        {
            "head": left("path", lit(max_path_length or 0)),
            "shape": normalize_path_segments(col("path"), tree.max_depth),
        }
    )
    distinct_keys = checkpoint_dataframe(parsed_pages.select(*join_keys).distinct())
    rule_matches = checkpoint_dataframe(
        _find_best_matching_rules(
            distinct_keys.drop("shape").distinct(), rules, max_host_labels or 1
        )
    )
    decisions = checkpoint_dataframe(
        lookup_join(tree.route(distinct_keys), rule_matches, ["host", "head"], "left")
    )

    is_rejected = (col("labelled") >= min_labelled) & (col("purity") >= max_purity)
    template_verdict = when(is_rejected, "block").otherwise("allow")
    return lookup_join(parsed_pages, decisions, join_keys).select(
        "page_id",
        "host",
        "path",
        "rule",
        ifnull("verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _lowercase_host(host: Column | str) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: str) -> Column:
    return size(split(host, r"\."))


def _find_best_matching_rules(
    url_prefixes: DataFrame, rules: DataFrame, max_host_labels: int
) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each matched (host, head) pair.

    Each pair is looked up once per parent domain and distinct rule path length in that domain.
    """
    label_counts = sequence(
        lit(1), least(_count_host_labels("host"), lit(max_host_labels))
    )
    domains = url_prefixes.withColumn("labels", explode(label_counts)).select(
        "host", "head", expr("substring_index(host, '.', -labels)").alias("domain")
    )
    path_lengths = rules.select("domain", length("path").alias("length")).distinct()
    candidate_prefixes = (
        lookup_join(domains, path_lengths, ["domain"])
        .filter(col("length") <= length("head"))
        .withColumn("path", left("head", "length"))
    )
    rule = concat("domain", "path")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    return (
        lookup_join(candidate_prefixes, rules, ["domain", "path"])
        .groupBy("host", "head")
        .agg(F.max(precedence).alias("best"))
        .select("host", "head", "best.rule", "best.verdict")
    )
