"""Classify URLs using explicit rules and per-host trees of path templates learned from labelled URLs.

Only built-in DataFrame functions are used. To tolerate heavy skew towards one host, URLs are pre-aggregated by path
shape before any shuffle, window partitions are bounded in size, and adaptive query execution can split every join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlift.llm.texts import lower_ascii, sanitize_text
from recordlift.operators.keyed import join_lookup
from recordlift.storage import materialize, scratch_scope

WILDCARD = "*"

# Patterns and placeholders for segment parts whose format marks them as variable: UUIDs, long hex ids and numbers.
VARIABLE_PARTS = (
    (r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b[0-9a-f]{16,}+\b", "{id}"),
    (r"[0-9]+", "{n}"),
)

_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_NODE_KEYS = ("host", "template")


class UrlRule(NamedTuple):
    """Rule that applies ``verdict`` ("allow" or "block") to the ``path`` prefix on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Hyperparameters for building and scoring templates.

    A segment with fewer than ``min_urls`` URLs under its parent is treated as variable and becomes a wildcard. Sibling
    branches are binned by unwanted rate in ``share_bins`` steps and merged unless their rates differ by
    ``significance`` standard errors. Segments beyond ``depth`` are collapsed into the last level.

    A template's purity is its unwanted rate, smoothed with a pseudo-count of ``prior_urls`` towards the rate for the
    rest of its host. That rate is smoothed towards ``prior_share`` in the same way. A template is rejected if its
    purity is at least ``reject_purity``, so a few labels cannot block it unless its host has a high unwanted rate.
    """

    min_urls: int = 5
    significance: float = 2.5
    share_bins: int = 10
    depth: int = 6
    prior_urls: float = 2.0
    prior_share: float = 0.5
    reject_purity: float = 0.8


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path. Both are empty if the URL is null or
    has no ``://``."""
    host, path = (
        F.regexp_extract(sanitize_text(url), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def classify_urls(
    pages: DataFrame,
    unwanted: Column,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "page_id",
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked. ``unwanted`` is its label: true, false, or null if unknown.

    Returns the id, ``host``, ``path``, the longest matching ``rule`` (the first on ties, null if none match), the
    ``verdict``, and the row's ``template`` and ``purity``. Rules take precedence; other rows are blocked if their
    template is rejected. Null or malformed URLs get an empty host and path. Duplicate rows are each counted and
    returned.
    """
    host, path = parse_host_and_path("url")
    columns = {
        "id": F.col(id_column),
        "host": host,
        "path": path,
        "unwanted": unwanted.cast("boolean"),
    }
    urls = pages.select([column.alias(name) for name, column in columns.items()])
    urls = materialize(urls.withColumn("shape", _normalize_path(F.col("path"))), "urls")
    with scratch_scope(pages.sparkSession, keep_last=True):
        templates = materialize(build_templates(urls, config), "templates")
    scored = join_lookup(urls, templates, ["host", "shape"]).withColumn(
        "fitting", _match_longest_rule(rules)
    )
    template_verdict = F.when(
        F.col("purity") >= config.reject_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fitting.verdict", template_verdict).alias("verdict")
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fitting.rule",
        verdict,
        "template",
        "purity",
    )


def build_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute ``template`` and ``purity`` per ``host`` and ``shape``. ``urls`` must also have an ``unwanted`` column.

    The trees for all hosts are built together, one level at a time. Merged branches pool their subtrees, so data that
    is too sparse in each branch can still distinguish segments at the next level.
    """
    counts = [F.count("*"), F.count("unwanted"), F.count_if("unwanted")]
    shapes = urls.groupBy("host", "shape").agg(
        *[count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)]
    )
    segments = F.split("shape", "/", config.depth + 1)
    shapes = materialize(shapes.withColumn("template", F.lit("")), "shapes")
    for level in range(1, shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        level_df = shapes.withColumn("segment", F.get(segments, level))
        joined = join_lookup(
            level_df,
            _assign_branches(level_df.where("segment IS NOT NULL"), config),
            [*_NODE_KEYS, "segment"],
        )
        template_segment = F.when(
            F.isnotnull("segment"), F.coalesce("branch", F.lit(WILDCARD))
        )
        extended = joined.withColumn(
            "template", F.concat_ws("/", "template", template_segment)
        )
        shapes = materialize(extended.select(shapes.columns), "level")
    return join_lookup(
        shapes.drop(*_COUNT_COLUMNS), _compute_purities(shapes, config), _NODE_KEYS
    )


def _compute_purities(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    def smooth_rate(unwanted_expr: str, labelled_expr: str, prior: Column) -> Column:
        return (F.expr(unwanted_expr) + config.prior_urls * prior) / (
            F.expr(labelled_expr) + config.prior_urls
        )

    templates = shapes.groupBy(*_NODE_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    hosts = shapes.groupBy("host").agg(
        *[F.sum(name).alias(f"host_{name}") for name in _COUNT_COLUMNS]
    )
    host_prior = smooth_rate(
        "host_unwanted - unwanted",
        "host_labelled - labelled",
        F.lit(config.prior_share),
    )
    purity = smooth_rate("unwanted", "labelled", host_prior)
    return join_lookup(templates, hosts, ["host"]).select(
        *_NODE_KEYS, purity.alias("purity")
    )


def _assign_branches(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign each frequent ``segment`` under a node to a ``branch``, such as ``news``, ``{news+2}`` or the wildcard.

    To avoid pairwise comparisons, siblings are binned by unwanted rate, and adjacent bins are merged unless a
    two-proportion z-test finds a significant difference. Unlabelled segments are left unmerged.
    """
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    segments = shapes.groupBy(*_NODE_KEYS, "segment").agg(*sums)
    segment_or_wildcard = F.when(
        F.col("urls") >= config.min_urls, F.col("segment")
    ).otherwise(WILDCARD)
    children = segments.groupBy(*_NODE_KEYS, segment_or_wildcard.alias("segment")).agg(
        *sums
    )
    children = children.withColumn(
        "bin",
        F.round(F.try_divide("unwanted", "labelled") * config.share_bins).cast("int"),
    )

    wildcard_first = F.struct(
        (F.col("segment") != WILDCARD).alias("literal"), "segment"
    )
    bins = children.where("bin IS NOT NULL").groupBy(*_NODE_KEYS, "bin")
    bins = bins.agg(
        *sums, F.min(wildcard_first).alias("first"), F.count("*").alias("members")
    )
    bin_window = Window.partitionBy(*_NODE_KEYS).orderBy("bin")
    labelled = F.col("labelled")
    unwanted = F.col("unwanted")
    prev_labelled = F.lag(labelled).over(bin_window)
    prev_unwanted = F.lag(unwanted).over(bin_window)
    pooled_rate = (unwanted + prev_unwanted) / (labelled + prev_labelled)
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / prev_labelled)
    )
    rate_diff = unwanted / labelled - prev_unwanted / prev_labelled
    tested_bins = bins.withColumn(
        "differs", rate_diff > config.significance * std_error
    )
    runs = tested_bins.withColumn("run", F.count_if("differs").over(bin_window))

    run_window = Window.partitionBy(*_NODE_KEYS, "run")
    first = F.min("first").over(run_window)
    num_others = F.sum("members").over(run_window) - 1
    merged_name = F.when(
        first["literal"] & (num_others > 0),
        F.format_string("{%s+%d}", first["segment"], num_others),
    )
    bin_branches = runs.select(
        *_NODE_KEYS, "bin", merged_name.otherwise(first["segment"]).alias("branch")
    )
    branch = F.coalesce("branch", "segment").alias("branch")
    return join_lookup(children, bin_branches, [*_NODE_KEYS, "bin"]).select(
        *_NODE_KEYS, "segment", branch
    )


def _normalize_path(path: Column) -> Column:
    for pattern, placeholder in VARIABLE_PARTS:
        path = F.regexp_replace(path, pattern, placeholder)
    return F.rtrim(path, F.lit("/"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is 'allow' or 'block', not '{rule.verdict}'"
            )
        is_match = (
            (host == rule.host.lower()) | host.endswith(f".{rule.host.lower()}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(F.when(is_match, result))
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )
