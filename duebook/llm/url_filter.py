"""Allow or block URLs by rule, falling back to boosted trees on lexical features.

Feature extraction, training and scoring all run in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm import boosted_trees
from duebook.llm.arrays import split_characters, value_counts, array_sum
from duebook.llm.boosted_trees import BoostingParams, TreeEnsemble
from duebook.operators.skew import join_lookup
from duebook.sources.scratch import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"

# Prior weight, in URLs, for smoothing each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIXES = ("host_suffix", "path_suffix")


class Rule(NamedTuple):
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, such as ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with a materialized statistics table for each suffix type."""

    forest: TreeEnsemble
    suffix_tables: dict[str, DataFrame]
    blocked_share: float


def train(
    labelled_df: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a classifier on ``url`` and the boolean ``blocked`` label, skipping unlabelled rows.

    With no labelled rows the model allows everything.
    """
    train_df = labelled_df.where(F.col("blocked").isNotNull()).select("url", "blocked")
    features_df = materialize(
        _with_url_features(train_df).drop("url", "host", "path"), "url-features"
    )
    blocked_share = (
        features_df.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    )

    def build_suffix_table(suffix: str) -> DataFrame:
        blocked = F.count_if("blocked") + SUFFIX_PRIOR_URLS * blocked_share
        stats_df = features_df.groupBy(suffix).agg(
            F.count("*").alias(f"{suffix}_urls"),
            (blocked / (F.count("*") + SUFFIX_PRIOR_URLS)).alias(
                f"{suffix}_blocked_share"
            ),
        )
        # Drop rare suffixes, whose block rates would leak the labels of their few URLs.
        return materialize(
            stats_df.where(F.col(f"{suffix}_urls") >= SUFFIX_PRIOR_URLS), "suffixes"
        )

    suffix_tables = {suffix: build_suffix_table(suffix) for suffix in _SUFFIXES}
    examples_df = _with_suffix_statistics(features_df, suffix_tables, blocked_share)
    feature_cols = [name for name in examples_df.columns if name != "blocked"]
    ensemble = boosted_trees.fit(examples_df, feature_cols, "blocked", params)
    release_materialized(features_df)
    return UrlModel(ensemble, suffix_tables, blocked_share)


def classify_urls(
    pages_df: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by list order. If no rule matches, ``rule``
    is null and URLs scoring above 0.5 are blocked. Duplicate rows get the same result, and empty
    input gives empty output. Existing columns with these five names are overwritten; all others
    are preserved.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    features_df = _with_url_features(pages_df.select(F.struct("*").alias("row"), "url"))
    scored_df = _with_suffix_statistics(
        features_df, model.suffix_tables, model.blocked_share
    ).select(
        "row",
        "host",
        "path",
        _match_rule(rules),
        model.forest.probability().alias("score"),
    )
    model_verdict = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("rule.name"))
        .withField("block_score", F.col("score"))
        .withField("verdict", F.coalesce("rule.verdict", model_verdict))
    )
    return scored_df.select(row.alias("row")).select("row.*")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's lexical feature expressions by name. All three inputs must be non-null."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, r"[^&]+"),
        "escapes": _count_matches(url, r"%[0-9A-Fa-f]{2}"),
    }


def _with_url_features(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    raw_host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    url_parts = {
        "host": F.translate(raw_host, ascii_uppercase, ascii_lowercase),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }
    suffixes = {
        "host_suffix": F.substring_index(host, ".", -1),
        "path_suffix": F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
    }
    return df.withColumns(url_parts).withColumns(
        lexical_features(url, host, path) | suffixes
    )


def _with_suffix_statistics(
    df: DataFrame, suffix_tables: dict[str, DataFrame], blocked_share: float
) -> DataFrame:
    joined_df = df
    for suffix, stats_df in suffix_tables.items():
        defaults = {f"{suffix}_urls": 0, f"{suffix}_blocked_share": blocked_share}
        joined_df = join_lookup(
            joined_df, stats_df, suffix, keys_from=df, spread_by=["url_entropy"]
        )
        joined_df = joined_df.fillna(defaults)
    return joined_df.drop(*suffix_tables)


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*matches, no_match).alias("rule")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy, in bits per character, from the text's character frequencies."""
    length = F.greatest(F.length(text), F.lit(1))
    weighted_log_sum = array_sum(
        value_counts(split_characters(text)), lambda count: count * F.log2(count)
    )
    return F.log2(length) - weighted_log_sum / length
