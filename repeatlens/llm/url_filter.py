"""Classify URLs with a curated allow/block list, falling back to association rules mined from labelled URLs.

Each URL is represented as a set of tokens, such as ``host:casino`` or ``path:login``. Spark's FP-growth finds the
frequent itemsets for each label. Exact support and confidence are then computed, and weak or redundant rules are pruned
(Liu, Hsu and Ma 1998). The size of the resulting model does not grow with the data. Rules are matched row by row using
an inverted index, without a shuffle.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.support.batches import value_udf
from repeatlens.llm.support.documents import unique_column_name
from repeatlens.operators.bounded import collect_bounded
from repeatlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 500_000
_TOKENS_PER_BLOCK = 4


class ListedRule(NamedTuple):
    """Curated rule matching a lowercase ``host`` or any of its subdomains, together with a ``path`` prefix."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """Association rule matching URLs with all ``tokens``. ``support`` counts the matches labelled with ``verdict``."""

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float


@dataclass(frozen=True)
class MiningSettings:
    """Rule mining thresholds.

    A rule must match at least a ``min_support`` fraction of the URLs labelled with its verdict, and at least
    ``min_count`` of them.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.min_support <= 1
            and 0.5 < self.min_confidence <= 1
            and 1 <= self.max_tokens <= 4
        ):
            raise ValueError(
                "support must be in (0, 1], confidence in (0.5, 1], and a rule 1 to 4 tokens long"
            )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
    default: str = ALLOW,
) -> DataFrame:
    """Apply :func:`with_listed_verdict`, then fill null verdicts from the first matching mined rule or ``default``.

    ``mined_rule`` holds the tokens of the mined rule that was applied, or null if none was. It also overwrites any
    existing column of that name. A null URL has no tokens and gets the default verdict.
    """
    index = RuleIndex([rule.tokens for rule in mined_rules])
    result_col = unique_column_name(pages, "outcome")

    def find_first_match(tokens: list[str] | None) -> tuple[str | None, str]:
        matches = index.fitting(tokens or ())
        return (
            (
                " & ".join(mined_rules[matches[0]].tokens),
                mined_rules[matches[0]].verdict,
            )
            if matches
            else (None, default)
        )

    match_udf = value_udf(find_first_match, "struct<tokens: string, verdict: string>")
    classified_df = with_listed_verdict(pages, listed_rules).withColumn(
        result_col, match_udf(when(isnull("rule"), url_tokens()))
    )
    output_cols = {
        "verdict": coalesce("verdict", col(result_col)["verdict"]),
        "mined_rule": col(result_col)["tokens"],
    }
    return classified_df.withColumns(output_cols).drop(result_col)


def with_listed_verdict(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the longest matching ``rule`` and its ``verdict``, or nulls.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties in rule length are broken by
    list order. Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    host, path, _ = _url_parts()
    parsed_df = pages.withColumns({"host": host, "path": path})
    best_match = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        path_matches = col("path").startswith(rule.path)
        best_match = best_match.when(
            host_matches & path_matches, lit([rule.host + rule.path, rule.verdict])
        )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def url_tokens() -> Column:
    """Extract the distinct lowercase alphanumeric tokens of ``url``, each prefixed with host, path or query."""

    def tokenise_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenise_part, ("host", "path", "query"), _url_parts()))
    )


def host_tokens(words: Iterable[str]) -> list[str]:
    """Convert lowercase words to ``host:`` tokens."""
    return [f"host:{word}" for word in words]


def weak_labels(
    pages: DataFrame, listed_rules: Sequence[ListedRule], abuse_words: Iterable[str]
) -> DataFrame:
    """Return ``url`` and a heuristic ``verdict`` for each row, for rule mining without manually labelled data.

    A host containing any of the lowercase ``abuse_words`` as a whole word is blocked. Other URLs get their listed
    verdict, and the rest, including nulls, are allowed. Mining needs these as negative examples: with only the listed
    URLs, a block on one directory of a site would generalise to its entire top-level domain.
    """
    is_abusive = arrays_overlap(
        url_tokens(), lit(host_tokens(abuse_words)).cast("array<string>")
    )
    verdict = when(is_abusive, BLOCK).otherwise(coalesce("verdict", lit(ALLOW)))
    return with_listed_verdict(pages, listed_rules).select(
        "url", verdict.alias("verdict")
    )


def mine_rules(
    labelled_df: DataFrame,
    settings: MiningSettings = MiningSettings(),
    known_tokens: Iterable[str] = (),
) -> list[MinedRule]:
    """Mine association rules from ``url`` and ``verdict``, ranked by confidence, then support, then fewest tokens.

    A rule is pruned if a rule with a subset of its tokens has the same verdict and at least the same confidence.
    Duplicate rows are counted, and verdicts other than allow or block are ignored. Returns no rules if no rows remain.

    Support is measured per verdict, so class imbalance cannot push a block rule below the threshold. The threshold only
    guards against noise, so each of the ``known_tokens``, which are known to determine a label, needs just one URL.
    """
    valid_df = labelled_df.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = materialize(valid_df.select(url_tokens().alias("tokens"), "verdict"))
    class_counts = examples.groupBy("verdict").count().collect()
    min_counts = {
        verdict: max(settings.min_count, math.ceil(settings.min_support * n))
        for verdict, n in class_counts
    }
    known_itemsets = {(token,) for token in known_tokens}
    frequent_itemsets = (
        _candidate_itemsets(
            examples.filter(col("verdict") == verdict), min_count, settings.max_tokens
        )
        for verdict, min_count in min_counts.items()
    )
    candidates = sorted(known_itemsets.union(*frequent_itemsets))

    match_udf = value_udf(RuleIndex(candidates).fitting, "array<int>")
    matches_df = examples.select(
        explode(match_udf("tokens")).alias("candidate"), "verdict"
    )
    counts_df = matches_df.groupBy("candidate").agg(
        *aliased_columns(urls="count(*)", blocked=f"count_if(verdict = '{BLOCK}')")
    )
    strong_rules = {}
    for idx, n_urls, n_blocked in collect_bounded(
        counts_df, MAX_RULES, "candidate rules"
    ):
        support, verdict = max((n_blocked, BLOCK), (n_urls - n_blocked, ALLOW))
        is_supported = (
            support >= min_counts[verdict] or candidates[idx] in known_itemsets
        )
        if is_supported and support / n_urls >= settings.min_confidence:
            strong_rules[candidates[idx]] = MinedRule(
                candidates[idx], verdict, support, support / n_urls
            )

    def is_redundant(rule: MinedRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        general_rules = filter(None, map(strong_rules.get, subsets))
        return any(
            other.verdict == rule.verdict and other.confidence >= rule.confidence
            for other in general_rules
        )

    non_redundant_rules = (
        rule for rule in strong_rules.values() if not is_redundant(rule)
    )
    return sorted(
        non_redundant_rules,
        key=lambda rule: (
            -rule.confidence,
            -rule.support,
            len(rule.tokens),
            rule.tokens,
        ),
    )


class RuleIndex:
    """Inverted index of rules, with each rule keyed by its least frequent token across all rules."""

    def __init__(self, rules: Sequence[Sequence[str]]):
        token_counts = Counter(chain.from_iterable(rules))
        self._postings = defaultdict(list)
        for rule_idx, tokens in enumerate(rules):
            self._postings[min(tokens, key=token_counts.get)].append(
                (rule_idx, frozenset(tokens))
            )

    def fitting(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the rules whose tokens are a subset of ``tokens``, in ascending order."""
        token_set = set(tokens)
        candidates = (
            posting for token in token_set for posting in self._postings.get(token, ())
        )
        return sorted(
            rule_idx for rule_idx, rule_tokens in candidates if rule_tokens <= token_set
        )


def _candidate_itemsets(
    examples: DataFrame, min_count: int, max_tokens: int
) -> list[tuple[str, ...]]:
    """Return a superset of the itemsets of up to ``max_tokens`` tokens found in at least ``min_count`` examples."""
    counts_df = (
        examples.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequent_tokens = collect_bounded(
        counts_df.filter(col("count") >= min_count), MAX_RULES, "frequent URL tokens"
    )
    if not frequent_tokens:
        return []
    to_baskets = partial(
        _split_into_baskets,
        common=frozenset(row["token"] for row in frequent_tokens),
        max_tokens=max_tokens,
    )
    baskets_df = materialize(
        examples.select(
            explode(value_udf(to_baskets, "array<array<string>>")("tokens")).alias(
                "items"
            )
        )
    )
    itemsets_df = (
        FPGrowth(minSupport=(min_count - 0.5) / baskets_df.count())
        .fit(baskets_df)
        .freqItemsets
    )
    candidates_df = itemsets_df.filter(F.size("items") <= max_tokens).select(
        array_sort("items")
    )
    return sorted(
        tuple(row[0])
        for row in collect_bounded(
            candidates_df, MAX_RULES, "candidate rules; raise min_support"
        )
    )


def _split_into_baskets(
    tokens: list[str], common: frozenset[str], max_tokens: int
) -> list[list[str]]:
    """Split a URL's frequent tokens into baskets small enough for FP-growth to enumerate all their subsets.

    Most URLs fit in one basket. Longer ones are split into blocks, and each combination of ``max_tokens`` blocks forms
    a basket, so every itemset that could become a rule still appears in at least one basket.
    """
    blocks = list(batched(sorted(common.intersection(tokens)), _TOKENS_PER_BLOCK))
    return [
        list(chain(*block_subset))
        for block_subset in combinations(blocks, min(max_tokens, len(blocks)))
    ]


def _url_parts() -> tuple[Column, Column, Column]:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query
