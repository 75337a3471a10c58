"""URL filtering with manual site rules, falling back to association rules mined from labels.

Each URL is split into tokens such as ``host:pills`` or ``path:buy``. FP-growth finds frequent
itemsets among blocked examples. Itemsets that meet the confidence threshold become association
rules, and an inverted index maps a URL's tokens to a small set of candidate rules.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.llm.rows import pack, unpack_with_results
from rackpulse.llm.tables import read_table
from rackpulse.llm.text import ascii_lower, null_to_empty
from rackpulse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_RULES_SCHEMA = "tokens array<string>, support long, confidence double"


@dataclass(frozen=True)
class SiteRule:
    """A manual allow or block rule for a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, verdict: str, site: str) -> SiteRule:
        """Parse a host and optional path, lowercasing ASCII letters in the host as for URLs."""
        host, slash, path = site.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TokenRule:
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching examples that were blocked, and ``confidence`` is their
    fraction of all matching examples.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def url_tokens(url: Column | str) -> Column:
    """Return distinct tokens prefixed with host, path or query, with numbers normalized to 0."""

    def tokenize_part(prefix: str, group: int) -> Column:
        part = F.regexp_replace(
            ascii_lower(_extract_url_part(url, group)), "[0-9]+", "0"
        )
        tokens = F.regexp_extract_all(part, F.lit(_TOKEN_PATTERN), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.6,
    max_rule_tokens: int = 3,
    basket_tokens: int = 12,
) -> list[TokenRule]:
    """Mine blocking rules from ``url`` and boolean ``blocked`` columns, highest confidence first.

    A rule must match at least a ``min_support`` fraction of the blocked examples, and at least
    ``min_count`` of them. It is dropped as redundant if a proper subset of its tokens is a rule.

    FP-growth enumerates every subset of a basket, so it only runs on URLs with at most
    ``basket_tokens`` frequent tokens. Longer baskets are mined level-wise instead. Support and
    confidence are always computed over all examples, so this setting does not affect the result.

    Unlabelled rows are ignored, duplicate rows are each counted, and empty input yields no rules.
    """
    labelled = examples.filter("blocked IS NOT NULL").select(
        F.monotonically_increasing_id().alias("basket"),
        url_tokens("url").alias("tokens"),
        "blocked",
    )
    baskets = materialize(labelled, "baskets")
    blocked_count = baskets.filter("blocked").count()
    min_support_count = max(min_count, math.ceil(min_support * blocked_count), 1)
    if blocked_count < min_support_count:
        return []

    blocked = _prune_baskets(
        baskets.filter("blocked"),
        _find_frequent_tokens(baskets.filter("blocked"), min_support_count),
    )
    blocked = materialize(blocked, "blocked-baskets")
    is_long = F.size("tokens") > basket_tokens
    candidates = _evaluate_itemsets(
        _mine_frequent_itemsets(
            blocked.filter(~is_long), min_support_count, max_rule_tokens
        ),
        baskets,
    )
    if not blocked.filter(is_long).isEmpty():
        pruned = _prune_baskets(
            baskets, _find_frequent_tokens(blocked.filter(is_long), 1)
        )
        candidates += _mine_rules_levelwise(
            pruned, min_support_count, min_confidence, max_rule_tokens
        )
    rules = {
        rule.tokens: rule for rule in candidates if rule.confidence >= min_confidence
    }

    def is_redundant(tokens: tuple[str, ...]) -> bool:
        subsets = (
            subset
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
        return any(subset in rules for subset in subsets)

    return _sort_by_confidence(
        rule for rule in rules.values() if not is_redundant(rule.tokens)
    )


def save_rules(spark: SparkSession, rules: Sequence[TokenRule], path: str) -> None:
    """Write a new Parquet table with one row per rule."""
    spark.createDataFrame(map(astuple, rules), _RULES_SCHEMA).coalesce(1).write.parquet(
        path
    )


def load_rules(spark: SparkSession, path: str) -> list[TokenRule]:
    """Load rules in the format written by :func:`save_rules`, highest confidence first."""
    rows = spark.read.parquet(path).select("tokens", "support", "confidence").collect()
    return _sort_by_confidence(
        TokenRule(tuple(tokens), *stats) for tokens, *stats in rows
    )


def judge_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Add the ``host``, ``path``, matching rules and ``verdict`` for each ``url``.

    ``rule`` names the longest matching site rule, with ties broken by list order, and determines
    the verdict. ``mined_rule`` holds the tokens of the first matching mined rule, which blocks the
    URL if no site rule matches. All other URLs are allowed. A URL that is null or lacks ``://`` has
    an empty host and path and no tokens. Rows are evaluated independently with no length limit, so
    duplicates are preserved and empty input yields empty output. Output columns overwrite existing
    columns of the same name.
    """
    host = ascii_lower(_extract_url_part("url", 1))
    path = _extract_url_part("url", 2)
    parsed = pack(pages, host=host, path=path, tokens=url_tokens("url"))
    site_matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    )
    itemsets = [rule.tokens for rule in token_rules]
    first_match = F.array_min(_matching_itemset_ids(itemsets))
    matched = parsed.withColumns(
        {
            "written": F.coalesce(*site_matches, F.lit(None).cast("array<string>")),
            "mined_rule": F.get(
                _typed_literal(itemsets, "array<array<string>>"), first_match
            ),
        }
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    classified = matched.withColumns(
        {
            "rule": F.col("written")[0],
            "verdict": F.coalesce(F.col("written")[1], mined_verdict),
        }
    )
    return unpack_with_results(
        classified, "host", "path", "rule", "verdict", "mined_rule"
    )


def _sort_by_confidence(rules: Iterable[TokenRule]) -> list[TokenRule]:
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)


def _find_frequent_tokens(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return each ``token`` that occurs in at least ``min_support_count`` baskets."""
    counts = baskets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    return materialize(
        counts.filter(F.col("count") >= min_support_count).select("token"),
        "frequent-tokens",
    )


def _prune_baskets(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Filter each basket to the tokens in ``vocabulary``, sort them and drop empty baskets."""
    exploded = baskets.select("basket", "blocked", F.explode("tokens").alias("token"))
    grouped = exploded.join(vocabulary, "token").groupBy("basket", "blocked")
    return grouped.agg(F.sort_array(F.collect_list("token")).alias("tokens"))


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support_count: int, max_tokens: int
) -> list[tuple[str, ...]]:
    """Mine frequent itemsets with FP-growth.

    For any input, their number is bounded by the subsets per basket divided by the minimum support.
    """
    basket_count = baskets.count()
    if basket_count < min_support_count:
        return []
    fp_growth = FPGrowth(
        itemsCol="tokens", minSupport=(min_support_count - 0.5) / basket_count
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(F.size("items") <= max_tokens)
    return sorted(tuple(sorted(row["items"])) for row in itemsets.collect())


def _evaluate_itemsets(
    itemsets: Sequence[tuple[str, ...]], baskets: DataFrame
) -> list[TokenRule]:
    matches = baskets.select(
        F.explode(_matching_itemset_ids(itemsets)).alias("number"), "blocked"
    )
    rows = _aggregate_support_confidence(
        matches.withColumn("count", F.lit(1)), "number"
    ).collect()
    return [TokenRule(itemsets[itemset_id], *stats) for itemset_id, *stats in rows]


def _mine_rules_levelwise(
    baskets: DataFrame, min_support_count: int, min_confidence: float, max_tokens: int
) -> list[TokenRule]:
    """Mine rules by extending frequent itemsets below ``min_confidence`` one token at a time."""
    basket_counts = materialize(
        baskets.groupBy("tokens", "blocked").count(), "distinct-baskets"
    )
    prefixes = basket_counts.withColumn("items", F.array().cast("array<string>"))
    extensions = F.filter(
        "tokens", lambda token: F.forall("items", lambda item: item < token)
    )
    is_confident = F.col("confidence") >= min_confidence
    rules = []
    for _ in range(max_tokens):
        candidates = prefixes.withColumn("token", F.explode(extensions))
        candidates = candidates.withColumn(
            "items", F.array_append("items", F.col("token"))
        )
        frequent = materialize(
            _aggregate_support_confidence(candidates, "items").filter(
                F.col("support") >= min_support_count
            ),
            "itemsets",
        )
        confident_rows = frequent.filter(is_confident).collect()
        rules += [TokenRule(tuple(items), *stats) for items, *stats in confident_rows]
        prefixes = candidates.join(
            frequent.filter(~is_confident).select("items"), "items"
        )
    return rules


def _aggregate_support_confidence(occurrences: DataFrame, key: str) -> DataFrame:
    support = F.sum(F.when(F.col("blocked"), F.col("count")).otherwise(0))
    confidence = support / F.sum("count")
    return occurrences.groupBy(key).agg(
        support.alias("support"), confidence.alias("confidence")
    )


def _matching_itemset_ids(itemsets: Sequence[tuple[str, ...]]) -> Column:
    """Return the ids of itemsets contained in ``tokens``. Each is indexed by its rarest token."""
    token_counts = Counter(token for tokens in itemsets for token in tokens)
    postings = defaultdict(list)
    for itemset_id, tokens in enumerate(itemsets):
        postings[min(tokens, key=token_counts.get)].append(
            {"number": itemset_id, "tokens": tokens}
        )
    index = _typed_literal(
        postings, "map<string,array<struct<number:int,tokens:array<string>>>>"
    )
    candidates = F.transform("tokens", lambda token: F.try_element_at(index, token))
    return F.filter(
        F.flatten(F.array_compact(candidates)),
        lambda rule: F.forall(
            rule["tokens"], lambda token: F.array_contains("tokens", token)
        ),
    )["number"]


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Build training examples, marking a URL as blocked if its document is low quality or toxic.

    The join key ``doc_id`` is the first number in the URL path.
    """
    should_block = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.max(should_block).alias("blocked"))
    doc_id = F.regexp_extract(_extract_url_part("url", 2), "[0-9]+", 0).try_cast("long")
    urls = pages.select("url", doc_id.alias("doc_id"))
    return urls.join(materialize(doc_labels, "labels"), "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page using the site rules and rules mined from document labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(
        labelled_urls(pages, read_table(spark, data_dir, "labels"))
    )
    classified = judge_urls(pages, SITE_RULES, mined_rules).drop("url")
    return classified.withColumn("mined_rule", F.array_join("mined_rule", " "))
