"""URL classification by allow and block rules, falling back to gradient-boosted trees.

The model uses only lexical features and suffix statistics, so a page can be classified before
it is fetched. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from wardpost.functions.columns import nested_literal
from wardpost.llm.frames import stage
from wardpost.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
# Keywords common in the hostnames of advertising, adult, gambling and pharmacy spam sites.
SEED_WORDS = tuple(
    "ads adserver adult bets betting casino escort pills poker porn spam viagra xxx".split()
)

# The host's last label and the path's file extension.
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")
# Pseudocount for smoothing each suffix's block rate toward a prior of 0.5.
_SMOOTHING_URLS = 10
_SEED = 7


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Per-suffix statistics and the fitted GBT model. `trees` is None if no URL was labelled."""

    suffixes: DataFrame
    trees: GBTClassificationModel | None


def extract_host(url: Column) -> Column:
    """Extract the text after the first '://' up to '/', '?' or '#', with A-Z lowercased. Empty without a '://'."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to '?' or '#'. Empty without a '://'."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule as a struct, or null if none matches. Block rules win ties."""
    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule_array = nested_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches(rule: Column) -> Column:
        return concat(lit("."), host).endswith(
            concat(lit("."), rule["host"])
        ) & path.startswith(rule["path"])

    return get(F.filter(rule_array, matches), 0)


def label_by_seed_words(
    pages: DataFrame, words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a `url` is `blocked` if its host contains one of `words`.

    Only whole words count, so 'bets' matches 'top-bets.com' but not 'alphabets.com'. The words are not
    features, so the model learns what else such URLs have in common. URLs without a host get a null label.
    """
    host = extract_host(col("url"))
    has_word = arrays_overlap(
        split(host, r"\P{L}+"), nested_literal(list(words), "array<string>")
    )
    return pages.select("url", when(host != "", has_word).alias("blocked"))


def fit_url_model(
    urls: DataFrame, sample_rows: int = 50_000, trees: int = 12, max_depth: int = 4
) -> UrlModel:
    """Fit a model on rows of `url` and a boolean `blocked` label, which is null where unknown.

    Suffix statistics cover all rows. The trees are fitted to at most `sample_rows` distinct labelled
    URLs, sampled by hash.
    """
    urls = urls.select("url", "blocked")
    block_rate = (count_if("blocked") + _SMOOTHING_URLS / 2) / (
        count("blocked") + _SMOOTHING_URLS
    )
    suffix_stats = (
        _with_url_parts(urls)
        .select("blocked", explode(array(*_SUFFIX_COLUMNS)).alias("suffix"))
        .groupBy("suffix")
        .agg(array(log1p(count("*")), block_rate).alias("statistics"))
    )
    suffix_stats = stage(suffix_stats, "url-suffixes")

    labelled = urls.filter(col("blocked").isNotNull()).distinct()
    sample = labelled.orderBy(xxhash64("url"), "url", "blocked").limit(sample_rows)
    train_df = stage(
        _with_features(_with_url_parts(sample), suffix_stats).select(
            "features", "blocked"
        ),
        "url-examples",
    )
    if train_df.isEmpty():
        return UrlModel(suffix_stats, None)
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=_SEED,
    )
    return UrlModel(
        suffix_stats,
        classifier.fit(train_df.withColumn("label", col("blocked").cast("double"))),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, `rule`, `verdict` and `block_score`.

    A matching rule determines the verdict. Otherwise, URLs scoring at least `threshold` are blocked. A
    model without trees scores 0. A URL that is null or has no '://' has an empty host and path
    and matches no rule. Rows with null or duplicate ids are classified independently, and other
    columns are ignored.
    """
    parsed = _with_url_parts(pages.select("page_id", "url"))
    if model.trees is None:
        scored = parsed.withColumn("block_score", lit(0.0))
    else:
        scored = model.trees.transform(_with_features(parsed, model.suffixes))
        scored = scored.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )
    predicted = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn(
        "fitting", longest_matching_rule(col("host"), col("path"), rules)
    ).select(
        "page_id",
        "host",
        "path",
        concat("fitting.host", "fitting.path").alias("rule"),
        coalesce("fitting.verdict", predicted).alias("verdict"),
        "block_score",
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Compute numeric features from the URL string, which must not be null."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, r"%\p{XDigit}{2}"),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(
        probabilities, lit(0.0), lambda acc, p: acc - zeroifnull(p * log2(p))
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    return urls.withColumns(
        {"url": url, "host": extract_host(url), "path": extract_path(url)}
    ).withColumns(
        {
            "host_suffix": concat(
                lit("."), substring_index(substring_index("host", ".", -1), ":", 1)
            ),
            "path_suffix": concat(
                lit("/"), lower(regexp_extract("path", r"\.(\w{1,8})\z", 1))
            ),
        }
    )


def _with_features(parsed: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    lexical = lexical_features(col("url"), col("host"), col("path"))
    feature_arrays = [array(*(feature.cast("double") for feature in lexical.values()))]
    for suffix in _SUFFIX_COLUMNS:
        parsed = lookup_join(
            parsed,
            suffix_stats.toDF(suffix, f"{suffix}_statistics"),
            [suffix],
            "left",
            spread_by=parsed.columns,
        )
        feature_arrays.append(
            coalesce(f"{suffix}_statistics", array(lit(0.0), lit(0.5)))
        )
    return parsed.withColumn("features", array_to_vector(concat(*feature_arrays)))
