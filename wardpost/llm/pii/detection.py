"""Detect PII mentions and resolve which ones refer to the same entity.

Person names are detected by a title or a known given name. Each word of the name is then treated as
a separate entity and matched throughout the document, so detecting 'Anna Weber' also matches a
later 'Weber' or 'WEBER'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from wardpost.functions.columns import holds
from wardpost.llm.pii.scripts import FAMILY, FEMALE, MALE, NAME_KINDS, Script

EMAIL = "email"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
IPV4 = "ipv4"
PHONE = "phone"
STREET = "street"
HEX_ADDRESS = "hex_address"
SECRET = "secret"
# PII kinds whose identity does not depend on separators or character grouping.
GROUPED_KINDS = (IBAN, CARD, SSN, PHONE)
# Access key prefixes of some well-known services.
KEY_PREFIX = "AKIA|ASIA|AIza|gh[opsur]_|sk_(?:live|test)_|xox[abp]-"
# North American phone numbers are equivalent with or without the country code.
OPTIONAL_COUNTRY_CODE = r"^\+?1(?=(?:\D*\d){10}$)"

# Uncased scripts have no spaces between words, so only cased letters and digits count as word characters.
_ALPHANUMERIC_CHARS = r"\p{LC}\d"
_START = f"(?<![{_ALPHANUMERIC_CHARS}])"
_END = f"(?![{_ALPHANUMERIC_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{LC}{0,40}+"
# A cheap lookahead that fails on most words, which avoids trying every title and name against them.
_TWO_WORDS = r"(?=\p{LC}++\.?[ -]\p{Lu})"
# English street address suffixes.
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Ln|Road|Rd|Street|St|Terrace"
_SECRET_LABEL = r"""(?i:token|secret|password|passwd|api[_-]?key)["']? {0,3}[:=]"""
_FORMATS = {
    EMAIL: rf"[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}._%+-]{{0,255}}+@(?:[{_ALPHANUMERIC_CHARS}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}",
    IBAN: r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    CARD: r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    SSN: r"\d{3}-\d\d-\d{4}",
    IPV4: rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    PHONE: r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,13}",
    STREET: rf"[1-9]\d{{0,4}}+(?: {_NAME_WORD}){{1,3}} (?:{_STREET_TYPES})",
    HEX_ADDRESS: rf"(?:{_HEX}{{1,4}}+:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}+:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}"
    rf"|{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
    SECRET: rf"(?:{KEY_PREFIX})[\w-]{{16,}}+"
    rf"""|(?=[A-Za-z_+/-]{{0,64}}+\d)(?<={_SECRET_LABEL} {{0,3}}["']?)"""
    r"[\w+/-]{8,}+",
}
_ANY_FORMAT = "|".join(_FORMATS.values())
# Any text that matches a format also matches one of these patterns, each of which starts with one of `_PREFILTER_START_CHARS`.
_PREFILTER_PATTERNS = (
    "@",
    r"\d(?:[ .()-]{0,2}\d){6}",
    r"\d\d ?[A-Z\d]{4} ?\d",
    r"\d(?:\.\d{1,3}){3}",
    rf"\d(?: {_NAME_WORD}){{1,3}} (?:{_STREET_TYPES})",
    rf":{_HEX}{{0,4}}:",
    rf"[:=](?<={_SECRET_LABEL})",
    KEY_PREFIX,
)
_PREFILTER_START_CHARS = "@0123456789:=Agsx"


def may_contain_pii(text: Column, scripts: Sequence[Script]) -> Column:
    """Return a cheap, never-null prefilter that is true for every text in which `find_mentions` finds a mention."""
    name_prefixes = [
        word
        for script in scripts
        for word in " ".join(
            [*script.titles.values(), *script.given_names.values()]
        ).split()
    ]
    name_pattern = rf"(?:{'|'.join(name_prefixes)})\.?[ -]\p{{Lu}}"
    # Java uses a lookup table for Latin-1 characters but checks others sequentially, so cover those with one range.
    initials = (
        "".join(sorted({word[0] for word in name_prefixes if word[0] <= "\xff"}))
        + r"\x{100}-\x{10ffff}"
    )
    return holds(
        text.rlike(
            f"(?=[{_PREFILTER_START_CHARS}{initials}])(?:{'|'.join(_PREFILTER_PATTERNS)}|{_START}{_TWO_WORDS}{name_pattern})"
        )
    )


def find_mentions(texts_df: DataFrame, scripts: Sequence[Script]) -> DataFrame:
    """Return one row per PII mention: `document`, zero-based `position`, `mention`, `kind` and `identity`.

    `texts_df` must have `document` and `text` columns. Mentions of the same entity share a kind and
    identity, regardless of case and separators.
    """
    mention, names = col("mention"), col("names")
    mentions_df = texts_df.withColumn(
        "names", _extract_name_words(col("text"), scripts)
    ).select(
        "document",
        "names",
        posexplode(
            regexp_extract_all("text", build_mention_pattern(names["word"]), 0)
        ).alias("position", "mention"),
    )
    name_kind = get(names, array_position(names["word"], mention).cast("int") - 1)[
        "kind"
    ]
    format_kinds = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _FORMATS.items()
    )
    # Default to SECRET: only secrets are detected by a preceding label, so they may match no format in isolation.
    classified_df = mentions_df.withColumn(
        "kind", coalesce(*format_kinds, name_kind, lit(SECRET))
    ).drop("names")
    return classified_df.withColumn(
        "identity", _normalize_mention(mention, col("kind"), scripts)
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches all mentions in a document, given the words of its person names."""
    alternatives = concat_ws("|", lit(_ANY_FORMAT), array_distinct(name_words))
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def replace_suffix(word: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Replace the suffix of `word` using the first matching (old, new) pair in `replacements`."""
    candidates = (
        when(word.endswith(old), regexp_replace(word, f"{old}$", new))
        for old, new in replacements
    )
    return coalesce(*candidates, word)


def _extract_name_words(text: Column, scripts: Sequence[Script]) -> Column:
    """Return (`word`, `kind`) structs for every word of every person name, in original case and uppercase."""
    title_patterns = {
        kind: "|".join(" ".join(script.titles[kind] for script in scripts).split())
        for kind in NAME_KINDS
    }
    given_names = {
        kind: " ".join(script.given_names[kind] for script in scripts).split()
        for kind in (FEMALE, MALE)
    }
    title_prefix = rf"(?:(?:{'|'.join(title_patterns.values())})\.? ){{1,3}}+"
    any_given_name = "|".join(given_names[FEMALE] + given_names[MALE])
    next_word = f"(?:[ -]{_NAME_WORD})"
    titled_pattern = f"{title_prefix}{_NAME_WORD}{next_word}{{0,3}}"
    untitled_pattern = f"(?:{any_given_name}){next_word}{{1,3}}"
    person_pattern = f"{_START}{_TWO_WORDS}(?:{titled_pattern}|{untitled_pattern})"

    def tokenize_name(name: Column) -> Column:
        words = split(regexp_replace(name, f"^{title_prefix}", ""), "[ -]")

        def build_case_variants(word: Column, position: Column) -> Column:
            is_first_name = (position == 0) & (size(words) > 1)
            kinds_from_title = (
                when(
                    is_first_name & name.rlike(rf"^(?:{title_patterns[kind]})\.? "),
                    kind,
                )
                for kind in given_names
            )
            kinds_from_lookup = (
                when(word.isin(known_names), kind)
                for kind, known_names in given_names.items()
            )
            kind = coalesce(*kinds_from_title, *kinds_from_lookup, lit(FAMILY)).alias(
                "kind"
            )
            return array(
                struct(word.alias("word"), kind),
                struct(upper(word).alias("word"), kind),
            )

        return flatten(transform(words, build_case_variants))

    return flatten(
        transform(
            array_distinct(regexp_extract_all(text, lit(person_pattern), 0)),
            tokenize_name,
        )
    )


def _normalize_mention(
    mention: Column, kind: Column, scripts: Sequence[Script]
) -> Column:
    lowercased = lower(mention)
    feminine_to_masculine = [
        (feminine, masculine)
        for script in scripts
        for masculine, feminine in script.feminine_endings
    ]
    return (
        when(kind == SECRET, mention)
        .when(
            kind == PHONE,
            regexp_replace(mention, rf"{OPTIONAL_COUNTRY_CODE}|[^\d+]", ""),
        )
        .when(kind.isin(*GROUPED_KINDS), regexp_replace(lowercased, "[ -]", ""))
        .when(kind == FAMILY, replace_suffix(lowercased, feminine_to_masculine))
        .otherwise(lowercased)
    )
