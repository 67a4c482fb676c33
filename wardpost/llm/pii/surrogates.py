"""Generate a unique surrogate of the same kind for each PII entity, derived from a secret key."""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    floor,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    log,
    lower,
    lpad,
    min_by,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardpost.functions.columns import nested_literal
from wardpost.llm.frames import stage
from wardpost.llm.pii import detection
from wardpost.llm.pii.scripts import FAMILY, NAME_KINDS, Script

_DIGITS, _HEX_LETTERS = "0123456789", "abcdef"
_FIRST_OFFERS, _LATER_OFFERS = 3, 16
# Attempt limits for using a listed given name, preserving octet widths, and preserving the original length.
_LISTED_NAME_ATTEMPTS = 8
_SAME_WIDTH_ATTEMPTS = 16
_SAME_LENGTH_ATTEMPTS = 48
_ATTEMPTS_PER_LENGTH = 8


def assign_surrogates(
    entities: DataFrame, key: bytes, scripts: Sequence[Script]
) -> DataFrame:
    """Assign each distinct (`kind`, `identity`) a unique `surrogate` that matches no real identity.

    Each round generates several keyed candidates per entity. Collisions on an unused candidate are
    resolved by lowest attempt number, and each entity gets its earliest remaining candidate.
    Unassigned entities are retried. Later candidates grow longer, so the loop terminates even if
    a format's values are exhausted.
    """
    pending = stage(entities.select("kind", "identity").distinct(), "entities")
    reserved = pending.select(lower("identity").alias("surrogate"))
    assigned_dfs, attempts = [], range(_FIRST_OFFERS)
    while True:
        assignments = (
            _generate_candidates(pending, attempts, key, scripts)
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", "kind", "identity")).alias("offer"))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("offer.kind", "offer.identity")
            .agg(min_by("surrogate", "offer.attempt").alias("surrogate"))
        )
        round_result = stage(
            pending.join(assignments, ["kind", "identity"], "left"), "surrogates"
        )
        assigned_dfs.append(round_result.filter(col("surrogate").isNotNull()))
        pending = round_result.filter(col("surrogate").isNull()).drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved = reserved.unionByName(assigned_dfs[-1].select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + _LATER_OFFERS)


def format_surrogate(
    mention: Column,
    kind: Column,
    identity: Column,
    surrogate: Column,
    scripts: Sequence[Script],
) -> Column:
    """Format a surrogate to match the separators, case and gendered form of a mention."""
    country_code = when(
        kind == detection.PHONE,
        regexp_extract(mention, detection.OPTIONAL_COUNTRY_CODE, 0),
    )
    separators = split(
        substr(mention, zeroifnull(length(country_code)) + 1), r"[A-Z\d+]"
    )
    grouped = concat_ws(
        "", country_code, interleave(separators, split(upper(surrogate), ""))
    )

    is_feminine = (kind == FAMILY) & (lower(mention) != identity)
    feminine_endings = [pair for script in scripts for pair in script.feminine_endings]
    name = when(
        is_feminine, detection.replace_suffix(surrogate, feminine_endings)
    ).otherwise(surrogate)

    def match_case(original: Column, char: Column) -> Column:
        return when(original != lower(original), upper(char)).otherwise(char)

    return (
        when(kind.isin(*detection.GROUPED_KINDS), grouped)
        .when(kind == detection.STREET, initcap(surrogate))
        .when(
            kind.isin(*NAME_KINDS),
            when(mention == upper(mention), upper(name)).otherwise(initcap(name)),
        )
        .otherwise(
            array_join(
                zip_with(split(mention, ""), split(surrogate, ""), match_case), ""
            )
        )
    )


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two arrays into a string."""
    return array_join(
        zip_with(separators, values, lambda sep, value: concat_ws("", sep, value)), ""
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )

    def hash_with_pad(pad: int, content: Column) -> Column:
        return unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), content), 256)
        )

    return hash_with_pad(0x5C, hash_with_pad(0x36, message.cast("binary")))


def _generate_candidates(
    entities: DataFrame, attempts: range, key: bytes, scripts: Sequence[Script]
) -> DataFrame:
    """Generate a candidate `surrogate` per entity and `attempt`. The helpers below read the columns added here."""
    kind = col("kind")
    identity = col("identity")
    attempt = col("attempt")
    pad_count = greatest(
        floor((attempt - _SAME_LENGTH_ATTEMPTS) / _ATTEMPTS_PER_LENGTH) + 1, lit(0)
    ).cast("int")
    template = (
        when(kind == detection.EMAIL, concat(repeat(lit("a"), pad_count), identity))
        .when(kind == detection.STREET, concat(repeat(lit("0"), pad_count), identity))
        .when(kind == detection.IPV4, concat(identity, repeat(lit(".0"), pad_count)))
        .otherwise(concat(lower(identity), repeat(lit("0"), pad_count)))
    )
    seeded = entities.withColumn("attempt", explode(lit(list(attempts)))).withColumns(
        {
            "seed": hmac_sha256(key, concat_ws(":", kind, attempt, identity)),
            "template": template,
        }
    )
    scrambled = seeded.withColumn("scrambled", _scramble_template(scripts))
    return scrambled.select(
        kind, identity, attempt, _generate_surrogate(scripts).alias("surrogate")
    )


def _generate_surrogate(scripts: Sequence[Script]) -> Column:
    kind = col("kind")
    template = col("template")
    scrambled = col("scrambled")

    def with_prefix(prefix: Column) -> Column:
        return concat(prefix, substr(scrambled, length(prefix) + 1))

    def restore_suffix(text: Column, separator: str) -> Column:
        return concat(
            regexp_replace(text, f"[^{separator}]+$", ""),
            substring_index(template, separator, -1),
        )

    surrogate_by_kind = {
        detection.EMAIL: restore_suffix(scrambled, "."),
        detection.STREET: restore_suffix(
            with_prefix((_keyed_random_int("house", 9) + 1).cast("string")), " "
        ),
        detection.IPV4: _generate_ip_address(),
        detection.CARD: _with_luhn_remainder(
            with_prefix(left(template, lit(1))), _luhn_sum(col("identity"))
        ),
        detection.IBAN: _with_iban_check_digits(
            left(template, lit(2)), substr(scrambled, lit(5))
        ),
        detection.SSN: with_prefix((_keyed_random_int("area", 7) + 1).cast("string")),
        detection.PHONE: when(
            template.startswith("+"),
            with_prefix(regexp_extract(template, r"^\+([17]|\d\d)", 0)),
        ).otherwise(
            overlay(
                with_prefix(_random_leading_digit("area")),
                _random_leading_digit("exchange"),
                4,
            )
        ),
        detection.SECRET: with_prefix(
            lower(regexp_extract("identity", f"^(?:{detection.KEY_PREFIX})", 0))
        ),
        detection.HEX_ADDRESS: scrambled,
    }
    names = (
        when(template.rlike(rf"^\p{{Is{script.name}}}"), _generate_name(script))
        for script in scripts[1:]
    )
    return coalesce(
        *(
            when(kind == pii_kind, value)
            for pii_kind, value in surrogate_by_kind.items()
        ),
        *names,
        _generate_name(scripts[0]),
    )


def _keyed_random_int(salt: Column | str, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`) that is unpredictable without the key."""
    return pmod(xxhash64("seed", lit(salt)), lit(upper_bound)).cast("int")


def _random_letter(salt: Column, alphabet: str) -> Column:
    return substring(lit(alphabet), _keyed_random_int(salt, len(alphabet)) + 1, 1)


def _random_leading_digit(salt: str) -> Column:
    """Return a digit from 2 to 9, the valid first digits of North American area codes and exchanges."""
    return (_keyed_random_int(salt, 8) + 2).cast("string")


def _scramble_template(scripts: Sequence[Script]) -> Column:
    """Replace each digit, hex letter, vowel and consonant in the template with a random one of the same class."""
    is_hexadecimal = col("template").rlike(r"^[\da-f:-]+$")

    def scramble_hex_char(char: Column, position: Column) -> Column:
        branches = (
            when(lit(alphabet).contains(char), _random_letter(position, alphabet))
            for alphabet in (_DIGITS, _HEX_LETTERS)
        )
        return coalesce(*branches, char)

    def scramble_char(char: Column, position: Column) -> Column:
        rules = [
            (char.rlike(r"\d"), _DIGITS),
            *((lit(script.vowels).contains(char), script.vowels) for script in scripts),
        ]
        rules += [
            (char.rlike(rf"\p{{Is{script.name}}}"), script.consonants)
            for script in scripts[1:]
        ]
        rules += [(char.rlike(r"\p{L}"), scripts[0].consonants)]
        return coalesce(
            *(
                when(condition, _random_letter(position, alphabet))
                for condition, alphabet in rules
            ),
            char,
        )

    chars = split("template", "")
    replaced = when(is_hexadecimal, transform(chars, scramble_hex_char)).otherwise(
        transform(chars, scramble_char)
    )
    return array_join(replaced, "")


def _generate_name(script: Script) -> Column:
    """Pick a listed given name of the same gender, or build a name from random syllables and the kind's suffix."""
    kind, attempt = col("kind"), col("attempt")
    names_by_kind = {
        name_kind: names.lower().split()
        for name_kind, names in script.given_names.items()
    }
    choices = try_element_at(
        nested_literal(names_by_kind, "map<string,array<string>>"), kind
    )

    def random_syllable(index: Column) -> Column:
        return concat(
            _random_letter(index, script.consonants),
            _random_letter(-index, script.vowels),
        )

    syllables = transform(
        sequence(lit(1), (2 + log(3.0, attempt + 1)).cast("int")), random_syllable
    )
    synthetic_name = concat(
        array_join(syllables, ""),
        nested_literal(script.endings, "map<string,string>")[kind],
    )
    use_listed_name = (kind != FAMILY) & (attempt < _LISTED_NAME_ATTEMPTS)
    return when(
        use_listed_name, get(choices, _keyed_random_int("name", size(choices)))
    ).otherwise(synthetic_name)


def _generate_ip_address() -> Column:
    def random_octet(original: Column, position: Column) -> Column:
        # Addresses with a first octet of 224 or above are not host addresses.
        max_octet = when(position == 0, 223).otherwise(254)
        return (
            when(
                col("attempt") >= _SAME_WIDTH_ATTEMPTS,
                1 + _keyed_random_int(position, max_octet),
            )
            .when(length(original) == 1, 1 + _keyed_random_int(position, 9))
            .when(length(original) == 2, 10 + _keyed_random_int(position, 90))
            .otherwise(100 + _keyed_random_int(position, max_octet - 99))
        )

    return array_join(
        transform(split("template", r"\."), random_octet).cast("array<string>"), "."
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = split(reverse(number), "").cast("array<int>")
    return aggregate(
        transform(digits, weight_digit), lit(0), lambda total, value: total + value
    )


def _with_luhn_remainder(number: Column, target_sum: Column) -> Column:
    """Set the check digit so that the number passes or fails the Luhn check just as the original does."""
    payload = left(number, length(number) - 1)
    return concat(
        payload,
        pmod(target_sum - _luhn_sum(concat(payload, lit("0"))), lit(10)).cast("string"),
    )


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), mod97_step
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
