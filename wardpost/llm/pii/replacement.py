"""Pseudonymize documents by replacing each PII mention with its entity's surrogate."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    conv,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from wardpost.llm.frames import document_key, get_unique_column_name, stage, text_bytes
from wardpost.llm.pii.detection import (
    find_mentions,
    may_contain_pii,
    build_mention_pattern,
)
from wardpost.llm.pii.scripts import NAME_KINDS, SCRIPTS, Script
from wardpost.llm.pii.surrogates import assign_surrogates, interleave, format_surrogate
from wardpost.operators.joins import lookup_join

KEY_SETTING = "spark.wardpost.surrogateSecret"


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    scripts: Sequence[Script] = SCRIPTS,
    report: str | None = None,
) -> DataFrame:
    """Replace PII in the `text` column with surrogates, preserving all rows and columns.

    Covers person names in the given `scripts`, street, e-mail, IP and MAC addresses, phone, card
    and social security numbers, IBANs and access keys. Entities map one-to-one to surrogates across
    all documents. A surrogate preserves the gender, script and format of each mention.
    The result is deterministic for a given key and input. The key is visible in query plans.

    If `report` is set, a column of that name lists the `kind` and `surrogate` of each replacement.

    Texts without a mention are unchanged, including null and empty ones. Rows with null or
    duplicate ids are all retained, and each is rewritten based on its own text.

    A prefilter limits full detection and shuffling to texts that may contain PII. As a result,
    `documents` is read three times and should be a plain scan.
    """
    is_candidate = may_contain_pii(col("text"), scripts)
    candidates = documents.filter(is_candidate)
    mentions = stage(
        find_mentions(
            candidates.select(document_key().alias("document"), "text"), scripts
        ),
        "mentions",
    )
    surrogates = assign_surrogates(mentions, key, scripts)
    formatted_surrogate = format_surrogate(
        *map(col, ("mention", "kind", "identity", "surrogate")), scripts
    )

    doc_key_col = get_unique_column_name(documents, "document")
    mentions_col = get_unique_column_name(documents, "found")
    replacements = (
        lookup_join(
            mentions,
            surrogates,
            ["kind", "identity"],
            "inner",
            spread_by=["document", "position"],
        )
        .withColumn("surrogate", formatted_surrogate)
        .groupBy(col("document").alias(doc_key_col))
        .agg(
            sort_array(
                collect_set(struct("position", "mention", "kind", "surrogate"))
            ).alias(mentions_col)
        )
    )
    name_words = F.filter(
        mentions_col, lambda mention: mention["kind"].isin(*NAME_KINDS)
    )["mention"]
    rewritten_text = interleave(
        split("text", build_mention_pattern(name_words)), col(mentions_col)["surrogate"]
    )
    updates = {
        "text": when(col(mentions_col).isNull(), col("text")).otherwise(rewritten_text)
    }
    if report:
        report_entries = transform(
            mentions_col, lambda mention: mention.dropFields("position", "mention")
        )
        updates[report] = coalesce(report_entries, array())

    # Spark only splits a skewed join partition if the other side is materialized rather than freshly aggregated.
    joined = candidates.withColumn(doc_key_col, document_key()).join(
        stage(replacements, "replacements"), doc_key_col, "left"
    )
    all_rows = joined.drop(doc_key_col).union(
        documents.filter(~is_candidate).withColumn(mentions_col, lit(None))
    )
    return all_rows.withColumns(updates).drop(*{mentions_col} - updates.keys())


def get_surrogate_key(documents: DataFrame) -> bytes:
    """Return the key from the session's `KEY_SETTING`, falling back to a digest of all texts.

    The fallback can only be computed with access to the texts. Configure a key to get the same
    surrogates across corpora, or if the corpus could be guessed.
    """
    if configured_key := documents.sparkSession.conf.get(KEY_SETTING, None):
        return configured_key.encode()
    digests = documents.select(sha2(text_bytes(), 256).alias("digest"))
    sums = (
        F.sum(conv(substring("digest", 1 + 16 * part, 16), 16, 10).cast("decimal(28)"))
        for part in range(4)
    )
    return hashlib.sha256(
        " ".join(map(str, digests.agg(*sums).first())).encode()
    ).digest()
