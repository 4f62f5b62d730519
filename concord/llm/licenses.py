"""License statements in documents, found with ordered signature rules in plain Spark expressions.

Most documents mention no license: a few general keywords decide that, looked
up as plain text, which costs far less than a pattern that tries them all at
every character. In the others a rule runs only if its own keyword occurs. Rules run in
order of priority, and the text that a rule matches is taken out before the
next one, so a weaker rule cannot report what lies inside a stronger match.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.license_rules import LICENSES

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Phrases that are reported wherever their words follow each other.
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Every base phrase and every name of a license has one of these, or the words of one of the phrases below.
MENTIONS = ["licen", "spdx", "copyleft", "commons", "cc0", "gpl", "cddl", "reserved", "reproduced", "hereby", "redistribution", "wtfpl", "bsd"]
MENTIONED_PHRASES = ["cc by", "public domain", "no attribution"]
#: Stands for text that a rule has claimed; no pattern matches across it.
CLAIMED = " 0claimed0 "


def phrase(words: str) -> str:
    """A pattern of whole words with anything but words between them."""
    return f"(?i)(?<!{WORD})(?:{words.replace(' ', GAP)})(?!{WORD})"


def rules() -> list[tuple[str, str, str, float]]:
    """(label, keyword, pattern, score) in order of priority: identifier tags, then addresses, then names."""
    tags = [(label, "spdx-license-identifier", rf"(?i)spdx-license-identifier:\s*{label.replace('.', '[.]')}(?![0-9a-z])", 1.0) for label in dict.fromkeys(r[0] for r in LICENSES)]
    # An address begins with a fixed part, which is its keyword.
    addresses = [(label, re.split(r"[(\[]", address)[0].replace("\\", ""), f"(?i){address}", 0.95) for label, _, _, address in LICENSES if address]
    names = [(label, keyword, phrase(name.replace(" ?", f"(?:{GAP})?")), 0.6 if label == "reserved" else 0.8) for label, keyword, name, _ in LICENSES]
    return tags + addresses + names


def mention_words() -> list[str]:
    """MENTIONS, and the keywords of the addresses that hold none of them."""
    addresses = {keyword for _, keyword, pattern, score in rules() if score == 0.95 and not any(m in pattern for m in MENTIONS)}
    return MENTIONS + sorted(addresses)


def mentions_license(text: Column, lower: Column) -> Column:
    """True for any text with a base phrase or a match of a rule; `lower` is the text in lower case."""
    words = [F.contains(lower, F.lit(word)) for word in mention_words()]
    # The words of a phrase are looked up before its pattern.
    phrases = [reduce(and_, [F.contains(lower, F.lit(w)) for w in p.split()]) & text.rlike(f"(?i){p.replace(' ', GAP)}") for p in MENTIONED_PHRASES]
    return reduce(or_, words + phrases)


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("long")


def license_scan(docs: DataFrame) -> DataFrame:
    """License statements of every document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    `docs` needs doc_id and text; null counts as empty. Words are runs of ASCII
    letters and digits and of non-ASCII characters; ASCII case never matters.
    n_base counts the places of the base phrases, and first_word and last_word
    are their smallest and largest word positions (null without any). labels
    joins base_labels with those of the rules, sorted; both are empty strings
    if nothing was found. score is that of the strongest statement (0: none):
    1 for an SPDX tag, 0.95 for an address, 0.8 for a name, 0.6 for reserved rights.
    """
    text = F.col("text")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    any_base = "|".join(f"(?:{phrase(words)})" for words in BASE_PHRASES.values())
    docs = docs.select("doc_id", "text", _words(text).alias("n_words"), F.lower("text").alias("plain"))
    docs = docs.select("doc_id", "text", "n_words", mentions_license(text, F.col("plain")).alias("mention"))
    has = F.col("mention") & text.rlike(any_base)
    base = F.filter(F.array(*(F.when(text.rlike(phrase(words)), F.lit(label)) for label, words in BASE_PHRASES.items())), lambda x: x.isNotNull())

    table = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("label", "keyword", "pattern", "score"), rule, strict=True))) for rule in rules()))
    lower = F.col("lower")
    start = F.struct(F.regexp_replace("text", r"\s+", " ").alias("rest"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(
            F.regexp_like(state["rest"], rule["pattern"]),
            F.struct(
                F.regexp_replace(state["rest"], rule["pattern"], F.lit(CLAIMED)).alias("rest"),
                F.array_append(state["labels"], rule["label"]).alias("labels"),
                F.greatest(state["score"], rule["score"]).alias("score"),
            ),
        ).otherwise(state)

    found = docs.select(
        "doc_id",
        "n_words",
        F.when(has, F.regexp_count("text", F.lit(any_base)).cast("long")).otherwise(F.lit(0).cast("long")).alias("n_base"),
        F.when(has, _words(F.split("text", any_base, 2)[0])).alias("first_word"),
        F.when(has, _words(F.regexp_extract("text", f"(?s)^(.*)(?:{any_base})", 1))).alias("last_word"),
        F.when(has, base).otherwise(F.array().cast("array<string>")).alias("base"),
        # Keywords of several words are found however these are parted, addresses as they are written.
        F.when(F.col("mention"), F.lower(F.concat("text", F.lit(" "), F.regexp_replace("text", GAP, " ")))).alias("lower"),
        F.when(F.col("mention"), F.col("text")).alias("text"),
    ).withColumn(
        "rules",
        F.when(F.col("text").isNotNull(), F.aggregate(F.filter(table, lambda rule: F.contains(lower, rule["keyword"])), start, apply)),
    )
    labels = F.array_union("base", F.coalesce("rules.labels", F.array().cast("array<string>")))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.greatest(F.coalesce("rules.score", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.6).otherwise(0.0)).alias("score"),
    )
