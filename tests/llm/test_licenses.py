import re

from concord.llm.license_rules import LICENSES
from concord.llm.licenses import license_scan, rules

SCHEMA = "doc_id long, text string, labels string, rules string"
PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}


def base(text):
    """The base columns, word by word."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


TEXTS = [
    None, "", "   ", "CC-BY", "cc by cc by", "accc by", "cc byé", "cc\nby éa cc_by.", "General  Public\tLICENSE v3, all rights-reserved",
    "All Rights Reserved. " * 3000, "all rights", "© cc by", "x " * 50000 + "cc by", "K cc bY \U0001f600cc by", "ccby", "cc 'by'",
    "_CC BY_", "photo_cc_by_4.0.jpg", "cc_by", "all_rights_reserved",
]


def test_base_phrases(spark, data_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    got = license_scan(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_stronger_rules_hide_what_lies_inside(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",  # the base phrase stays
        "SPDX-License-Identifier: MIT": "mit",
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
        "Mozilla Public License 1.1 and Mozilla Public License": "mpl",
        "released under CC0": "cc0-1.0",
        "the license of the apache web server": "",
        "a submitted transmission": "",
    }
    frame = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(cases)], SCHEMA)
    got = {list(cases)[r.doc_id]: r.labels for r in license_scan(frame).collect()}
    assert got == cases


def example(pattern):
    """A text that a rule's pattern matches: first alternatives, optional parts included."""
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", pattern)
    return re.sub(r"\\(.)", r"\1", re.sub(r"(.)\?", r"\1", re.sub(r"\[(.)[^]]*\][*+]?", r"\1", pattern)))


def test_every_rule_finds_its_example(spark):
    """A name or an address alone is enough, also when a name is wrapped or written with underscores."""
    cases = [(label, example(name).replace(" ", gap)) for label, _, name, _ in LICENSES for gap in (" ", "\n", "_", " \n * ")]
    cases += [(label, f"see {example(address)}") for label, _, _, address in LICENSES if address]
    frame = spark.createDataFrame([(i, text, "", "") for i, (_, text) in enumerate(cases)], SCHEMA)
    got = {r.doc_id: r.labels.split(",") for r in license_scan(frame).collect()}
    assert [case for i, case in enumerate(cases) if case[0] not in got[i]] == []


def test_rules_are_many_and_valid():
    assert len(rules()) > 200
    assert all(keyword == keyword.lower() and keyword for _, keyword, _, _ in rules())


def test_empty_table(spark):
    assert license_scan(spark.createDataFrame([], SCHEMA)).collect() == []


def test_unmentioned_texts_skip_the_patterns(spark):
    """Keywords are looked up as plain text: until one is found, only the words are counted with a pattern."""
    plan = license_scan(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    mention = next(line for line in plan.splitlines() if "AS mention#" in line)
    assert "Contains(" in mention and "reserved" in mention and "RLIKE (?i)licen" not in mention


def test_mentions_in_any_case_and_parting(spark):
    """Made-up texts: each is found although its keywords are written oddly, and near misses are not."""
    cases = {
        "CC\n--\nBY": "cc-by",
        "into THE Public  (Domain)": "public-domain",
        "MIT_No.Attribution": "mit-0",
        "HTTPS://CURL.SE/docs/COPYRIGHT.html": "curl",
        "See Mozilla.ORG/MPL for terms \u212a\u0130": "mpl",
        "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "gpl-2.0",
        "\u0130\u212a All rights\treserved": "reserved",
        "copyright 2020, docs across php and the sun": "",
        "a success by accident in a public park of the domain, no such attribution": "",
    }
    frame = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(cases)], SCHEMA)
    got = {list(cases)[r.doc_id]: r.labels for r in license_scan(frame).collect()}
    assert got == cases
