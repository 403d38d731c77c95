"""All credentials in these tests are fake (hashes of small integers) and grant no access."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import secret_scan
from tallyhouse.llm.forest import Forest
from tallyhouse.runtime import materialize
from tests.llm.support import make_documents, make_text
from tests.support import get_final_plan, rows, table, values

DICTIONARY = ["red", "green", "blue", "river", "stone", "window", "garden", "yellow"]


def make_fake_secret(seed: int) -> str:
    return hashlib.sha1(str(seed).encode()).hexdigest()[: 24 + seed % 17]


def make_line(seed: int) -> str:
    """Return a line with a secret for every third seed, otherwise a commit hash or an identifier."""
    identifier = "".join(random.Random(seed).choices(DICTIONARY, k=6))
    variants = (
        f'token = "{make_fake_secret(seed)}"',
        f"commit: {make_fake_secret(seed)}",
        f"token = {identifier}",
    )
    return (
        f"{make_text(seed % 5, seed)} {variants[seed % 3]} {make_text(seed % 4, -seed)}"
    )


def make_source_documents(texts):
    return make_documents(texts).withColumn("source", lit(None).cast("string"))


@pytest.fixture(scope="module")
def model():
    candidates_df = secret_scan.extract_candidates(
        make_source_documents({doc_id: make_line(doc_id) for doc_id in range(240)})
    )
    labelled_df = candidates_df.withColumn("is_secret", col("doc_id") % 3 == 0)
    return secret_scan.fit_secret_model(labelled_df, DICTIONARY, trees=9)


def test_candidates_include_offset_and_context():
    text = "é\x01 db://me:pw@host pass: 'hunter!2' http://a.example/b incomprehensibilities"
    text += " aB" + "c" * 14
    candidates = rows(
        secret_scan.extract_candidates(make_source_documents({1: text})),
        "start",
        "value",
        "before",
        "after",
    )
    assert [row[1] for row in candidates] == ["pw", "hunter!2", "aB" + "c" * 14]
    for start, value, before, after in candidates:
        sanitized = text.replace("\x01", " ")
        assert before == sanitized[:start][-48:] and sanitized[start:].startswith(
            value + after
        )


def test_filters_false_positives_in_unseen_documents_without_python_udfs(model):
    secrets_df = secret_scan.find_secrets(
        make_source_documents({n: make_line(n) for n in range(300, 420)}), model
    )
    assert "Python" not in get_final_plan(secrets_df)
    assert values(secrets_df, "doc_id") == list(range(300, 420, 3))


def test_scans_and_redacts_edge_case_rows(model):
    secret = f'token = "{make_fake_secret(1)}"'
    filler = make_text(100_000, 1)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, secret),
        (3, secret),
        (4, f"{filler} {secret} {secret}"),
    ]
    docs = make_source_documents([*edge_cases, (None, secret)])
    secrets_df = materialize(secret_scan.find_secrets(docs, model))
    assert values(secrets_df, "doc_id") == [3, 4, 4, None]
    redacted_df = secret_scan.redact(docs.dropna(subset="doc_id"), secrets_df)
    expected = [
        (doc_id, text and text.replace(make_fake_secret(1), "[SECRET]"))
        for doc_id, text in edge_cases
    ]
    assert rows(redacted_df, "doc_id", "text") == expected
    assert rows(secret_scan.find_secrets(make_source_documents([]), model)) == []


def test_dictionary_alone_separates_identifiers_from_secrets():
    def make_finding(seed: int) -> tuple:
        value = "".join(random.Random(seed // 2).choices(DICTIONARY, k=4))
        return None, None, value[::-1] if seed % 2 else value, None, seed % 2 == 1

    schema = "path string, before string, value string, after string, is_secret boolean"
    train_df, holdout_df = (
        table(schema, *map(make_finding, range(n, n + 80))) for n in (0, 100)
    )
    scored_df = secret_scan.score_findings(
        holdout_df, secret_scan.fit_secret_model(train_df, DICTIONARY)
    )
    (_, max_identifier_score), (_, min_secret_score) = rows(
        scored_df, "is_secret", "score"
    )[39:41]
    assert max_identifier_score < min_secret_score


def test_dictionary_contains_most_frequent_words():
    docs = make_documents(
        {1: "red blue red an extraordinary", 2: "blue red sky", 3: None}
    )
    assert secret_scan.build_dictionary(docs, size=2) == ["red", "blue"]


def test_forest_predictions_match_training_labels():
    grid = [(x, y, float(x > 3 and y < 6)) for x in range(10) for y in range(10)] * 3
    train_df = table("x double, y double, label double", *grid)
    forest = Forest.fit(train_df, ["x", "y"], "label", trees=5, depth=6)
    assert train_df.where((forest.vote() > 0.5) != (col("label") == 1)).isEmpty()
