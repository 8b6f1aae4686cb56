"""Secret scanning tests. All credentials are fake and grant no access."""

import hashlib
import random
from dataclasses import replace

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    write_corpus,
)
from tillwise.llm import queries, secret_scan
from tillwise.llm.secret_scan import BASE_RULES, RULES, SecretLedger
from tillwise.sources.storage import PartLog

FRAGMENTS = "token|PassWord|api_key|ſecret|=|:| |'|\n|🌸|AKIA|ABCDEFG|0123abcd|x".split(
    "|"
)


def test_base_rule_spans_match_reference(spark, odd_docs, sample_docs, tmp_path):
    rng = random.Random(11)
    weights = [3, 2, 1, 1, 4, 2, 1, 1, 1, 1, 2, 4, 6, 1]
    docs = [
        (n, "".join(rng.choices(FRAGMENTS, weights, k=20_000 if n == 0 else 60)))
        for n in range(400)
    ]
    docs += odd_docs + sample_docs
    expected = []
    for doc_id, text in docs:
        spans = brute_force.find_basic_secrets(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )

    def filter_base_spans(spans):
        return ",".join(
            span
            for span in spans.split(",")
            if span.split(":")[0] in ("assign", "access", "hex")
        )

    rows = queries.secret_findings(spark, write_corpus(tmp_path, docs)).collect()
    assert_same_rows(
        ((*row[:5], filter_base_spans(row.spans)) for row in rows), expected
    )


def test_detects_additional_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "service_token": "ghp_" + "x" * 24,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "url_password": "://someone:madeup@",
    }
    text = " 茶 ".join(secrets.values())
    (row,) = (
        SecretLedger(spark, str(tmp_path))
        .scan(create_corpus_df(spark, [(1, text)]))
        .collect()
    )
    assert [(kind, text[start:end]) for kind, start, end in row.findings] == list(
        secrets.items()
    )
    assert_extra_columns_preserved([row])
    assert "text" not in row.asDict()


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    leaked_text = "token = madeupmadeupmadeup 0123456789ab"
    clean_text = "token = ''"
    history = [
        ("a.cfg", 1, leaked_text),
        ("b.cfg", 1, leaked_text),
        ("a.cfg", 2, clean_text),
    ]

    def create_versions_df(*extra_rows):
        return spark.createDataFrame(
            [*history, *extra_rows], "path string, commit int, text string"
        )

    def record_and_count_rules(ledger, df):
        return sorted(len(entry.rule_versions) for entry in ledger.record(df).collect())

    ledger = SecretLedger(spark, str(tmp_path))
    assert record_and_count_rules(ledger, create_versions_df()) == [len(RULES)] * 2
    assert (
        record_and_count_rules(
            ledger, create_versions_df(("renamed.cfg", 3, leaked_text))
        )
        == []
    )
    strict_ledger = SecretLedger(
        spark,
        str(tmp_path),
        [BASE_RULES[0], replace(BASE_RULES[2], pattern="[0-9a-f]{12,}")],
    )
    assert record_and_count_rules(
        strict_ledger, create_versions_df(("new.cfg", 3, None))
    ) == [1, 1, 2]

    for current_ledger, kinds in (
        (strict_ledger, ("assign", "hex")),
        (ledger, ("assign",)),
    ):
        actual = [
            (row.path, row.commit, *(f.kind for f in row.findings))
            for row in current_ledger.scan(create_versions_df()).collect()
        ]
        assert_same_rows(
            actual, [("a.cfg", 1, *kinds), ("b.cfg", 1, *kinds), ("a.cfg", 2)]
        )


def test_spans_cover_whole_keys_and_passwords_of_any_length(spark, tmp_path):
    header, footer = (
        f"-----{marker} MADE UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    secrets = [
        (
            "private_key",
            "\n".join(
                [
                    header,
                    "Proc-Type: 4,MADE-UP",
                    "",
                    *["MadeUp+/" * 8] * 20_000,
                    "zz==",
                    footer,
                ]
            ),
        ),
        ("private_key", "\\n".join([header, "MadeUp+/" * 8, "MadeUp+/" * 8])),
        ("url_password", f"://{'someone' * 20}:{'madeup' * 500}@"),
    ]
    docs = [
        (doc_id, f"茶 {secret} and more") for doc_id, (_, secret) in enumerate(secrets)
    ]
    rows = (
        SecretLedger(spark, str(tmp_path))
        .scan(create_corpus_df(spark, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (kind, docs[row.doc_id][1][start:end])
        for row in rows
        for kind, start, end in row.findings
    ] == secrets


def test_rescan_shuffles_only_new_texts_and_compacts_old_parts(
    spark, tmp_path, monkeypatch
):
    shuffled_counts = []

    def deduplicate_spy(texts_df, deduplicate=secret_scan._one_text_per_blob):
        shuffled_counts.append(texts_df.count())
        return deduplicate(texts_df)

    def create_versions_df(n_texts):
        return spark.range(n_texts, numPartitions=2).selectExpr(
            "id", "id || ' token = madeupmadeupmadeup' AS text"
        )

    monkeypatch.setattr(secret_scan, "_one_text_per_blob", deduplicate_spy)
    monkeypatch.setattr(PartLog, "MERGED_AT_ONCE", 2)
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES[:1])
    for n_texts in (50, 50, 53, 54, 55, 56):
        ledger.record(create_versions_df(n_texts))
    assert [
        len(row.findings) for row in ledger.scan(create_versions_df(56)).collect()
    ] == [1] * 56
    assert (
        shuffled_counts == [50, 3, 1, 1, 1] and len(list(tmp_path.glob("part=*"))) == 2
    )
