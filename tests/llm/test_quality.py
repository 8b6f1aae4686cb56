import random
import re

import pyarrow.parquet as pq

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    write_corpus,
    generate_text,
)
from tillwise.llm import queries
from tillwise.llm.quality import QualityRule, drop_low_quality, with_quality


def test_quality_metrics_match_reference(spark, odd_docs, sample_docs, tmp_path):
    rng = random.Random(1)
    repetitive_docs = [(n, " ".join(rng.choices("ab", k=n))) for n in range(70)]
    docs = [*odd_docs, *sample_docs[:300], *repetitive_docs]
    expected = []
    for doc_id, text in docs:
        metrics = brute_force.compute_quality_metrics(text)
        failed = (
            metrics["n_words"] < 20
            or 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"]
        )
        expected.append((doc_id, *metrics.values(), failed))
    rows = queries.quality_rules(spark, write_corpus(tmp_path, docs)).collect()
    assert_same_rows((row[:7] for row in rows), expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_flags_its_violation(spark):
    rng = random.Random(2)

    def generate_lines(template):
        return "\n".join(
            template.format(generate_text(rng, 15, line_words=10**6)) for _ in range(8)
        )

    # Synthetic low-quality texts, each keyed by the only rule it violates.
    texts_by_rule = {
        "length": "the cat sat on the mat",
        "word_length": " ".join(f"{'x' * 20}{n}" for n in range(30)),
        "symbols": generate_lines("| {} | # |"),
        "letters": " ".join(f"the {n}00123456" for n in range(30)),
        "stop_words": " ".join(f"word{n}" for n in range(60)),
        "repeated_words": " ".join([generate_text(rng, 40, line_words=10**6)] * 2),
        "stutter": " ".join(f"{word} " * 4 for word in generate_text(rng, 40).split()),
        "repeated_lines": "\n".join(
            f"{line}\nmenu\nhome" for line in generate_lines("{}").split("\n")
        ),
        "bullet_lines": generate_lines("- {}"),
        "ellipsis_lines": generate_lines("{}..."),
    }
    docs_df = create_corpus_df(
        spark, list(enumerate([*texts_by_rule.values(), generate_lines("{}"), None]))
    )
    violations = [
        row.quality.broken_rules
        for row in with_quality(docs_df).orderBy("doc_id").collect()
    ]
    assert violations == [*([name] for name in texts_by_rule), [], ["length"]]
    passing_rows = drop_low_quality(docs_df).collect()
    assert [row.doc_id for row in passing_rows] == [len(texts_by_rule)]
    assert_extra_columns_preserved(passing_rows)


def test_thresholds_are_inclusive(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (n_symbols, "a " * 10 + "# " * n_symbols + "b " * (90 - n_symbols))
            for n_symbols in (6, 7, 8)
        ],
    )
    rule = QualityRule("exact", "n_symbols", "n_words", low=0.07, high=0.07)
    assert [row.doc_id for row in drop_low_quality(docs_df, [rule]).collect()] == [7]
    assert drop_low_quality(docs_df, []).count() == 3


def test_filter_matches_labels_in_single_pass_without_python_udfs(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    matches = [
        rows_by_id[row["doc_id"]].kept == row["quality"]
        for row in labels
        if rows_by_id[row["doc_id"]].n_words >= 20
    ]
    assert sum(matches) >= 0.99 * len(matches)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Exchange|Python|Arrow|Generate", plan)
        and plan.count("array_remove(split(") == 1
    )
