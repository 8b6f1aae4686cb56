from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    write_corpus,
)
from tests.support import list_staged_tables
from tillwise.session import stage


def test_each_stage_processes_previous_stage_output(spark, odd_docs, sample_docs):
    docs = odd_docs + [(10_000 + doc_id, text) for doc_id, text in sample_docs[:200]]
    reflowed = [
        (20_000 + n, " ".join(brute_force.words(text)))
        for n, (_, text) in enumerate(sample_docs[:20])
    ]
    df = create_corpus_df(
        spark,
        [
            (*doc, [None, "a", "b", "c"][len(doc[1] or "") % 4])
            for doc in docs + reflowed
        ],
    )
    input_dtypes, results = df.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = stage(transform(spark, df, "unused"))
        results.append(df.collect())
    filtered, line_deduped, doc_deduped, mixed = (
        [(row.doc_id, row.text) for row in rows] for rows in results[:4]
    )

    assert 200 < len(filtered) < len(docs) and all(
        len(brute_force.words(text)) >= 20 for _, text in filtered
    )
    cleaned = brute_force.without_similar_lines(filtered, 0.8)
    assert_same_rows(
        line_deduped,
        [(doc[0], cleaned[doc]) for doc in filtered if brute_force.words(cleaned[doc])],
    )
    assert all(row.n_chars == len(row.text) for row in results[1])
    representative_ids = {
        class_id for _, class_id, _ in brute_force.cluster_near_duplicates(line_deduped)
    }
    assert_same_rows(
        doc_deduped, {doc for doc in line_deduped if doc[0] in representative_ids}
    )
    assert len(doc_deduped) < len({text for _, text in line_deduped})
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    assert_extra_columns_preserved(results[3])
    assert_same_rows(
        ((segment.doc_id,) for segment in results[4] if segment.start == 0),
        (doc[:1] for doc in mixed),
    )


def test_every_stage_handles_null_and_duplicate_rows(spark):
    docs_df = create_corpus_df(
        spark,
        [(None, None, None), (None, None, None), (1, "", "a"), (1, "some words", "a")],
    )
    counts = {
        name: transform(spark, docs_df, "unused").count()
        for name, transform in corpus_pipeline.STAGES
    }
    assert counts.pop("source_mix") in (2, 3, 4)
    assert counts == {
        "quality_rules": 0,
        "line_dedup": 4,
        "jaccard_join": 2,
        "sequence_packing": 4,
    }


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    tables_before = list_staged_tables(spark)
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
    assert len(list_staged_tables(spark) - tables_before) == 1
