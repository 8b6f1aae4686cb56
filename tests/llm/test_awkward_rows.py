"""Edge cases: input columns that collide with an output column, and a null id alongside the maximum id."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import assert_same_rows, create_corpus_df
from tillwise.llm.corpus import MAX_DOC_ID
from tillwise.llm.line_dedup import remove_similar_lines
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality import with_quality
from tillwise.llm.substring_dedup import remove_repeated_passages


def test_null_id_and_max_id_are_packed_as_distinct_documents(spark):
    segments_df = pack_documents(
        create_corpus_df(
            spark, [(None, "the same text"), (MAX_DOC_ID, "the same text")]
        )
    )
    assert_same_rows(
        segments_df.select("doc_id", "copy").collect(), [(None, 0), (MAX_DOC_ID, 0)]
    )


@pytest.mark.parametrize(
    ("operator", "figure"),
    [
        (with_quality, "quality.measures.n_words"),
        (remove_repeated_passages, "n_words"),
        (remove_similar_lines, "n_lines"),
    ],
)
def test_output_column_overwrites_input_column_with_same_name(spark, operator, figure):
    docs_df = create_corpus_df(spark, [(1, "one\ntwo")]).withColumn(
        figure.partition(".")[0], lit("stale")
    )
    assert_same_rows(operator(docs_df).select(figure).collect(), [(2,)])
