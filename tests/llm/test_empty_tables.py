"""Every operator over tables without rows."""

import os

import pytest

from playmart.llm import queries

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn int, role string, text string",
}
OPERATORS = [
    "archived_pages", "packed_documents", "encoded_documents", "nearest_vectors", "without_repeated_strings", "similar_documents",
    "judged_documents", "formatted_chats", "without_earlier_passages", "sharded_documents", "frequent_phrases", "toxicity_scores",
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_rows_give_no_rows(spark, no_rows, operator):
    assert getattr(queries, operator)(spark, no_rows).collect() == []
