from salesmart.llm import selection
from salesmart.llm.selection import split_by_possible_match, keep_ids, exclude_ids


def test_id_filtering_is_exact_despite_prefilter_false_positives(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(selection, "FILTER_WORDS", 4)
    docs_df = spark.range(-500, 500).selectExpr(
        "nullif(id, 1) AS doc_id", "'kept' AS bits"
    )
    ids_df = spark.range(-500, 500, 5).selectExpr("CAST(id AS int) AS doc_id")
    assert 200 < split_by_possible_match(docs_df, ids_df)[0].count() < 1000
    selected_ids = set(range(-500, 500, 5))
    assert {row.doc_id for row in keep_ids(docs_df, ids_df).collect()} == selected_ids
    unmatched_rows = exclude_ids(docs_df, ids_df).collect()
    assert len(unmatched_rows) == 800 and not selected_ids & {
        row.doc_id for row in unmatched_rows
    }
