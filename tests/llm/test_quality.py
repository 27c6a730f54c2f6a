import math
from collections import Counter

import pytest

from salesmart.llm.quality import filter_by_quality, score_quality
from salesmart.llm.queries import read_table
from tests.llm.corpus import documents, kept_clashing_columns, with_conflicting_columns
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, quality int"


def test_accuracy_on_held_out_labels(spark, large_sample):
    docs_df, labels_df = (
        read_table(spark, str(large_sample), t) for t in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_rows = scores_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.quality, row.selected) for row in held_out_rows)
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_samples_k_documents_in_proportion_to_weights(spark):
    docs_df = documents(spark, {n: "ab"[n % 2] for n in range(20_000)})
    labels_df = make_df(
        spark, [(n, 1) for n in range(19_998) if n % 2 == 0 or n % 6 == 1], LABEL_SCHEMA
    )
    scored_rows = score_quality(docs_df, labels_df, k=1_000).collect()
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in scored_rows}
    counts = Counter(row.doc_id % 2 for row in scored_rows if row.selected)
    assert weights == pytest.approx({0: 1.5, 1: 0.5}, rel=0.05)
    assert counts.total() == 1_000 and counts[0] / counts[1] == pytest.approx(
        3, rel=0.2
    )


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (3, 1), (1, None), (None, 0), (9, 1), (9, 0)]]
)
def test_handles_edge_case_rows(spark, labels):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "x y " * 300_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_rows = filter_by_quality(
        docs_df, make_df(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows[2:])
    assert all(map(kept_clashing_columns, result_rows))
