"""The near-duplicate stage of the corpus pipeline on documents made up with null and repeated ids."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import keep_first_of_near_duplicates


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    text = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    near = text["a"].replace("a59", "other")
    rows = [(1, text["a"]), (1, text["b"]), (None, near), (None, text["c"]), (2, text["a"]), (2, text["d"]), (None, None), (3, None), (3, ""), (2, text["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = keep_first_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = [r.text for r in kept.collect()]
    assert sorted(t or "" for t in got) == sorted([text["a"], text["b"], text["c"], text["d"], "", "", ""])
