import re
from array import array
from playmart.llm import near, quality
from playmart.tables import read_table


def test_filters_keep_clean_documents_and_leave_no_copies(spark, small):
    docs = read_table(spark, small, "documents")
    labels = read_table(spark, small, "labels")
    good = quality.keep_good(docs, labels)
    lost = docs.join(good, "doc_id", "left_anti").join(labels.where("quality = 1"), "doc_id", "left_semi").count()
    assert lost <= 0.02 * labels.where("quality = 1").count()
    kept = near.drop_near_copies(good)
    assert near.near_groups(kept).where("class_size > 1").count() == 0
