"""The corpus pipeline's stages on small made-up tables."""

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    tale = " ".join(f"word{i} and thing{i * 7 % 31}." for i in range(40))
    other = " ".join(f"stone{i} under river{i * 5 % 23}." for i in range(40))
    third = " ".join(f"cloud{i} above field{i * 3 % 29}." for i in range(40))
    # a load that ran twice, a group without ids, and copies with and without one
    rows = [(1, tale), (1, tale), (2, tale), (None, other), (None, other), (None, third), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.distinct(spark, docs, "").collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([(1, tale), (None, other), (3, third)], key=str)
