from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from martloom.llm import boilerplate
from martloom.llm.frames import look_up
from tests.llm.corpus import (
    to_multiset,
    make_document,
    make_documents_df,
    collect_records,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_avoids_join_skew_when_lookup_is_too_large_to_broadcast(spark, how):
    skewed_df = spark.range(0, 9000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, id, -(id % 3)) AS key"
    )
    lookup_df = spark.range(-1, 4500).selectExpr("id AS key", "2 * id AS value")
    joined_rows = collect_records(
        look_up(skewed_df, lookup_df, "key", how, max_keys=10).withColumn(
            "task", spark_partition_id()
        )
    )
    assert to_multiset(joined_rows, "id", "key", "value") == to_multiset(
        skewed_df.join(lookup_df, "key", how), "id", "key", "value"
    )
    assert max(to_multiset(joined_rows, "key", "task").values()) == 500


def test_removes_boilerplate_when_line_count_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(boilerplate, "look_up", partial(look_up, max_keys=5))
    # Synthetic data: lines shared by all sites, by exactly three and by two, plus one repeated within a single site.
    bodies = [
        f"pair {doc_id // 2}" + "\nagain" * 200 * (doc_id == 0) for doc_id in range(24)
    ]
    docs = [
        make_document(n, "menu\n" * 5 + f"trio {n // 3}\n{text}", source=f"site {n}")
        for n, text in enumerate(bodies)
    ]
    cleaned_df = boilerplate.remove_boilerplate(
        make_documents_df(spark, docs), min_sites=3
    )
    assert to_multiset(cleaned_df, "doc_id", "text", "n_removed") == Counter(
        (n, text, 6) for n, text in enumerate(bodies)
    )
