"""Links inside crowds of documents that share most of a template."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logfold.llm import near_dedup


@pytest.mark.parametrize("join, n, own, pair", [
    # similarity of pairs and of all others: 0.805 and 0.75, 0.857 and 0.80
    (near_dedup.SimilarityJoin(), 10_000, 25, 33), (near_dedup.SimilarityJoin(3, 85), 16_000, 17, 25)])
def test_pairs_in_crowds_are_linked(spark, join, n, own, pair):
    # every text has the template, then words of its pair and its own
    shared, gap = 200, join.shingle_words
    filler = " ".join(f"t{i}" for i in range(shared + gap - 1))
    sides = spark.range(n).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.lit(filler),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(pair - own)), lambda i: F.concat(F.lit("p"), F.floor(F.col("id") / 2), F.lit("x"), i)), " "),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(own)), lambda i: F.concat(F.lit("d"), F.col("id"), F.lit("x"), i)), " ")).alias("text"))
    rows = near_dedup.near_duplicates(sides, join).select("doc_id", "component_id").toPandas()
    component = rows.set_index("doc_id").component_id.sort_index().to_numpy()
    assert np.mean(component[::2] == component[1::2]) >= 0.99
