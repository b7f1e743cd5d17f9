"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that can be reached from it.

    In every round each id takes the smallest label among its neighbours and then the label of that
    label, so labels travel twice as far each time. Every step joins two stored tables, which lets
    Spark split the rows of an id with very many links over several tasks.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("least"))
                    .select(F.col("a").alias("id"), F.least("a", "least").alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
                .unionByName(labels.select(F.col("id").alias("a"), F.col("component").alias("near"))))
        stepped = stored(near.groupBy("a").agg(F.min("near").alias("component")).withColumnRenamed("a", "id"), "labels")
        ahead = stepped.select(F.col("id").alias("_id"), F.col("component").alias("_ahead"))
        jumped = stored(stepped.join(ahead, F.col("component") == F.col("_id"))
                        .select("id", F.col("_ahead").alias("component")), "labels")
        before, after = (table.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
                         for table in (labels, jumped))
        labels = jumped
        if before == after:
            return labels
