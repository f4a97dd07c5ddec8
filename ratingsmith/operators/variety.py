"""Lists whose titles differ from one another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WEIGHT = 1.0


def pick_varied(scores: np.ndarray, vectors: np.ndarray, k: int, weight: float) -> list[int]:
    """Places of up to ``k`` candidates, each the best by score less likeness to those before.

    Likeness is ``weight`` times the largest cosine to a title picked earlier.
    Equal values go to the earlier candidate; a zero vector is like nothing.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
    value, likeness, picked = scores.astype(float), np.full(len(scores), -np.inf), []
    for _ in range(min(k, len(scores))):
        best = int(np.argmax(value))
        picked.append(best)
        likeness = np.maximum(likeness, unit @ unit[best])
        value = scores - weight * likeness
        value[picked] = -np.inf
    return picked


def varied_lists(candidates: DataFrame, items: DataFrame, k: int, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Refill each (user, type) list with titles that differ, keeping all candidate columns.

    ``candidates`` are ranked by predicted_rating, a pool's worth at most for each list;
    their rank becomes ``plain_rank``.  ``items`` has id and features, compared after
    the mean of all vectors is taken off.
    """
    width = items.select(F.max(F.size("features"))).first()[0] or 0
    means = items.agg(F.array(*[F.avg(F.col("features")[i].cast("double")) for i in range(width)])).first()[0]
    vectors = items.select(F.col("id").alias("item_id"), "features")
    each = F.struct("rank", "item_id", "predicted_rating", "features")
    lists = candidates.join(vectors, "item_id").groupBy("user_id", "type").agg(F.sort_array(F.collect_list(each)).alias("titles"))

    def refill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for user, kind, titles in zip(batch["user_id"], batch["type"], batch["titles"]):
                # in order of ids, so that equal values go to the lower one
                ordered = sorted(titles, key=lambda x: x["item_id"])
                scores = np.array([x["predicted_rating"] for x in ordered], float)
                centred = np.array([x["features"] for x in ordered], float) - means
                picked = pick_varied(scores, centred, k, weight)
                rows += [(user, kind, n, ordered[i]["item_id"]) for n, i in enumerate(picked, 1)]
            yield pd.DataFrame(rows, columns=["user_id", "type", "place", "item_id"])

    places = lists.mapInPandas(refill, "user_id int, type string, place int, item_id int")
    return candidates.withColumnRenamed("rank", "plain_rank").join(places, ["user_id", "type", "item_id"]).withColumnRenamed("place", "rank")
