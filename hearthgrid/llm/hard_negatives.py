"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

The search is exact and shares its lists between anchors (after Abuzaid et al., "To Index or Not to Index: Optimizing
Exact Maximum Inner Product Search", 2019):

1. Anchors are clustered by direction. An angle no larger than the widest in the cluster parts a member from its centre, so a
   candidate's angle to the centre bounds its inner product with every member from above.
2. The candidates of a cluster are sorted by that bound once. Every member walks the same list and stops where the
   bound shows that nothing behind can enter its result.
3. A first walk finds each anchor's positives, a second one the rows of other labels in the window of scores below each positive.

A sample of the rows gives each anchor a score that its positives reach at least, so that walks end early. The rows are dealt
into chunks and the anchors into groups, both of bounded size, and each chunk meets each group in one task. That task
sorts its chunk anew for every cluster of the group: a row moves once per group, however many clusters list it.
The chunks' results are merged. Vectors are whole numbers, so scores and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.vectors import whole_vectors

POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives in hundredths of the positive's score.
WINDOW = (30, 90)
#: Mean anchors of a cluster, most clusters, and about how many queries and rows one task handles together.
CLUSTER, MAX_CLUSTERS, MAX_ANCHORS, MAX_LIST = 64, 1_024, 16_384, 50_000
#: Anchors that the centres are fitted on, and rows that the first scores come from, at most.
FIT_SAMPLE, SCORE_SAMPLE = 20_000, 5_000
#: List entries and members that are compared at once.
_STEP = 512


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(1))


def _angles(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(row, centre); a zero vector has no direction and stands at no angle, which keeps bounds valid."""
    cosine = (x / np.maximum(_lengths(x), 1e-300)[:, None]) @ centres.T
    return np.where((x != 0).any(1)[:, None], np.arccos(np.clip(cosine, -1, 1)), 0)


def _centres(anchors: DataFrame, count: int) -> np.ndarray:
    """Unit vectors from spherical k-means on a sample of the anchors."""
    x = _matrix(anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_SAMPLE).toPandas()["v"])
    x = x / np.maximum(_lengths(x), 1e-300)[:, None]
    centres = x[:max(1, min(MAX_CLUSTERS, count // CLUSTER))]
    for _ in range(8):
        sums = np.zeros_like(centres)
        np.add.at(sums, (x @ centres.T).argmax(1), x)
        size = _lengths(sums)[:, None]
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _placed(anchors: DataFrame, centres: np.ndarray, sample: pd.DataFrame, positives: int) -> DataFrame:
    """Adds each anchor's cluster, its angle to the centre and `reach`: a score that its positives reach at least."""
    ids, labels, known = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["v"])

    @F.pandas_udf("cluster int, angle double, reach double")
    def place(vec_id: pd.Series, label: pd.Series, v: pd.Series) -> pd.DataFrame:
        x = _matrix(v)
        angles, kth = _angles(x, centres), np.full(len(x), -np.inf)
        for at in range(0, len(x) if len(ids) >= positives else 0, _STEP):
            some = slice(at, at + _STEP)
            counts = (labels == label.to_numpy()[some, None]) & (ids != vec_id.to_numpy()[some, None])
            kth[some] = np.partition(np.where(counts, x[some] @ known.T, -np.inf), -positives, axis=1)[:, -positives]
        return pd.DataFrame({"cluster": angles.argmin(1).astype(np.int32), "angle": angles.min(1), "reach": kth})

    return anchors.select("vec_id", "label", "v", place("vec_id", "label", "v").alias("p")).select("vec_id", "label", "v", "p.*")


def walk(members: pd.DataFrame, listed: pd.DataFrame, same_label: bool, most: int, x: np.ndarray | None = None) -> pd.DataFrame:
    """(vec_id, target, other, score): each member's best `most` rows of a list, by score and then by smaller vec_id.

    Members have vec_id, target, label, v and the least and highest score that they ask for; `same_label` tells whether rows of
    the member's own label or of others count. The list has each vec_id once, in ascending order, with its highest score for a
    member of length 1 as `bound`; `x` has its vectors, if they aren't in a column v. A member leaves the walk once the bound of all rows ahead is below
    its lowest score that still counts.
    """
    n, x = len(listed), _matrix(listed["v"]) if x is None else x
    order = np.argsort(-listed["bound"].to_numpy(), kind="stable")
    bound, ids, labels = (listed[c].to_numpy()[order] for c in ("bound", "vec_id", "label"))
    tie = n - 1 - order  # larger for smaller ids
    y, low, high = _matrix(members["v"]), members["low"].to_numpy(float), members["high"].to_numpy(float)
    length, own, label = _lengths(y), members["vec_id"].to_numpy(), members["label"].to_numpy()
    none = np.iinfo(np.int64).min
    best = np.full((len(members), most), none)  # score * n + tie: one number sorts by both
    for at in range(0, n, _STEP):
        full = best.min(1)
        floor = np.where(full == none, low, np.maximum(low, full // n))
        ahead = bound[at] * length
        active = np.flatnonzero(ahead + 1e-9 * np.abs(ahead) + 1e-6 >= floor)
        if not len(active):
            break
        some = slice(at, at + _STEP)
        score = y[active] @ x[order[some]].T
        counts = (score >= low[active, None]) & (score <= high[active, None]) & (ids[some] != own[active, None])
        counts &= (labels[some] == label[active, None]) == same_label
        keys = np.where(counts, np.rint(score).astype(np.int64) * n + tie[some], none)
        best[active] = np.partition(np.concatenate((best[active], keys), axis=1), -most, axis=1)[:, -most:]
    member, place = np.nonzero(best != none)
    key = best[member, place]
    return pd.DataFrame({"vec_id": own[member], "target": members["target"].to_numpy()[member], "other": listed["vec_id"].to_numpy()[n - 1 - key % n], "score": key // n})


def _dealt(queries: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The queries in groups that keep clusters together, each for every chunk of rows; and the rows in chunks, each for every group."""
    sizes = queries.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).checkpoint()  # a row per centre
    before = Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0)))
    groups = -(-(sizes.agg(F.sum("size")).first()[0] or 1) // MAX_ANCHORS)
    chunks = max(1, -(-rows.count() // MAX_LIST))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = F.col("first") + F.pmod(F.xxhash64("vec_id", "target"), "size")
    asking = queries.join(F.broadcast(places), "cluster").withColumn("group", F.floor(place / MAX_ANCHORS).cast("int")).drop("first", "size")
    return (asking.withColumn("chunk", every(chunks)),
            rows.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")).withColumn("group", every(groups)))


def _best(queries: DataFrame, rows: DataFrame, centres: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """(vec_id, target, other, score, rank) over all rows; queries have vec_id, target, cluster, angle, label, v, low and high."""
    def search(members: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "target": [], "other": [], "score": []}).astype("int64")]
        if len(members) and len(some):
            some = some.drop_duplicates("vec_id").sort_values("vec_id", ignore_index=True)
            x = _matrix(some["v"])
            length, listed = _lengths(x), some[["vec_id", "label"]]
            for cluster, together in members.groupby("cluster"):
                angle = _angles(x, centres[[cluster]])[:, 0]
                bound = length * np.cos(np.maximum(angle - together["angle"].max() - 1e-7, 0)) + 1e-6
                found += [walk(together[at:at + _STEP], listed.assign(bound=bound), same_label, most, x) for at in range(0, len(together), _STEP)]
        return pd.concat(found)

    asking, listed = _dealt(queries, rows)
    keys = ["group", "chunk"]
    found = (asking.select(*keys, "vec_id", "target", "cluster", "angle", "label", "v", "low", "high").groupBy(*keys)
             .cogroup(listed.select(*keys, *[F.col(c).alias(c) for c in ("vec_id", "label", "v")]).groupBy(*keys))
             .applyInPandas(search, "vec_id long, target long, other long, score long"))
    order = Window.partitionBy("vec_id", "target").orderBy(F.desc("score"), "other")  # at most `most` rows of each chunk
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for `vectors` (vec_id, embedding, label).

    An anchor's positives are the first `positives` other rows of its label, and its negatives for each of them the first `negatives`
    rows of other labels whose score lies within `window`, in hundredths of the positive's. Higher inner products come first, then smaller ids. Rows without a label, an
    id or a usable vector take no part; rows that repeat an id count once; all vectors have one length. An empty table, or one
    without anchors, gives no rows. Other columns are ignored.
    """
    rows = whole_vectors(vectors).where(F.col("label").isNotNull() & F.col("vec_id").isNotNull()).checkpoint()
    chosen = rows.where(is_anchor).dropDuplicates(["vec_id"]).checkpoint()
    count = chosen.count()
    if not count:
        return rows.limit(0).select(F.col("vec_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.lit(0).alias("rank"),
                                    *[F.col("vec_id").alias(c) for c in ("negative_id", "positive_score", "negative_score")])
    centres = _centres(chosen, count)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SCORE_SAMPLE).toPandas().drop_duplicates("vec_id")
    anchors = _placed(chosen, centres, sample, positives).checkpoint()

    asked = anchors.withColumns({"target": F.lit(0).cast("long"), "low": F.col("reach"), "high": F.lit(float("inf"))})
    near = _best(asked, rows, centres, True, positives).select("vec_id", F.col("other").alias("positive_id"), F.col("score").alias("target")).checkpoint()
    low, high = (F.col("target") * w / 100 for w in window)  # positives of one score share their window and are one query
    asked = (near.select("vec_id", "target").distinct().where(F.col("target") >= 0).join(anchors, "vec_id")
             .select("vec_id", "target", "cluster", "angle", "label", "v", F.ceil(low).alias("low"), F.floor(high).alias("high")))
    hard = _best(asked.checkpoint(), rows, centres, False, negatives)
    return near.join(hard, ["vec_id", "target"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        F.col("target").alias("positive_score"), F.col("score").alias("negative_score"))
