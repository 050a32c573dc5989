"""Approximate cosine nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger 2001).

Each curve projects the unit vectors onto a few random axes, applies a random shift and sorts them by Hilbert key.
Neighbours that are far apart on one curve are likely to be close on another. Spark range-partitions the keys to assign
global positions, and each query is compared with a window of positions around its own on every curve. The top
candidates from all windows are merged and ranked by exact cosine similarity.

Vectors are shuffled once per curve, in blocks of consecutive positions. A query is replicated to every block its window
overlaps, so partition boundaries never truncate a window. Identical vectors are deduplicated for indexing and search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.hilbert import hilbert_keys
from repeatlens.llm.support.batches import (
    group_consecutive_rows,
    task_udf,
    to_list_array,
)
from repeatlens.llm.support.joins import salted_join
from repeatlens.operators.bounded import collect_bounded
from repeatlens.operators.ranking import with_running_totals
from repeatlens.sources.scratch import materialize

_CURVE_KEYS = ["dimensions", "curve"]
_CANDIDATE_SCHEMA = (
    "query long, point long, first_id long, ids array<long>, score double"
)
_ROWS_PER_MATMUL = 1_024
# Matmul rounding error varies with position in the matrix, so candidates this close to the top-k cutoff are rescored.
_ROUNDING_TOLERANCE = 1e-12
# Scale factor that makes the logistic function approximate the standard normal CDF.
_LOGISTIC_SCALE = 1.7
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class CurveSettings:
    """Index settings: ``curves`` orderings over ``axes`` projections of ``axis_bits`` bits, in ``block_rows`` blocks.

    ``window`` is the number of positions searched on either side of a query. If None, it is tuned automatically: up to
    ``sample_queries`` queries are answered by brute force, and the smallest window of at least ``min_window`` that
    reaches ``target_recall`` on them is used. Clustered vectors need only a small window. For unstructured vectors it
    grows with the corpus, as the search cost of any index would.
    """

    curves: int = 24
    axes: int = 8
    axis_bits: int = 7
    block_rows: int = 1_024
    window: int | None = None
    min_window: int = 16
    sample_queries: int = 256
    target_recall: float = 0.96
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = (
            self.curves,
            self.axes,
            self.axis_bits,
            self.block_rows,
            self.min_window,
            self.sample_queries,
        )
        if min(sizes) < 1 or (self.window is not None and self.window < 1):
            raise ValueError("all sizes must be positive")
        if self.axes * self.axis_bits > 63 or not 0 < self.target_recall <= 1:
            raise ValueError("a key has at most 63 bits, and recall lies in (0, 1]")


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows are dropped if their id is null or their vector is null, zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate rows count once, and an id with
    several vectors is scored by its closest one. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Fetch k + 1 candidates at every stage, since the query's own id may be among them.
    n_candidates = k + 1
    queries = _filter_valid_vectors(queries)
    points = _index_points(_filter_valid_vectors(corpus), n_candidates)
    probes = _deduplicate_queries(queries)
    positions = _curve_positions(points, probes, settings)
    window = max(
        n_candidates,
        settings.window
        or _estimate_window_size(points, probes, positions, n_candidates, settings),
    )

    candidates = _search_windows(
        points, probes, positions, window, n_candidates, settings.block_rows
    )
    exploded = candidates.select("query", explode("ids").alias("vec_id"), "score")
    neighbour_lists = (
        _top_k_per_query(exploded, "query", n_candidates)
        .groupBy("query")
        .agg(*aliased_columns(nearest="collect_list(struct(vec_id, score))"))
    )
    probe_results = materialize(
        probes.join(neighbour_lists, col("point") == col("query")).select(
            "embedding", "copies", "nearest"
        )
    )
    query_results = salted_join(
        queries.withColumnRenamed("vec_id", "query_id"),
        probe_results,
        ["embedding"],
        "copies",
        "query_id",
    )
    non_self_matches = query_results.select("query_id", inline("nearest")).filter(
        "vec_id != query_id"
    )
    return _top_k_per_query(non_self_matches, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def curve_keys(embeddings: pa.ListArray, settings: CurveSettings) -> pa.ListArray:
    """Return each vector's Hilbert key on every curve. Axes and shifts are seeded, so all tasks use the same ones."""
    lengths = embeddings.value_lengths().to_numpy()
    keys = np.empty((len(embeddings), settings.curves), np.int64)
    for dimensions in np.unique(lengths).tolist():
        same_dimension = lengths == dimensions
        unit_vectors = _l2_normalise(embeddings.filter(same_dimension))
        rng = np.random.default_rng(settings.seed)
        for curve in range(settings.curves):
            axes = np.linalg.qr(rng.normal(size=(dimensions, settings.axes)))[0]
            z_scores = unit_vectors @ axes * math.sqrt(dimensions)
            uniform_coords = 0.5 + 0.5 * np.tanh(_LOGISTIC_SCALE * z_scores / 2)
            shifted = (uniform_coords + _MAX_SHIFT * rng.random(axes.shape[1])) / (
                1 + _MAX_SHIFT
            )
            keys[same_dimension, curve] = hilbert_keys(
                np.floor(shifted * (1 << settings.axis_bits)), settings.axis_bits
            )
    return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * settings.curves)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _index_points(corpus: DataFrame, k: int) -> DataFrame:
    """Deduplicate vectors, keeping the ``k`` smallest ids of each. Larger ids lose ties, so never reach the top k."""
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    smallest_ids = corpus.withColumn("order", id_rank).filter(col("order") <= k)
    return _with_point_ids(
        smallest_ids.groupBy("embedding").agg(
            *aliased_columns(first_id="min(vec_id)", ids="collect_set(vec_id)")
        )
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return _with_point_ids(
        queries.groupBy("embedding").agg(
            *aliased_columns(first_id="min(vec_id)", copies="count(*)")
        )
    )


def _with_point_ids(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.select(
            "*",
            *aliased_columns(
                point="monotonically_increasing_id()", dimensions="size(embedding)"
            ),
        )
    )


def _curve_positions(
    points: DataFrame, probes: DataFrame, settings: CurveSettings
) -> DataFrame:
    """Compute ``position`` on each curve: the 1-based rank of a point, or the number of points preceding a query."""
    keys_udf = task_udf(lambda: partial(curve_keys, settings=settings), "array<long>")
    keyed = _union_points_and_probes(points, probes).select(
        "is_query",
        "point",
        "first_id",
        "dimensions",
        posexplode(keys_udf("embedding")).alias("curve", "key"),
    )
    order = ["key", desc("is_query"), "first_id", "point"]
    positions = with_running_totals(
        keyed, order, {"position": 1 - col("is_query")}, within=_CURVE_KEYS
    )
    return materialize(
        positions.select("is_query", "point", "curve", "position", "position_total")
    )


def _union_points_and_probes(points: DataFrame, probes: DataFrame) -> DataFrame:
    flagged_probes = probes.drop("copies").withColumn("is_query", lit(1))
    return points.withColumn("is_query", lit(0)).unionByName(
        flagged_probes, allowMissingColumns=True
    )


def _estimate_window_size(
    points: DataFrame,
    probes: DataFrame,
    positions: DataFrame,
    k: int,
    settings: CurveSettings,
) -> int:
    """Estimate the window for the target recall from a query sample's exact neighbours, found in one corpus scan."""
    sample = (
        probes.orderBy(xxhash64("embedding"))
        .limit(settings.sample_queries)
        .toArrow()
        .combine_chunks()
    )

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in _slice_for_matmul(batch)):
            for dimensions in block["dimensions"].unique():
                same_dimension = pc.field("dimensions") == dimensions
                for query_batch in filter(
                    len, sample.filter(same_dimension).to_batches()
                ):
                    yield _top_k_in_block(query_batch, block.filter(same_dimension), k)

    rank_window = Window.partitionBy("query").orderBy(desc("score"), "first_id")
    ranked = points.mapInArrow(brute_force, _CANDIDATE_SCHEMA).withColumn(
        "rank", row_number().over(rank_window)
    )
    # Exclude self-matches: any window finds them, so they would inflate recall.
    ground_truth = materialize(
        ranked.filter(f"rank <= {k} AND score < {1 - _ROUNDING_TOLERANCE}").select(
            "query", "point"
        )
    )
    query_positions = positions.filter("is_query = 1").select(
        *aliased_columns(query="point", curve="curve", start="position")
    )
    pairs = query_positions.join(broadcast(ground_truth), "query")
    grouped_pairs = (
        positions.filter("is_query = 0")
        .join(broadcast(pairs), ["point", "curve"])
        .groupBy("query", "point")
    )
    min_gaps = grouped_pairs.agg(
        *aliased_columns(
            gap="min(if(position > start, position - start, start - position + 1))"
        )
    )
    required_windows = sorted(
        row["gap"]
        for row in collect_bounded(min_gaps, settings.sample_queries * k, "neighbours")
    )
    return max(
        [
            settings.min_window,
            *required_windows[
                : math.ceil(settings.target_recall * len(required_windows))
            ],
        ]
    )


def _search_windows(
    points: DataFrame,
    probes: DataFrame,
    positions: DataFrame,
    window: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every block that its windows overlap."""
    first_block = f"if(is_query = 1, greatest(position - {window - 1}, 0), position) DIV {block_rows}"
    last_block = f"if(is_query = 1, least(position + {window}, position_total), position) DIV {block_rows}"
    assignments = positions.join(
        _union_points_and_probes(points, probes), ["is_query", "point"]
    )
    assignments = assignments.withColumn(
        "block", expr(f"explode(sequence({first_block}, {last_block}))")
    ).drop("position_total")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_key, block = None, None
        for (*block_key, is_query), group in group_consecutive_rows(
            batches, [*_CURVE_KEYS, "block", "is_query"]
        ):
            if not is_query:
                buffered_key = block_key
                block = pa.concat_batches(list(group))
            elif block_key == buffered_key:
                for query_batch in (
                    query_batch
                    for batch in group
                    for query_batch in _slice_for_matmul(batch)
                ):
                    gaps = (
                        block["position"].to_numpy()
                        - query_batch["position"].to_numpy()[:, None]
                    )
                    yield _top_k_in_block(
                        query_batch, block, k, (gaps > -window) & (gaps <= window)
                    )

    blocks = assignments.repartition(*_CURVE_KEYS, "block").sortWithinPartitions(
        *_CURVE_KEYS, "block", "is_query"
    )
    return blocks.mapInArrow(rerank, _CANDIDATE_SCHEMA)


def _top_k_in_block(
    query_batch: pa.RecordBatch,
    block: pa.RecordBatch,
    k: int,
    mask: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return the ``k`` nearest rows of ``block`` for each query, considering only pairs allowed by ``mask``."""
    query_vectors = _l2_normalise(query_batch["embedding"])
    block_vectors = _l2_normalise(block["embedding"])
    approx_scores = np.where(mask, query_vectors @ block_vectors.T, -np.inf)
    kth = -min(k, len(block))
    rows, columns = np.nonzero(
        mask
        & (
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
    )
    chunks = (
        slice(start, start + _ROWS_PER_MATMUL)
        for start in range(0, len(rows) + 1, _ROWS_PER_MATMUL)
    )
    scores = np.concatenate(
        [
            (query_vectors[rows[chunk]] * block_vectors[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    ).clip(-1, 1)
    order = np.lexsort((block["first_id"].to_numpy()[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    candidates = block.select(["point", "first_id", "ids"]).take(columns[top_k])
    return candidates.add_column(
        0, "query", query_batch["point"].take(rows[top_k])
    ).append_column("score", scores[top_k])


def _top_k_per_query(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    best_scores = (
        candidates.repartition(query_col)
        .groupBy(query_col, "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    )
    return best_scores.withColumn("rank", rank).filter(col("rank") <= k)


def _slice_for_matmul(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_MATMUL)
        for start in range(0, len(batch), _ROWS_PER_MATMUL)
    )


def _l2_normalise(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension. Max-abs scaling first avoids overflow and underflow when squaring."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
