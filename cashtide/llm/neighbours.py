"""Nearest neighbour search using randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

Each vector is centred, randomly rotated and quantised to the sign of each coordinate. Together with two scalars (its
distance from the centroid and its cosine with the sign vector), those bits give an unbiased estimate of any inner
product and an error bound. Queries scan only the codes. Original vectors are fetched by id for reranking in two passes:
first each query's best estimates, which set a distance threshold, then any candidate that could meet that threshold
within the error bound.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    concat_ws,
    dense_rank,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cashtide.llm.arrays import to_binary_array
from cashtide.llm.tables import stored
from cashtide.llm.tasks import Columns, map_batches, map_cogroups
from cashtide.schema import require_columns

# Shorter vectors are zero-padded before rotation. Quadrupling the number of bits halves the error.
MIN_CODE_BITS = 256
_BLOCK_COMPONENTS = 1 << 19
_VALUES_PER_BATCH = 1 << 20
_PROBES_PER_NEIGHBOUR = 4
_CODE_SCHEMA = "vec_id long, dimension int, digest long, code binary, radius double, alignment double"
_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)

# Maps (queries, estimated squared distances, standard errors) to the row and column indices of the candidate pairs.
CandidateSelector = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class BitIndex:
    """RaBitQ index of the valid ``vectors``, their ``codes`` and ``centres`` (centroid and row count per dimension).

    Rows are dropped if the id is null, or the vector is null, all zeros or has a null or non-finite component. Rows are
    deduplicated by id, keeping the smallest vector. Only vectors of the same dimension are compared.
    """

    vectors: DataFrame
    codes: DataFrame
    centres: DataFrame
    seed: int
    least_bits: int

    @classmethod
    def build(
        cls, vectors: DataFrame, seed: int = 0, least_bits: int = MIN_CODE_BITS
    ) -> "BitIndex":
        """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns. Other columns are ignored."""
        valid_df = stored(_filter_valid_vectors(vectors))
        components = valid_df.select("dimension", posexplode("embedding"))
        means = components.groupBy("dimension", "pos").agg(
            avg("col").alias("mean"), F.count("*").alias("rows")
        )
        centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
        centroids = stored(
            means.groupBy("dimension").agg(
                centroid.alias("centre"), F.max("rows").alias("rows")
            )
        )
        with_centroids = valid_df.join(centroids, "dimension").withColumn(
            "digest", xxhash64("embedding")
        )
        codes = map_batches(
            with_centroids,
            partial(_quantize_batches, seed=seed, least_bits=least_bits),
            _CODE_SCHEMA,
        )
        return cls(valid_df, stored(codes), centroids, seed, least_bits)

    def search(self, queries: DataFrame, k: int = 10, **options) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact Euclidean distance. Ties are broken by the smaller id, and a query with fewer than ``k``
        candidates returns all of them. ``options`` are passed to :meth:`reranked`.
        """
        nearest = _top_k_per_query(self.reranked(queries, k, **options), "score", k)
        return nearest.select("query_id", "rank", "vec_id", "score").distinct()

    def reranked(
        self,
        queries: DataFrame,
        k: int = 10,
        skip_own: bool = True,
        confidence: float = 2.5,
        block_components: int = _BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Return ``query_id``, ``vec_id`` and exact distance ``score`` for each pair reranked in a top-``k`` search.

        ``skip_own`` excludes the row with the query's id. ``confidence`` is the error bound in standard deviations.
        Every query block is compared with every code block; ``block_components`` is the block size in doubles.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = stored(_filter_valid_vectors(queries))
        doubles_per_code = greatest("dimension", lit(self.least_bits)) / 64 + 3
        grids = self.centres.join(
            queries.groupBy("dimension").count(), "dimension"
        ).withColumns(
            {
                "index_blocks": ceil(col("rows") * doubles_per_code / block_components),
                "query_blocks": ceil(
                    col("count") * col("dimension") / block_components
                ),
            }
        )
        # Duplicate vectors tie for every query, so only those with the lowest ids can be in the top k.
        duplicate_rank = row_number().over(
            Window.partitionBy("digest", "code").orderBy("vec_id")
        )
        codes = self.codes.withColumn("copy", duplicate_rank).filter(
            col("copy") <= k + skip_own
        )
        codes = stored(codes.join(grids.drop("centre"), "dimension"))
        index_cells = _replicate_to_cells(
            codes, "index_blocks", "query_blocks", "code", "radius", "alignment"
        )

        def find_candidates(
            query_df: DataFrame, choose: CandidateSelector, *extra_columns: str
        ) -> DataFrame:
            with_grid = query_df.join(grids, "dimension")
            query_cells = _replicate_to_cells(
                with_grid,
                "query_blocks",
                "index_blocks",
                "embedding",
                "centre",
                *extra_columns,
            )
            estimate = partial(_estimate_cell, choose=choose, seed=self.seed)
            pairs = map_cogroups(
                query_cells,
                index_cells,
                "cell",
                estimate,
                "query_id long, vec_id long, estimate double",
            )
            return pairs.filter("query_id != vec_id") if skip_own else pairs

        n_probes = _PROBES_PER_NEIGHBOUR * k
        probes = _top_k_per_query(
            find_candidates(
                queries, partial(_select_nearest, count=n_probes + skip_own)
            ),
            "estimate",
            n_probes,
        )
        probe_scores = stored(self._measured(probes, queries))
        bounds = (
            _top_k_per_query(probe_scores, "score", k)
            .groupBy("query_id")
            .agg(F.max("score"))
            .toDF("vec_id", "to_beat")
        )
        candidates = find_candidates(
            queries.join(bounds, "vec_id"),
            partial(_select_within_bound, confidence=confidence),
            "to_beat",
        )
        return probe_scores.union(self._measured(candidates, queries))

    def _measured(self, pairs: DataFrame, queries: DataFrame) -> DataFrame:
        query_df = queries.selectExpr("vec_id AS query_id", "embedding AS query")
        squared_diffs = "zip_with(query, embedding, (a, b) -> (a - b) * (a - b))"
        score = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS score"
        return (
            pairs.join(self.vectors, "vec_id")
            .join(query_df, "query_id")
            .selectExpr("query_id", "vec_id", score)
        )


def quantize(
    residuals: np.ndarray, seed: int, least_bits: int = MIN_CODE_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each centred vector's packed sign bits after rotation, its norm, and its cosine with the sign vector."""
    n_bits = -(-max(residuals.shape[1], least_bits) // 8) * 8
    rotated = residuals @ _rotation(residuals.shape[1], n_bits, seed)
    norms = np.linalg.norm(residuals, axis=1)
    alignments = np.divide(
        np.abs(rotated).sum(axis=1) / np.sqrt(n_bits),
        norms,
        out=np.ones(len(norms)),
        where=norms > 0,
    )
    return np.packbits(rotated > 0, axis=1), norms, np.minimum(alignments, 1)


class DistanceEstimator:
    """Estimates squared distances from centred queries to quantised vectors, along with their standard errors.

    Codes stay bit-packed: each byte indexes a 256-entry lookup table of signed sums of eight query coordinates.
    """

    def __init__(
        self,
        codes: np.ndarray,
        norms: np.ndarray,
        alignments: np.ndarray,
        dimension: int,
        seed: int,
    ) -> None:
        n_bits = 8 * codes.shape[1]
        self._rotation = _rotation(dimension, n_bits, seed)
        self._bytes = codes.T.copy()
        self._radii = norms
        self._scales = norms / alignments / np.sqrt(n_bits)
        self._spreads = norms * np.sqrt((1 - alignments**2) / (n_bits - 1)) / alignments

    def __call__(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        directions = (
            residuals / np.where(norms > 0, norms, 1) @ self._rotation
        ).astype(np.float32)
        sums = np.zeros((len(self._radii), len(residuals)), np.float32)
        for coordinates, code_bytes in zip(
            directions.T.reshape(-1, 8, len(residuals)), self._bytes
        ):
            sums += (_BYTE_TO_SIGNS @ coordinates).take(code_bytes, axis=0)
        squared_norms = norms**2 + self._radii**2
        # The last term accounts for floating-point rounding in the lookup tables.
        return (
            squared_norms - 2 * norms * self._scales * sums.T,
            2 * norms * self._spreads + 1e-6 * squared_norms,
        )


@lru_cache(maxsize=4)
def _rotation(dimension: int, n_bits: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "embedding"])
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduped_df.withColumn("dimension", size("embedding"))


def _top_k_per_query(pairs: DataFrame, order_by: str, count: int) -> DataFrame:
    """Keep each query's ``count`` vectors with the lowest ``order_by`` and add ``rank``. Duplicates share a rank."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return pairs.withColumn("rank", rank).filter(col("rank") <= count)


def _replicate_to_cells(
    rows: DataFrame, own: str, other: str, *columns: str
) -> DataFrame:
    """Hash each row into one of ``own`` blocks and replicate it to one ``cell`` for each of the ``other`` blocks."""
    block_ids: dict[str, Column] = {
        own: pmod(xxhash64("vec_id"), col(own)),
        other: col("partner"),
    }
    cell = concat_ws(
        "/", "dimension", block_ids["query_blocks"], block_ids["index_blocks"]
    ).alias("cell")
    replicated = rows.withColumn("partner", explode(sequence(lit(0), col(other) - 1)))
    return replicated.select(cell, "vec_id", *columns)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], seed: int, least_bits: int
) -> Iterator[Columns]:
    for batch in batches:
        for dimension in batch["dimension"].unique():
            rows = batch.filter(pc.equal(batch["dimension"], dimension))
            codes, norms, alignments = quantize(
                _to_matrix(rows["embedding"]) - _to_matrix(rows["centre"]),
                seed,
                least_bits,
            )
            packed = to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            yield rows["vec_id"], rows["dimension"], rows[
                "digest"
            ], packed, norms, alignments


def _estimate_cell(
    query_block: pa.Table, index_block: pa.Table, choose: CandidateSelector, seed: int
) -> Iterator[Columns]:
    if not len(query_block) or not len(index_block):
        return
    ids, norms, alignments = (
        index_block[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    codes = np.frombuffer(b"".join(index_block["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    estimator = DistanceEstimator(
        codes, norms, alignments, len(query_block["embedding"][0]), seed
    )
    for batch in query_block.to_batches(max(1, _VALUES_PER_BATCH // len(ids))):
        sq_distances, errors = estimator(
            _to_matrix(batch["embedding"]) - _to_matrix(batch["centre"])
        )
        rows, columns = choose(batch, sq_distances, errors)
        yield batch["vec_id"].take(rows), ids[columns], sq_distances[rows, columns]


def _select_nearest(
    queries: pa.RecordBatch, sq_distances: np.ndarray, errors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    count = min(count, sq_distances.shape[1])
    return (
        np.repeat(np.arange(len(queries)), count),
        np.argpartition(sq_distances, count - 1, axis=1)[:, :count].ravel(),
    )


def _select_within_bound(
    queries: pa.RecordBatch,
    sq_distances: np.ndarray,
    errors: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(
        sq_distances - confidence * errors
        <= queries["to_beat"].to_numpy()[:, None] ** 2
    )
