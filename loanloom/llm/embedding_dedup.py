"""Near-duplicate embeddings: edge counts and connected components from the exact similarity join in `grid_order`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import with_component
from loanloom.llm.frames import join_results, row_digest
from loanloom.llm.grid_order import BLOCK_ROWS, SAMPLE_ROWS, cosine_join
from loanloom.runtime import keeps_only_result, materialize

COSINE_THRESHOLD = 0.98
_IS_COMPARABLE = """
    label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)
"""


@keeps_only_result
def _cluster_distinct_vectors(
    vectors: DataFrame, threshold: float, block_rows: int, sample_rows: int
) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector with at least one match.

    Exact duplicates are collapsed into one weighted row before the join.
    """
    grouped = vectors.filter(_IS_COMPARABLE).groupBy(
        row_digest("label", "embedding").alias("vector_key")
    )
    deduped = grouped.agg(
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("weight"),
        F.min("vec_id").alias("first_id"),
    )
    nodes = materialize(deduped.withColumn("node", F.monotonically_increasing_id()))
    matches = materialize(
        cosine_join(
            nodes.drop("vector_key", "first_id"), threshold, block_rows, sample_rows
        )
    )
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    labelled = with_component(nodes, matches.select("node", "other"), "first_id").join(
        match_counts, "node", "left"
    )
    results = labelled.selectExpr(
        "vector_key",
        "weight - 1 + nvl(partners, 0) AS n_links",
        "component AS component_id",
    )
    return results.filter("n_links > 0")


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `n_links`, `component_id` (smallest id in the connected component) and `kept` to (vec_id, label, embedding).

    Two rows match if their labels are equal and their double-precision cosine similarity is at least
    `threshold`; the search is exact. Duplicate rows match each other. Vectors of different lengths never
    match, nor do rows with a null label or a vector that is null, empty, all zero or has non-finite elements.
    `kept` is true when `vec_id` equals `component_id`, which is null only if every id in the component is null.
    """
    clusters = _cluster_distinct_vectors(vectors, threshold, block_rows, sample_rows)
    component = F.coalesce("component_id", "vec_id")
    joined = join_results(
        vectors, row_digest("label", "embedding"), clusters, spread_by="vec_id"
    )
    is_kept = component.eqNullSafe(F.col("vec_id"))
    return joined.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component,
            "kept": is_kept,
        }
    )
