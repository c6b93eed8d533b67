"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, row_number() OVER () AS serial,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, asked.serial, other.vec_id,
           list_inner_product(asked.components, other.components)::BIGINT AS score
    FROM quantised AS asked JOIN quantised AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY serial ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
