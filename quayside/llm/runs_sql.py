"""DuckDB reference queries that define the expected output of the corpus runs, where SQL can express it."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS steps
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT asked.vec_id AS query_id, offered.vec_id,
               coalesce(list_sum(list_transform(asked.steps, lambda x, i: x * offered.steps[i])), 0)::BIGINT AS score
        FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 20 = 0) asked
        JOIN vectors offered ON offered.vec_id <> asked.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 20"""
