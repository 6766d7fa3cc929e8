WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id, list_dot_product(a.v, b.v)
        / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS cosine
    FROM usable a JOIN usable b
        ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
), links AS (
    SELECT vec_id, other_id FROM pairs WHERE cosine >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other_id FROM reached r JOIN links l ON l.vec_id = r.other_id
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached r GROUP BY vec_id
