"""DuckDB reference SQL for the two grouping queries, using brute-force pairwise comparison."""

_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
), labelled AS (
    SELECT id, min(other) AS component_id,
           (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach
    GROUP BY id
)"""

SHINGLE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), items AS (
    SELECT id, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
    ]) AS shingles
    FROM split
), postings AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items
), links AS (
    SELECT a.id, b.id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), {_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM items JOIN labelled USING (id)
"""

COSINE_GROUPS_SQL = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x != 0]) > 0
), links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM labelled
"""
