"""DuckDB SQL reference implementations of the exact deduplication operators, written for clarity rather than scale."""

from retail_lake.functions.sql import with_ctes

WORD = r"'[^\x20\x09-\x0D]+'"
LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Map each node in the ``links`` table to the smallest node in its connected component.
CONNECTED_COMPONENTS = """
    WITH RECURSIVE reach(node, other) AS (
        SELECT node, node FROM links UNION SELECT r.node, l.other FROM reach r JOIN links l ON r.other = l.node)
    SELECT node, min(other) AS smallest FROM reach GROUP BY node"""

REPEATED_BYTES = with_ctes(
    """
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
           count(*) FILTER (gone AND NOT follows) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
    FROM documents
    LEFT JOIN (SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows FROM marked)
    USING (doc_id) GROUP BY doc_id""",
    bytes="""
        SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents)""",
    windows="""
        SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place
                                             ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS content
        FROM bytes""",
    marked="""
        SELECT doc_id, place, byte, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
        FROM (SELECT *, strlen(content) = 200
                        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
              FROM windows)""",
)

REPEATED_PASSAGES = with_ctes(
    """
    SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id""",
    words=f"""
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
        FROM (SELECT doc_id, regexp_extract_all(text, {WORD}) AS words FROM documents)""",
    windows="""
        SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                              ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS content
        FROM words""",
    marked="""
        SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
        FROM (SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows)""",
)

DOCUMENT_GROUPS = with_ctes(
    """
    SELECT doc_id, n_shingles, coalesce(smallest, doc_id) AS component_id, component_id = doc_id AS kept
    FROM sizes LEFT JOIN reached ON node = doc_id""",
    shingles=f"""
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
              FROM (SELECT doc_id, regexp_extract_all({LOWER_TEXT}, {WORD}) AS words FROM documents))
        QUALIFY place = 1 OR place + 4 <= size""",
    sizes="SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL",
    links="""
        SELECT node, other
        FROM (SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = node JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)""",
    reached=CONNECTED_COMPONENTS,
)

EMBEDDING_GROUPS = with_ctes(
    """
    SELECT vec_id, (SELECT count(*) FROM links l WHERE l.node = vec_id) AS n_links,
           coalesce(smallest, vec_id) AS component_id, component_id = vec_id AS kept
    FROM embeddings LEFT JOIN reached ON node = vec_id""",
    usable="""
        SELECT vec_id, embedding::DOUBLE[] AS point FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0""",
    links="""
        SELECT a.vec_id AS node, b.vec_id AS other FROM usable a, usable b
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.point, b.point) >= 0.9""",
    reached=CONNECTED_COMPONENTS,
)
