"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_SPACED_WORDS_SQL = (
    r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*')"
)
_LEADING_WHITESPACE_SQL = r"regexp_extract(text, '^[\x20\x09-\x0D]*')"

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

_COVERED_WORDS_CTE = f"""
WITH words AS (SELECT doc_id, unnest(list) AS word, unnest(spaced) AS spaced, generate_subscripts(list, 1) AS place
               FROM (SELECT doc_id, {_WORDS_SQL} AS list, {_SPACED_WORDS_SQL} AS spaced FROM documents)),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = {{width}} THEN string_agg(word, ' ') OVER ahead END AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {{width}} - 1 FOLLOWING)),
judged AS (SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {{width}} - 1 PRECEDING) AS goes
    FROM judged)"""

WORDS_OUTSIDE_SHORT_REPEATS = f"""{_COVERED_WORDS_CTE.format(width=13)}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

WORDS_OUTSIDE_LONG_REPEATS = f"""{_COVERED_WORDS_CTE.format(width=50)},
runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM covered WHERE goes),
edges AS (SELECT doc_id, min(place) - 1 AS opens, max(place) AS closes FROM runs GROUP BY doc_id, run),
cuts AS (SELECT doc_id, list(struct_pack(start := opens, "end" := closes) ORDER BY opens) AS found
         FROM edges GROUP BY doc_id),
kept AS (SELECT doc_id, count(*) AS total, count(*) FILTER (goes) AS gone,
                string_agg(spaced, '' ORDER BY place) FILTER (NOT goes) AS rest
         FROM covered GROUP BY doc_id)
SELECT doc_id, coalesce(total, 0) AS n_words, coalesce(gone, 0) AS n_removed, coalesce(found, []) AS spans,
       {_LEADING_WHITESPACE_SQL} || coalesce(rest, '') AS text
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""
