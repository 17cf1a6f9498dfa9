"""Straightforward DuckDB SQL reference implementations of some of the `queries`, used as expected results in tests."""

_WORDS_CTE = r"""
    words AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents)"""

QUALITY_MEASURES = rf"""
    WITH {_WORDS_CTE},
    windows AS (SELECT doc_id, first, words[first:first + 4] AS spelled FROM words, range(1, len(words) - 3) r(first)),
    repeated AS (SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
    covered AS (SELECT doc_id, count(DISTINCT first + step) AS n FROM repeated, range(5) r(step) GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM words)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)"""

HIGHEST_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""

WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
    WITH {_WORDS_CTE},
    numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled FROM numbered
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35),
    repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY spelled) > 1),
    covered AS (SELECT DISTINCT doc_id, place + step AS place FROM repeated, range(35) r(step)),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
        FROM numbered ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
           sha256(coalesce(joined, '')) AS kept_sha256
    FROM words LEFT JOIN kept USING (doc_id)"""
