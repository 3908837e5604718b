"""DuckDB SQL for results that plain SQL can state, over tables of the same names."""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces
), runs AS (
    SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
    FROM words, (VALUES (1), (2), (3)) AS sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM runs GROUP BY ALL
), candidates AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 10
), inner_phrases AS (
    SELECT lang, array_to_string(w[k:k + 1], ' ') AS phrase, max(a) AS longer FROM candidates, (VALUES (1), (2)) AS starts(k) WHERE size = 3 GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS part, array_to_string(w[k + 1:], ' ') AS rest
    FROM candidates LEFT JOIN inner_phrases USING (lang, phrase), (VALUES (1), (2)) AS places(k)
    WHERE k < size AND coalesce(100 * longer < 50 * a, true)
), scored AS (
    SELECT c.lang, c.phrase, c.a, k, l.f AS l, r.f AS r, (1000000::HUGEINT * c.a * c.a) // (l.f::HUGEINT * r.f) AS score
    FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = c.part JOIN counts r ON r.lang = c.lang AND r.phrase = c.rest
), lowest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM lowest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
