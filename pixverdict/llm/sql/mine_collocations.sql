-- Each language's 2,000 best phrases, from a plain count of all runs of one to four words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), runs AS (
    SELECT lang, unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces), range(1, 5) AS widths(width)
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM runs GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), holders AS (
    SELECT lang, words[i:j] AS part, max(a) AS longer
    FROM candidates, range(1, 4) AS starts(i), range(2, 5) AS ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL
), cuts AS (
    SELECT lang, words, a, k, words[:k] AS head, words[k + 1:] AS rest
    FROM candidates, range(1, 4) AS places(k) WHERE k < len(words)
), weakest AS (
    SELECT c.lang, c.words, a, heads.f AS l, rests.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN counts heads ON heads.lang = c.lang AND heads.words = c.head
    JOIN counts rests ON rests.lang = c.lang AND rests.words = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), whole AS (
    SELECT w.*, array_to_string(words, ' ') AS phrase
    FROM weakest w LEFT JOIN holders h ON h.lang = w.lang AND h.part = w.words
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM whole JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
