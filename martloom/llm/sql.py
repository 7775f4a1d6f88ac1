"""DuckDB reference queries for the job outputs, written for clarity rather than scale.

Tests validate the jobs against these queries. The last two omit columns that depend on a fitted model or a parser.
"""

CHAT_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place,
        replace(regexp_replace(role, '<(\\*\|)', '<\\\1', 'g'), chr(10), '<|newline|>') AS shown_role,
        regexp_replace(text, '<(\\*\|)', '<\\\1', 'g') AS shown_text
    FROM turns
), chats AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS listing,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS loss,
        count(*) FILTER (shown_role <> role OR shown_text <> text) AS n_escaped,
        string_agg('<|im_start|>' || shown_role || chr(10) || shown_text || '<|im_end|>' || chr(10), '' ORDER BY place)
            AS formatted
    FROM shown GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    length(formatted) AS formatted_chars, n_escaped
FROM chats
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT true AS asks, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT asks, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT asks GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * documents // all_terms))))::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus
    WHERE asks GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed FROM numbered
), marked AS (
    SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS removed FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
        count(*) FILTER (removed) AS n_removed
    FROM marked GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS content
    FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

CORE_NOTICE_POSITIONS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER w] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS found
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(found, '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
"""
