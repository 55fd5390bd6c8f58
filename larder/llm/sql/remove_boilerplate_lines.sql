WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
            lead(word, 4) OVER text) AS shingle
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
), copies AS (
    SELECT doc_id, min(reached) AS original FROM reachable GROUP BY doc_id
), split AS (
    SELECT doc_id, original, source, string_split(text, chr(10)) AS lines FROM documents JOIN copies USING (doc_id)
), placed AS (
    SELECT doc_id, original, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM placed
), counted AS (
    SELECT bare, arg_min(source, doc_id) AS source FROM trimmed
    WHERE bare <> '' AND source IS NOT NULL
    GROUP BY bare, original
), marked AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS common,
        bare IN (SELECT bare FROM counted GROUP BY bare HAVING count(DISTINCT source) >= 10) AS widespread
    FROM trimmed
), endangered AS (
    SELECT doc_id, original, 100 * sum(length(bare) * widespread::INT) < 80 * sum(length(bare)) AS disputed,
        regexp_extract_all(translate(
            string_agg(line, ' ' ORDER BY place) FILTER (NOT widespread),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '[^\x20\x09-\x0D]+') AS rest
    FROM marked
    GROUP BY doc_id, original
    HAVING 100 * sum(length(bare) * common::INT) >= 80 * sum(length(bare))
), claims AS (
    SELECT bare, original AS claimant, disputed,
        list_distinct([array_to_string(rest[n : n + 4], ' ') FOR n IN range(1, len(rest) - 3)]) AS own
    FROM (SELECT bare, min(doc_id) AS doc_id FROM marked WHERE widespread GROUP BY bare) JOIN endangered USING (doc_id)
), holders AS (
    SELECT bare, source, own, (SELECT list(shingle) FROM shingles WHERE shingles.doc_id = marked.doc_id) AS held
    FROM marked JOIN claims USING (bare)
    WHERE disputed AND original <> claimant
), refuted AS (
    SELECT bare FROM holders
    WHERE 100 * len(list_intersect(own, coalesce(held, []))) < 20 * len(own)
    GROUP BY bare
    HAVING count(DISTINCT source) >= 10
), judged AS (
    SELECT doc_id, line, place, widespread AND original IS DISTINCT FROM claimant AS removed
    FROM marked LEFT JOIN (SELECT * FROM claims ANTI JOIN refuted USING (bare)) USING (bare)
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
