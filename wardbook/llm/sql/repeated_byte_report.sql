-- Every byte of every document, marked if the 400 bytes from there on start somewhere else too.
-- Beside that, the words covered by a run of 51 that another document has too.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), places AS (
    SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts
), strings AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte, md5(bytes[place:place + 399]) AS string,
           place + 399 <= octet_length(bytes) AS is_whole
    FROM places
), starts AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY string) > 1 AS repeated FROM strings
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
), split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), passages AS (
    SELECT doc_id, word, md5(array_to_string(words[word:word + 50], ' ')) AS passage
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 49)) AS word FROM split)
), shared AS (
    SELECT doc_id, least(word - lag(word, 1, -51) OVER (PARTITION BY doc_id ORDER BY word), 51) AS new_words
    FROM passages
    WHERE passage IN (SELECT passage FROM passages GROUP BY passage HAVING min(doc_id) < max(doc_id))
), shared_totals AS (
    SELECT doc_id, sum(new_words)::BIGINT AS shared_words FROM shared GROUP BY doc_id
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256,
       coalesce(any_value(shared_words), 0) AS n_shared_words
FROM documents LEFT JOIN runs USING (doc_id) LEFT JOIN shared_totals USING (doc_id)
GROUP BY doc_id
