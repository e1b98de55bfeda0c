WITH docs AS (
  SELECT doc_id, source, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), lines AS (
  SELECT doc_id, source, text_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
    regexp_replace(
      trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g'
    ) AS normalised
  FROM (SELECT doc_id, source, md5(body) AS text_id, unnest(string_split(body, chr(10))) AS line FROM docs)
  WHERE n_words > 0
), frequent AS (
  SELECT source, normalised FROM lines GROUP BY source, normalised
  HAVING count(DISTINCT text_id) > 4
), by_lines AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(f.normalised) AS n_removed,
    sum(if(f.normalised IS NULL, n_words, 0)) AS n_left
  FROM lines l LEFT JOIN frequent f
    ON l.normalised = f.normalised AND l.source IS NOT DISTINCT FROM f.source
  GROUP BY doc_id
), windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
  SELECT doc_id, count(DISTINCT place + step) AS n_repeated
  FROM (FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
    range(3) AS steps(step)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  coalesce(n_dup_lines, 0) AS n_dup_lines,
  coalesce(n_repeated, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  NOT base_failed AND n_left >= 25 AND 100 * n_left >= 30 * n_words AS kept,
  coalesce(n_removed, 0) AS n_lines_removed,
  coalesce(n_left, 0)::BIGINT AS n_words_left
FROM docs LEFT JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
