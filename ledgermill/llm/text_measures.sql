WITH split AS (
    SELECT
        row_number() OVER () AS document,
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT document, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed
    WINDOW onward AS (PARTITION BY document ORDER BY place)
), repeated AS (
    SELECT document, place FROM windows
    WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY document, triple) > 1
), covered AS (
    SELECT document, count(DISTINCT place + step) AS repeat_words
    FROM repeated, range(3) steps(step)
    GROUP BY document
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (document)
