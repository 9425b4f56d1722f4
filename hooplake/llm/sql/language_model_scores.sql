-- uses: document_words
WITH words AS (
    SELECT doc_id, unnest(lowered) AS word, generate_subscripts(lowered, 1) AS place FROM document_words
), histories AS (
    SELECT *, lag(word) OVER text_order || ' ' AS one_back, lag(word, 2) OVER text_order || ' ' AS two_back
    FROM words
    WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), grams AS (
    SELECT doc_id, place, n, context, context || word AS gram
    FROM (SELECT *, unnest([1, 2, 3]) AS n, unnest(['', one_back, two_back || one_back]) AS context FROM histories)
    WHERE context IS NOT NULL
), elsewhere AS (
    SELECT doc_id, gram, sum(count(*)) OVER (PARTITION BY gram) - count(*) AS times
    FROM (SELECT doc_id, gram FROM grams UNION ALL SELECT doc_id, '' FROM words)
    GROUP BY doc_id, gram
), scores AS (
    SELECT
        grams.doc_id,
        max(n) AS tried,
        coalesce(max(n) FILTER (whole.times > 0), 0) AS known,
        coalesce(
            arg_max(whole.times / history.times, n) FILTER (whole.times > 0), 1 / (max(history.times) + 1)
        ) AS frequency
    FROM grams
    JOIN elsewhere whole ON whole.doc_id = grams.doc_id AND whole.gram = grams.gram
    JOIN elsewhere history ON history.doc_id = grams.doc_id AND history.gram = rtrim(context, ' ')
    GROUP BY grams.doc_id, place
)
SELECT
    doc_id,
    count(tried) AS n_words,
    count(*) FILTER (known < tried) AS n_backed_off,
    count(*) FILTER (known = 0) AS n_unknown,
    coalesce(sum(log10(frequency * pow(0.4, tried - known))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
