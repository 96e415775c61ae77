-- Stupid-backoff trigram scores of each document under the counts of all the others, with one row per n-gram.
WITH
worded AS (
    SELECT doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^[:space:][:punct:]\x{80}-\x{BF}\x{2000}-\x{2FFF}]+') AS words
    FROM documents
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
ngrams AS (
    SELECT doc_id, place, word AS one, lag(word) OVER by_place || ' ' || word AS two,
           lag(word, 2) OVER by_place || ' ' || lag(word) OVER by_place || ' ' || word AS three
    FROM tokens
    WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM ngrams
),
scored AS (
    SELECT doc_id,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER by_place
                WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER by_place
                ELSE pow(0.4, least(place, 3) - 1) * greatest(c1::DOUBLE, 0.4) / greatest(c0, 1) END AS score
    FROM counted
    WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
