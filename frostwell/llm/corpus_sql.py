"""Reference SQL (DuckDB) for corpus queries, over a view named ``documents``."""

SOURCE_TERMS_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT id, lang, source, unnest(words) AS term FROM docs),
frequent AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN frequent USING (lang) LEFT JOIN counts USING (lang, source, term)),
sums AS (
    SELECT *, sum(n) OVER (PARTITION BY lang, source) AS source_total, count(*) OVER (PARTITION BY lang, source) AS terms,
           sum(n) OVER (PARTITION BY lang, term) AS lang_n, sum(n) OVER (PARTITION BY lang) AS lang_total
    FROM cells),
shares AS (
    SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // (source_total + 2 * terms)::HUGEINT AS p,
           1 + 1000000000 * (lang_n + 2)::HUGEINT // (lang_total + 2 * terms)::HUGEINT AS q
    FROM sums),
apart AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
