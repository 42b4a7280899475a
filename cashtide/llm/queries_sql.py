"""DuckDB equivalents of the :mod:`cashtide.llm.queries` reports that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
        ]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents)
    ), members AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

WORDS_OUTSIDE_REPEATS = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents)
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS run FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), judged AS (
        SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    ), marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

_TERM_PATTERN = r"'[^\x00-\x40\x5B-\x60\x7B-\x7F]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

SOURCE_DIVERGENCES = f"""
    WITH docs AS MATERIALIZED (
        SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_TERM_PATTERN}) AS terms
        FROM documents
    ), uses AS MATERIALIZED (
        SELECT doc_id, lang, source, unnest(terms) AS term FROM docs
    ), sources AS (
        SELECT DISTINCT lang, source FROM docs
    ), vocabulary AS (
        SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
        FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
    ), shares AS MATERIALIZED (
        SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
        FROM (
            SELECT lang, source, term, q, count(doc_id) AS n
            FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
        )
    ), findings AS (
        SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
        FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
        LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
        LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
        GROUP BY ALL
        UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM findings QUALIFY part = 'pair' OR rank <= 50"""

BENCHMARK_OVERLAPS = f"""
    WITH docs AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS words FROM documents
    ), grams AS MATERIALIZED (
        SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
               unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]) AS gram
        FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS words FROM benchmark)
        WHERE len(words) > 0
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
               unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS gram
        FROM docs, (SELECT DISTINCT width FROM grams)
    ), hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM windows JOIN grams USING (gram)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
