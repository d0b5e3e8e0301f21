"""Brute-force DuckDB reference queries for some of the jobs. The tests compare job output against their results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CONTAMINATION_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items),
doc_words AS (SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
doc_windows AS (
    SELECT row_id, width, place, array_to_string(onward[1:width], ' ') AS phrase
    FROM (
        SELECT *,
            list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS onward
        FROM doc_words)
    JOIN (SELECT DISTINCT width FROM items) ON width <= len(onward)),
hit_words AS (
    SELECT row_id, item_id, unnest(range(place, place + width)) AS word
    FROM doc_windows JOIN item_windows USING (phrase)),
hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        CASE WHEN len(words) < 2 THEN words
            ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) END AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
members AS MATERIALIZED (SELECT row_id, len(shingles) AS n, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT a.row_id, b.row_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
    GROUP BY a.row_id, b.row_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT row_id, doc_id AS reached_id FROM docs
    UNION SELECT other, reached_id FROM reached JOIN links USING (row_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN (SELECT row_id, min(reached_id) AS component_id FROM reached GROUP BY row_id) USING (row_id)
"""

COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
onward AS (
    SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS words
    FROM (
        SELECT lang, piece, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT *, row_number() OVER () AS piece FROM pieces))),
frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, unnest([array_to_string(words[:k], ' ') FOR k IN range(1, len(words) + 1)]) AS phrase FROM onward)
    GROUP BY lang, phrase HAVING count(*) >= 100),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
inner_phrases AS (
    SELECT lang, a, unnest(flatten([
        [array_to_string(words[i:j], ' ') FOR j IN range(i, len(words) + 1) IF j - i + 1 < len(words)]
        FOR i IN range(1, len(words) + 1)])) AS phrase
    FROM frequent),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent own
    WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = own.lang AND i.phrase = own.phrase AND i.a >= own.a)),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, n,
        (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts JOIN sizes USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = array_to_string(cuts.words[:k], ' ')
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(cuts.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

_TERMS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

TOP_DOCUMENTS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_TERMS_SQL} AS terms FROM documents WHERE len(terms) > 0),
corpus AS (SELECT count(*) AS documents, sum(len(terms))::BIGINT AS all_terms FROM docs),
postings AS MATERIALIZED (
    SELECT row_id, doc_id, term, count(*) AS tf, 50 + 50 * n * documents // all_terms AS m
    FROM (SELECT row_id, doc_id, len(terms) AS n, unnest(terms) AS term FROM docs), corpus GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term),
asked AS (
    SELECT item, item_id, unnest(list_distinct({_TERMS_SQL})) AS term
    FROM (SELECT item_id, text, row_number() OVER () AS item FROM benchmark)),
scores AS (
    SELECT item, item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term)
    GROUP BY item, item_id, row_id, doc_id HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS FIRST)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 50
"""
