"""Brute-force DuckDB reference implementations of the deduplication and collocation queries.

These compare every pair and every window, so they are only suitable for small tables with
unique ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pointsieve.llm.text_sql import WORD_PATTERN

# Connected components: map each node ``a`` to the ``lowest`` id reachable from it.
# ``links`` must contain every edge in both directions.
_COMPONENTS = """
    reach AS (
        SELECT a, b FROM links
        UNION
        SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
    ),
    components AS (SELECT a, min(b) AS lowest FROM reach GROUP BY a)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT vec_id, label, len(embedding) AS dimensions, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x != 0]) > 0
    ),
    cosines AS MATERIALIZED (
        SELECT one.vec_id AS a, other.vec_id AS b,
            list_cosine_similarity(one.vector, other.vector) AS cosine
        FROM usable one JOIN usable other USING (label, dimensions)
    ),
    links AS (SELECT a, b FROM cosines WHERE a != b AND cosine >= 0.93),
    degrees AS (SELECT a, count(*) AS degree FROM links GROUP BY a),
    {_COMPONENTS}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(lowest, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN (components JOIN degrees USING (a)) ON a = vec_id
"""

REPEATED_PASSAGES = """
WITH
    texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
    places AS (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts),
    windows AS (SELECT doc_id, place, data[place : place + 199] AS passage FROM places),
    judged AS (
        SELECT doc_id, place, hex(passage[1:1]) AS byte,
            octet_length(passage) = 200 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
        FROM windows
    ),
    covered AS (
        SELECT *,
            max(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed
        FROM judged
    ),
    bytes AS (
        SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_cut
        FROM covered
    )
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT follows_cut) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
    texts AS (
        SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents
    ),
    words AS (
        SELECT doc_id, len(list) AS n_words, unnest(list) AS word,
            generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS list FROM texts)
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM words
        QUALIFY place <= greatest(n_words - 3, 1)
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT one.doc_id AS a, other.doc_id AS b
        FROM members one JOIN members other USING (shingle)
        GROUP BY a, b, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ),
    {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON a = doc_id
"""

COLLOCATIONS = rf"""
WITH
    pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM documents, unnest(regexp_split_to_array(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]'
        )) AS split(piece)
    ),
    lengths AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    counts AS MATERIALIZED (
        SELECT lang, phrase, count(*) AS f
        FROM (
            SELECT lang,
                unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
            FROM pieces, range(1, 4) AS sizes(size)
        )
        GROUP BY ALL HAVING f >= 10
    ),
    absorbed AS (
        SELECT part.lang, part.phrase
        FROM (SELECT lang, f, unnest([phrase[1:2], phrase[2:3]]) AS pair FROM counts
            WHERE len(phrase) = 3) longer
        JOIN counts part ON part.lang = longer.lang AND part.phrase = pair
        WHERE 100 * longer.f >= 50 * part.f
    ),
    scored AS (
        SELECT whole.lang, array_to_string(whole.phrase, ' ') AS phrase, whole.f AS a,
            head.f AS l, rest.f AS r,
            (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(phrase))) AS cut
            FROM counts ANTI JOIN absorbed USING (lang, phrase)) whole
        JOIN counts head ON head.lang = whole.lang AND head.phrase = whole.phrase[:cut]
        JOIN counts rest ON rest.lang = whole.lang AND rest.phrase = whole.phrase[cut + 1:]
        QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
    )
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN lengths USING (lang) QUALIFY rank <= 2000
"""
