"""Brute-force reference implementations of the corpus jobs in DuckDB SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM numbered
), repeats AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LETTER_RUNS = rf"""
SELECT doc_id, unnest(regexp_extract_all({_LOWER_CASE}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word FROM documents
"""

# Continuation of a WITH RECURSIVE query that already defines the ``occurrences`` CTE.
VARIANTS_OF_OCCURRENCES = """
words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), nearest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           IF(other_n >= 5 * n, other, NULL) AS form, IF(other_n >= 5 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN nearest USING (word)
), followed(word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL
    SELECT followed.word, onward, form FROM followed JOIN forms ON forms.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN followed USING (word) WHERE onward IS NULL
"""

SPELLING_VARIANTS = (
    f"WITH RECURSIVE occurrences AS ({LETTER_RUNS}), {VARIANTS_OF_OCCURRENCES}"
)

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang, regexp_extract_all(part, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWER_CASE}, '[.,;:!?\x0A-\x0D]')) AS part FROM documents)
), runs AS (
    SELECT lang, one, lead(one) OVER onward AS two, lead(one, 2) OVER onward AS three
    FROM (SELECT piece, lang, unnest(words) AS one, unnest(range(len(words))) AS place FROM pieces)
    WINDOW onward AS (PARTITION BY piece ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS phrase FROM runs)
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 10 AND contains(phrase, ' ')
), around AS (
    SELECT lang, a AS longer, unnest([array_to_string(words[:2], ' '), array_to_string(words[2:], ' ')]) AS phrase
    FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM around WHERE lang = c.lang AND phrase = c.phrase AND 100 * longer >= 50 * c.a)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r,
           (1000000 * a::HUGEINT * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
              JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM runs GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
