"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_TERMS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)"""

BENCHMARK_MATCHES_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents)
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n, count(*) OVER () AS n_docs, sum(sum(tf)) OVER () AS n_terms
    FROM counts GROUP BY doc_id
), holders AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark)
    JOIN holders USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 50"""

WORD_OCCURRENCES_SQL = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWER_TEXT}, '[a-zÀ-ÿ]+')) AS word FROM documents"""

# Template: format with a query that returns one row per ``word`` occurrence.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word != b.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS m
    FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(m >= 2 * n, other, NULL) AS form, if(m >= 2 * n, m, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), chains AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL"""

SPELLING_VARIANTS_SQL = SPELLING_GROUPS_SQL.format(WORD_OCCURRENCES_SQL)
