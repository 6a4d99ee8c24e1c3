"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

from tillroll.llm.license_templates import KEY_PHRASES

_WORDS_SQL = r"""
SELECT doc_id, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents"""

_WORD_POSITIONS_SQL = """
SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split"""


def _ngrams_sql(width: int) -> str:
    return f"""
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
    QUALIFY count(*) OVER ahead = {width}"""


def _license_words_sql(text: str) -> str:
    lowered = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return rf"regexp_extract_all({lowered}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


REPEATED_PASSAGES = f"""
WITH split AS ({_WORDS_SQL}), placed AS ({_WORD_POSITIONS_SQL}), repeats AS (
    FROM ({_ngrams_sql(13)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM split) LEFT JOIN placed USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

KEY_PHRASE_POSITIONS = f"""
WITH split AS (SELECT doc_id, {_license_words_sql("coalesce(text, '')")} AS words FROM documents),
placed AS ({_WORD_POSITIONS_SQL}), phrases AS (
    SELECT label, array_to_string({_license_words_sql("phrase")}, ' ') AS run
    FROM (VALUES {", ".join(map(str, KEY_PHRASES))}) listed(label, phrase)
), found AS (
    FROM (({_ngrams_sql(3)}) UNION ALL ({_ngrams_sql(4)})) JOIN phrases USING (run)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) - 1 AS first_word,
       max(place) - 1 AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY ALL"""

BASE_QUALITY_COUNTS = rf"""
WITH split AS ({_WORDS_SQL}), placed AS ({_WORD_POSITIONS_SQL}), repeats AS (
    FROM ({_ngrams_sql(3)}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)"""
