"""DuckDB reference SQL for the word-level corpus queries, using brute-force joins on every word window."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(
    table: str, key: str, text_expr: str, word_pattern: str, width: int
) -> str:
    """Build a subquery of words with position ``place``, text word count ``size`` and forward window ``phrase``."""
    return f"""(
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
        FROM (SELECT {key}, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT {key}, regexp_extract_all({text_expr}, {word_pattern}) AS words FROM {table})))"""


JACCARD_COMPONENTS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, phrase FROM {_word_windows_sql("documents", "doc_id", _LOWERCASE_TEXT, _WORD, 5)}
        WHERE place = 1 OR place + 4 <= size),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (phrase)
              GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

SUBSTRING_DEDUP = f"""
    WITH marked AS (
        SELECT doc_id, place, word, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
        FROM (SELECT *, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
              FROM {_word_windows_sql("documents", "doc_id", _TEXT, _WORD, 50)}))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
    WITH words AS MATERIALIZED {_word_windows_sql("documents", "doc_id", _LOWERCASE_TEXT, _ALPHANUMERIC_WORD, 10)},
    hits AS MATERIALIZED (
        SELECT doc_id, item_id::VARCHAR AS item,
               unnest(range(words.place, words.place + least(items.size, 10))) AS place
        FROM words JOIN {_word_windows_sql("benchmark", "item_id", _LOWERCASE_TEXT, _ALPHANUMERIC_WORD, 10)} items
            ON items.word = words.word AND starts_with(words.phrase || ' ', items.phrase || ' ')
        WHERE items.place = 1 OR items.place + 9 <= items.size),
    found AS (
        SELECT doc_id, list_sort(list_distinct(list(item))) AS items, list_distinct(list(place)) AS places
        FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
    SELECT doc_id, (SELECT count(*) FROM words WHERE words.doc_id = found.doc_id) AS n_words, len(places) AS n_hit,
           len(items) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AS contaminated,
           len([place FOR place IN places IF NOT list_contains(places, place - 1)]) AS n_spans
    FROM found"""
