"""DuckDB reference SQL for the parts of the corpus queries that SQL can express."""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)"""


def _ngram_cte(size: int) -> str:
    """Build a CTE of the ``size``-word n-gram at each position, null if too few words remain."""
    return f"""
windows AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = {size} THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND {size - 1} FOLLOWING
    )
)"""


def _repeat_coverage_cte(size: int, partition_by: str) -> str:
    """Build CTEs that flag words covered by an n-gram repeated within a ``partition_by`` group."""
    return f"""{_ngram_cte(size)}, counted AS (
    SELECT *, count(run) OVER (PARTITION BY {partition_by}) > 1 AS repeated FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING)
               AS hit
    FROM counted
)"""


WORDS_KEPT_AFTER_REPEATS = f"""
WITH {_WORDS_CTE}, {_repeat_coverage_cte(35, "run")}
SELECT doc_id, count(word) AS n_words, count(word) FILTER (hit) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT hit), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BASE_QUALITY_MEASUREMENTS = rf"""
WITH {_WORDS_CTE}, {_repeat_coverage_cte(3, "doc_id, run")}, repeats AS (
    SELECT doc_id, count(*) FILTER (hit) AS n FROM covered GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

CORE_LICENSE_MENTIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM placed
), found AS (
    SELECT doc_id, place, label
    FROM runs JOIN (VALUES ('under the mit license ', 'mit'), ('cc by nc ', 'cc-by-nc'),
                           ('apache license version 2 ', 'apache-2')) AS mentions(phrase, label)
      ON starts_with(run, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""
