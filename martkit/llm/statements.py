"""Straightforward DuckDB reference queries defining the expected output of three reports. Run only by tests."""

WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

REPETITION_FILTER_SQL = rf"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS whole, {WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM placed),
grams AS (
    SELECT doc_id, n, place, count(*) OVER same AS times, place > min(place) OVER same AS is_later
    FROM (SELECT *, unnest([3, 4, 5, 7, 10]) AS n FROM ahead) WHERE len(next_words) >= n
    WINDOW same AS (PARTITION BY doc_id, next_words[:n])),
inside AS (
    SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place
    FROM grams WHERE if(n = 3, times > 1, is_later)),
covered AS (
    SELECT doc_id, count(*) FILTER (n = 3) AS repeat_words,
           sum(length(word)) FILTER (n = 4) AS in_4, sum(length(word)) FILTER (n = 5) AS in_5,
           sum(length(word)) FILTER (n = 7) AS in_7, sum(length(word)) FILTER (n = 10) AS in_10
    FROM inside JOIN placed USING (doc_id, place) GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) - 1 AS again, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
    FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM docs) GROUP BY doc_id, line),
doubled AS (
    SELECT doc_id, sum(again) AS dup_lines, sum(again * chars) AS in_lines FROM lines WHERE chars > 0 GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0)::BIGINT AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           list_transform([in_lines, in_4, in_5, in_7, in_10], lambda chars: coalesce(chars, 0)::DOUBLE) AS repeated
    FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN doubled USING (doc_id)),
shared AS (SELECT *, list_transform(repeated, lambda chars: chars / greatest(word_chars, 1)) AS s FROM measured)
SELECT * EXCLUDE (repeated, s),
       NOT base_failed AND s[1] <= 0.2 AND s[2] <= 0.26 AND s[3] <= 0.24 AND s[4] <= 0.22 AND s[5] <= 0.2 AS kept,
       s[1] AS dup_line_share, s[2] AS dup_4gram_share, s[3] AS dup_5gram_share, s[4] AS dup_7gram_share,
       s[5] AS dup_10gram_share
FROM shared
"""

URL_FILTER_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1) AS raw_host,
           translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
