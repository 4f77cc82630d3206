"""Reference implementations of selected queries in plain DuckDB SQL.

The queries compare texts directly, without hashes or an index, and share no code with the Spark
jobs, so the two can be tested against each other. Input tables are read by their original names.
"""

FORMATTED_CHATS_SQL = r"""
WITH said AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
),
numbered AS (
    SELECT *,
        row_number() OVER so_far AS place,
        list([role, text]) OVER so_far AS history,
        count(*) OVER (PARTITION BY conv_id) AS n_turns
    FROM said
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text))
),
maximal AS (
    SELECT min(conv_id) AS kept_id, count(*) AS copies
    FROM numbered
    ANTI JOIN (SELECT history FROM numbered WHERE place < n_turns) USING (history)
    WHERE place = n_turns
    GROUP BY history
),
written AS (
    SELECT conv_id, n_turns, copies, place, (place - 1) // 1000 AS part,
        '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10)
            AS header,
        regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' || chr(10)
            AS body,
        role = 'assistant' AS is_trained
    FROM numbered
    JOIN maximal ON conv_id IS NOT DISTINCT FROM kept_id
),
placed AS (
    SELECT *, sum(length(header || body)) OVER (PARTITION BY conv_id, part ORDER BY place) AS stop
    FROM written
)
SELECT conv_id, n_turns, copies, part,
    string_agg(header || body, '' ORDER BY place) AS text,
    coalesce(
        string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY place) FILTER (is_trained), ''
    ) AS trained_spans
FROM placed
GROUP BY conv_id, n_turns, copies, part
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
),
item_starts AS (
    SELECT item_id, words, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
),
windows AS (
    SELECT DISTINCT item_id, words[start : start + 9] AS phrase FROM item_starts
),
sized AS (
    SELECT row_id, words, unnest((SELECT list(DISTINCT len(phrase)) FROM windows)) AS size FROM docs
),
passages AS (
    SELECT row_id,
        unnest(starts) AS start,
        unnest([words[n : n + size - 1] FOR n IN starts]) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - size + 1) AS starts FROM sized)
),
hit_words AS (
    SELECT row_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
    FROM passages
    JOIN windows USING (phrase)
),
hits AS (
    SELECT row_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY row_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs
LEFT JOIN hits USING (row_id)
"""
