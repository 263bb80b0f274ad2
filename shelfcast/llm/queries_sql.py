"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used in tests."""

from __future__ import annotations

_WORD = r"'[^\x20\x09-\x0D]+'"

# Connected components: given nodes(id) and symmetric edges links(a, b), label each node with the
# smallest reachable id.
_COMPONENTS_CTE = """
reached(id, root) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT b, root FROM reached JOIN links ON a = id WHERE root < b
),
components AS (SELECT id, min(root) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
    )) AS shingle
    FROM split WHERE len(words) > 0
),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
in_common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM in_common JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND CASE
        WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.93
    END
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON a = id GROUP BY ALL
"""

# Water-filling allocation: with sources sorted by cap / weight, capping any prefix gives the rest a
# share per unit of weight no larger than the final one, so the maximum is the final share.
SOURCE_MIX = f"""
WITH
sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD})) AS size,
        coalesce(doc_id::VARCHAR, md5(coalesce(text, ''))) AS key,
        ('0x' || left(md5('0:' || key), 13))::BIGINT / pow(16, 13) AS draw
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 3 * sum(size)::DOUBLE AS cap,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
shares AS (
    SELECT (sum(source_size) OVER () - sum(cap) OVER tighter + cap)
        / (sum(weight) OVER () - sum(weight) OVER tighter + weight) AS share
    FROM sources WINDOW tighter AS (ORDER BY cap / weight, source ROWS UNBOUNDED PRECEDING)
),
targets AS (SELECT *, least(cap, weight * (SELECT max(share) FROM shares)) AS target FROM sources),
rates AS (SELECT *, coalesce(target / nullif(source_size, 0), 0) AS rate FROM targets)
SELECT doc_id, size, source_size, target,
    size * (floor(rate)::BIGINT + (draw < rate - floor(rate))::BIGINT) AS taken
FROM sized JOIN rates ON sized.source IS NOT DISTINCT FROM rates.source
"""

QUALITY_RULE_VERDICTS = rf"""
WITH
split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)
),
repeated AS (
    SELECT doc_id, i FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 10 * n_symbols <= n_words
        AND 10 * len(list_filter(words, lambda x: regexp_matches(x, '\pL'))) >= 8 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦]\s')))
            <= 9 * len(lines)
        AND 10 * len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)\s*$')))
            <= 3 * len(lines) AS kept
FROM split LEFT JOIN covered USING (doc_id)
"""
