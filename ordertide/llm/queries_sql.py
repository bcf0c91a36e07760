"""DuckDB reference SQL for corpus queries fully expressible in SQL, using all-pairs comparison."""


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


# Connected components of `ids` and symmetric `links`, labelled by the smallest reachable id.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM ids
    UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
vectors AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM vectors a JOIN vectors b ON a.id <> b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END),
{_COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id"""

URL_FILTER = f"""
WITH rules(verdict, domain, prefix) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT row_number() OVER () AS row, page_id,
        {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(domain || prefix) DESC) = 1"""

_WORDS = rf"""regexp_extract_all({_ascii_lower("coalesce(text, '')")},
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DECONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ')
        FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM items WHERE n > 0),
positions AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM positions),
grams AS (
    SELECT doc_id, place, n, array_to_string(words[:n], ' ') AS gram
    FROM ahead, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS place
        FROM grams JOIN windows USING (n, gram))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

MINHASH_NEAR_DEDUP = rf"""
WITH RECURSIVE ids AS MATERIALIZED (
    SELECT doc_id AS id,
        regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words,
        CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
            [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) END AS own
    FROM documents),
shingles AS (SELECT id, len(own) AS size, unnest(own) AS shingle FROM ids),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(own) AS n_shingles, component_id, id = component_id AS kept
FROM ids JOIN components USING (id)"""
