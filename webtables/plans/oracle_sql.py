"""DuckDB statements that state what some jobs return, as independent checks.

Each statement reads the stored tables as views named after them
(`term_pairs`, `summary_responses`, ...) and returns the job's columns. They
are written from the rules, not from the Spark code: DuckDB's regexes are RE2
and its `lower` differs from Python's on dotted capital I and final sigma, so
`PY_LOWER` adjusts for both.
"""

from __future__ import annotations

# Python's 29 white-space code points, as an RE2 class.
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def N(x: str) -> str:
    """One normalization pass."""
    s = f"regexp_replace(coalesce({x}, ''), '{WS}+', ' ', 'g')"
    s = f"regexp_replace({s}, '\\[\\p{{Nd}}+\\]', '', 'g')"
    s = f"regexp_replace({s}, '(?i)\\([^)]*edit[^)]*\\)', '', 'g')"
    return f"trim({s}, ' ')"


def STRIP(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def PY_LOWER(x: str) -> str:
    s = f"regexp_replace({x}, 'İ', 'i̇', 'g')"
    s = f"regexp_replace({s}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower({s})"


PLACEHOLDERS = "('—', '-', 'n/a', 'none')"
BLOCKED = ["see also", "references", "external links", "notes", "male", "female", "young", "group", "adjective"]


def PLAUSIBLE(x: str) -> str:
    terms = " OR ".join(f"contains({PY_LOWER(x)}, '{t}')" for t in BLOCKED)
    return f"(length({x}) >= 2 AND NOT ({terms}))"


E, V = STRIP("entity"), STRIP("value")

REASON = f"""CASE
  WHEN entity IS NULL OR value IS NULL OR {E} = '' OR {V} = '' THEN 'missing_field'
  WHEN NOT {PLAUSIBLE(E)} THEN 'bad_entity'
  WHEN length({V}) < 2 OR {PY_LOWER(V)} IN {PLACEHOLDERS} THEN 'bad_value'
  WHEN {PY_LOWER(E)} = {PY_LOWER(V)} THEN 'same_text'
END"""

VALID_PAIRS = f"SELECT * FROM term_pairs WHERE ({REASON}) IS NULL"

DEDUPED_PAIRS = f"""SELECT ord, entity, value, link, image_url FROM (
  SELECT *, row_number() OVER (PARTITION BY {PY_LOWER(N('entity'))}, {PY_LOWER(N('value'))} ORDER BY ord) AS rn
  FROM ({VALID_PAIRS})) WHERE rn = 1"""

PROCESSED_PAIRS = f"""SELECT ord, entity, value, link, image_url,
  {N('entity')} AS entity_normalized, {N('value')} AS value_normalized
  FROM ({DEDUPED_PAIRS})"""

PROFILES = f"""SELECT entity, list_sort(list(DISTINCT value)) AS value_list,
  CAST(count(DISTINCT value) AS BIGINT) AS value_count,
  arg_min(link, CASE WHEN coalesce(link, '') <> '' THEN ord END) AS link,
  arg_min(image_url, CASE WHEN coalesce(image_url, '') <> '' THEN ord END) AS image_url,
  CAST(NULL AS VARCHAR) AS image_path, false AS has_image, min(ord) AS first_ord
FROM (SELECT {STRIP('entity')} AS entity, {STRIP('value')} AS value, link, image_url, ord FROM ({DEDUPED_PAIRS}))
WHERE entity <> '' AND value <> ''
GROUP BY entity"""

THUMB = """CASE WHEN status BETWEEN 200 AND 399 AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND json_type(body, '$.thumbnail') = 'OBJECT'
  AND json_type(body, '$.thumbnail.source') = 'VARCHAR'
  AND json_extract_string(body, '$.thumbnail.source') <> ''
  THEN json_extract_string(body, '$.thumbnail.source') END"""

LOOKUP = f"""SELECT url, arg_min(request_id, (requested_at, request_id)) AS first_request_id,
  arg_min_null({THUMB}, (requested_at, request_id)) AS image_url, CAST(count(*) AS BIGINT) AS n_requests
FROM summary_responses GROUP BY url"""

LOOKUP_URL = "CASE WHEN coalesce(link, '') <> '' THEN 'https://api.atlas.wiki.test/rest/page/summary/' || url_encode(link) END"

ASSET_URL = """CASE WHEN coalesce(image_url, '') <> '' THEN image_url
  ELSE 'http://files.commons.test/wiki/File:' || replace(entity, ' ', '_') || '.jpg' END"""


def SLUG(x: str) -> str:
    s = f"regexp_replace({x}, '[<>:\"/\\\\|?*]', '_', 'g')"
    s = f"regexp_replace({PY_LOWER(STRIP(s))}, '{WS}+', '_', 'g')"
    s = f"substring(regexp_replace({s}, '^_+|_+$', '', 'g'), 1, 50)"
    return f"CASE WHEN {s} = '' THEN 'unknown_animal' ELSE {s} END"


def EXT(u: str) -> str:
    path = f"regexp_extract({u}, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1)"
    path = f"regexp_replace(regexp_replace({path}, ';[^/]*$', ''), '/+$', '')"
    suf = f"lower(regexp_extract({path}, '[^/](\\.[^./]+)$', 1))"
    return f"CASE WHEN {suf} IN ('.jpg', '.jpeg', '.png', '.gif', '.webp', '.svg') THEN {suf} ELSE '.jpg' END"


ASSET_PATHS = f"""SELECT ord, asset_url, file_name,
  'assets/' || substring(sha256(asset_url), 1, 2) || '/' || substring(sha256(asset_url), 1, 16) || '_' || file_name AS path
FROM (SELECT ord, asset_url, {SLUG('entity')} || '_image' || {EXT('asset_url')} AS file_name
      FROM (SELECT ord, entity, {ASSET_URL} AS asset_url FROM ({PROCESSED_PAIRS})))"""

PLAN = f"""SELECT p.path, min(p.asset_url) AS asset_url, min(p.file_name) AS file_name,
  CASE WHEN max(s.n_bytes) > 0 THEN 'skipped' ELSE 'pending' END AS status,
  CAST(count(*) AS BIGINT) AS n_pairs, max(s.n_bytes) AS stored_bytes
FROM ({ASSET_PATHS}) p LEFT JOIN (SELECT path, n_bytes FROM stored_objects WHERE n_bytes > 0) s ON p.path = s.path
GROUP BY p.path"""

DOWNLOAD_REASON = """CASE
  WHEN error_kind = 'timeout' THEN 'timeout'
  WHEN (error_kind IS NOT NULL AND error_kind <> 'storage') OR status IS NULL OR status >= 400 THEN 'request_error'
  WHEN content_type IS NULL OR NOT starts_with(lower(content_type), 'image/') THEN 'not_image'
  WHEN coalesce(content_length, '') <> '' AND NOT regexp_matches(content_length, '^[+-]?[0-9]+$') THEN 'unexpected'
  WHEN coalesce(content_length, '') <> '' AND CAST(content_length AS DOUBLE) > 15728640 THEN 'declared_too_large'
  WHEN error_kind = 'storage' THEN 'storage_error'
  WHEN coalesce(n_bytes, 0) > 15728640 THEN 'body_too_large'
  WHEN coalesce(n_bytes, 0) = 0 THEN 'empty'
  ELSE 'ok' END"""

MANIFEST = f"""SELECT path, asset_url, 'skipped' AS outcome, 'exists' AS reason, CAST(stored_bytes AS BIGINT) AS n_bytes
  FROM ({PLAN}) WHERE status = 'skipped'
UNION ALL
SELECT path, asset_url, CASE WHEN reason = 'ok' THEN 'successful' ELSE 'failed' END, reason,
  CASE WHEN reason = 'ok' THEN CAST(n_bytes AS BIGINT) END
FROM (SELECT p.path, p.asset_url, r.n_bytes, {DOWNLOAD_REASON} AS reason
      FROM (SELECT path, asset_url FROM ({PLAN}) WHERE status = 'pending') p
      JOIN (SELECT asset_url, arg_max(struct_pack(status, content_type, content_length, n_bytes, error_kind),
                                      (received_at, response_id)) AS r
            FROM asset_responses GROUP BY asset_url) l ON p.asset_url = l.asset_url,
      LATERAL (SELECT l.r.status AS status, l.r.content_type AS content_type, l.r.content_length AS content_length,
                      l.r.n_bytes AS n_bytes, l.r.error_kind AS error_kind) r)"""

HOST = f"lower(regexp_extract({STRIP('url')}, '://([^/?#]*)', 1))"


NORMALIZE_COLUMNS_SQL = f"SELECT ord, {N('entity')} AS entity_normalized, {N('value')} AS value_normalized FROM term_pairs"

FILTER_ENTITY_NAMES_SQL = f"SELECT ord, entity FROM term_pairs WHERE entity IS NOT NULL AND {PLAUSIBLE('entity')}"

VALIDATE_PAIRS_SQL = VALID_PAIRS

REJECTED_PAIRS_SQL = f"SELECT *, {REASON} AS reject_reason FROM term_pairs WHERE ({REASON}) IS NOT NULL"

DEDUPE_PAIRS_SQL = DEDUPED_PAIRS

PROCESSING_STATS_SQL = f"""SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM term_pairs) AS original_entries,
    (SELECT CAST(count(*) AS BIGINT) FROM ({VALID_PAIRS})) AS valid_entries,
    (SELECT CAST(count(*) AS BIGINT) FROM ({VALID_PAIRS})) - (SELECT CAST(count(*) AS BIGINT) FROM ({DEDUPED_PAIRS})) AS duplicate_entries,
    (SELECT CAST(count(DISTINCT {PY_LOWER(N('entity'))}) AS BIGINT) FROM ({DEDUPED_PAIRS})) AS unique_entities,
    (SELECT CAST(count(DISTINCT {PY_LOWER(N('value'))}) AS BIGINT) FROM ({DEDUPED_PAIRS})) AS unique_values,
    CAST(0 AS BIGINT) AS entities_with_images,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {PY_LOWER(N('entity'))} AS k FROM ({DEDUPED_PAIRS})
                              GROUP BY k HAVING count(*) > 1)) AS multi_valued_entities"""

VALUES_PER_ENTITY_HISTOGRAM_SQL = f"""SELECT CAST(n AS BIGINT) AS n_values, CAST(count(*) AS BIGINT) AS n_entities FROM (
    SELECT entity_normalized, count(DISTINCT value_normalized) AS n FROM ({PROCESSED_PAIRS}) GROUP BY 1) GROUP BY n"""

ENTITIES_PER_VALUE_HISTOGRAM_SQL = f"""SELECT CAST(n AS BIGINT) AS n_entities, CAST(count(*) AS BIGINT) AS n_values FROM (
    SELECT value_normalized, count(DISTINCT entity_normalized) AS n FROM ({PROCESSED_PAIRS}) GROUP BY 1) GROUP BY n"""

MULTI_VALUED_ENTITIES_SQL = f"""SELECT entity_normalized, list_sort(list(DISTINCT value_normalized)) AS "values",
    CAST(count(DISTINCT value_normalized) AS BIGINT) AS n_values
    FROM ({PROCESSED_PAIRS}) GROUP BY 1 HAVING count(DISTINCT value_normalized) >= 2"""

SUFFIX_FREQUENCIES_SQL = f"""SELECT CAST(k AS INTEGER) AS suffix_length, right(s, k) AS suffix, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT {PY_LOWER('value_normalized')} AS s FROM ({PROCESSED_PAIRS})), (VALUES (2), (3), (4)) t(k)
    WHERE length(s) >= 3 AND length(s) >= k GROUP BY 1, 2"""

COMPOUND_TERMS_SQL = f"""SELECT ord, 'entity' AS side, entity AS term FROM ({PROCESSED_PAIRS}) WHERE contains(entity, ' ') OR contains(entity, '-')
    UNION ALL SELECT ord, 'value', value FROM ({PROCESSED_PAIRS}) WHERE contains(value, ' ') OR contains(value, '-')"""

ENTITY_PROFILES_SQL = PROFILES

REPORT_STATS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS n_entities, CAST(0 AS BIGINT) AS n_with_image,
    CAST(coalesce(sum(value_count), 0) AS BIGINT) AS n_values,
    CAST(count(*) FILTER (WHERE value_count > 1) AS BIGINT) AS n_multi_valued,
    (SELECT CAST(count(DISTINCT v) AS BIGINT) FROM (SELECT unnest(value_list) AS v FROM ({PROFILES}))) AS n_distinct_values
    FROM ({PROFILES})"""

CHOOSE_DISPLAY_IMAGE_SQL = f"""SELECT entity, CASE WHEN coalesce(image_url, '') <> '' THEN image_url END AS display,
    CASE WHEN coalesce(image_url, '') <> '' THEN 'remote' ELSE 'placeholder' END AS label FROM ({PROFILES})"""

BUILD_LOOKUP_REQUESTS_SQL = f"""SELECT link, {LOOKUP_URL} AS lookup_url, CAST(count(*) AS BIGINT) AS n_pairs
    FROM term_pairs WHERE coalesce(link, '') <> '' GROUP BY link"""

EXTRACT_THUMBNAILS_SQL = f"SELECT request_id, url, {THUMB} AS image_url FROM summary_responses"

LOOKUP_TABLE_SQL = LOOKUP

LOOKUP_IMAGE_URLS_SQL = f"""SELECT t.ord, t.link, {LOOKUP_URL.replace('link', 't.link')} AS lookup_url, l.image_url
    FROM term_pairs t LEFT JOIN ({LOOKUP}) l ON l.url = {LOOKUP_URL.replace('link', 't.link')}"""

ATTACH_THUMBNAILS_SQL = f"""SELECT t.ord, t.entity, t.value, t.link, l.image_url
    FROM term_pairs t LEFT JOIN ({LOOKUP}) l ON l.url = {LOOKUP_URL.replace('link', 't.link')}"""

RESOLVE_ASSET_URLS_SQL = f"""SELECT ord, {ASSET_URL} AS asset_url, coalesce(image_url, '') = '' AS used_fallback
    FROM ({PROCESSED_PAIRS})"""

PLAN_ASSET_PATHS_SQL = ASSET_PATHS

PLAN_ASSET_DOWNLOADS_SQL = f"SELECT path, asset_url, file_name, status, n_pairs FROM ({PLAN})"

SKIP_EXISTING_ASSETS_SQL = f"SELECT path, status = 'skipped' AS stored FROM ({PLAN})"

CLASSIFY_DOWNLOADS_SQL = f"""SELECT DISTINCT response_id, asset_url,
    CASE WHEN {DOWNLOAD_REASON} = 'ok' THEN 'successful' ELSE 'failed' END AS outcome, {DOWNLOAD_REASON} AS reason
    FROM asset_responses"""

DOWNLOAD_MANIFEST_SQL = MANIFEST

DOWNLOAD_STATS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS attempted,
    CAST(count(*) FILTER (WHERE outcome = 'successful') AS BIGINT) AS successful,
    CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed,
    CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped FROM ({MANIFEST})"""

FIND_EMPTY_ASSETS_SQL = "SELECT path, n_bytes FROM stored_objects WHERE n_bytes = 0 AND contains(regexp_extract(path, '[^/]*$', 0), '_image.')"

USABLE_PAGES_SQL = """SELECT page_id, url, coalesce(status BETWEEN 200 AND 399 AND html IS NOT NULL, false) AS usable,
    CASE WHEN status BETWEEN 200 AND 399 AND html IS NOT NULL THEN 'ok' WHEN status IS NULL THEN 'transport_error'
         WHEN NOT status BETWEEN 200 AND 399 THEN 'http_error' ELSE 'empty_body' END AS reason,
    coalesce(status BETWEEN 200 AND 399 AND html IS NOT NULL AND contains(lower(html), '<table'), false) AS has_table
    FROM crawl_pages"""

PLAN_PAGE_FETCHES_SQL = f"SELECT url, {HOST} AS host, list_sort(list(page_id)) AS page_ids FROM crawl_targets GROUP BY url"

HOST_FETCH_PLAN_SQL = f"SELECT {HOST} AS host, CAST(count(DISTINCT url) AS BIGINT) AS n_urls FROM crawl_targets GROUP BY 1"


# The streams end in the same state as their batch jobs over the whole table.

ENTITY_PROFILES_STREAM_SQL = f"""SELECT entity, value_list, value_count, link, image_url, first_ord FROM ({PROFILES})"""

THUMBNAIL_LOOKUP_STREAM_SQL = f"""SELECT url, first_request_id, image_url FROM ({LOOKUP})"""

DOWNLOAD_STATS_STREAM_SQL = f"""SELECT outcome, reason, CAST(count(*) AS BIGINT) AS n
FROM ({CLASSIFY_DOWNLOADS_SQL}) GROUP BY outcome, reason"""



REJECTION_SUMMARY_SQL = f"""SELECT reject_reason, CAST(count(*) AS BIGINT) AS n_pairs,
  CAST(count(DISTINCT entity) AS BIGINT) AS n_entities
FROM ({REJECTED_PAIRS_SQL}) GROUP BY reject_reason"""

HOST_DOWNLOAD_HEALTH_SQL = f"""SELECT lower({STRIP('host')}) AS host, CAST(count(*) AS BIGINT) AS n_responses,
  CAST(count(*) FILTER (WHERE reason = 'ok') AS BIGINT) AS n_successful,
  CAST(count(*) FILTER (WHERE reason = 'timeout') AS BIGINT) AS n_timeouts,
  CAST(count(*) FILTER (WHERE reason = 'request_error') AS BIGINT) AS n_request_errors,
  CAST(count(*) FILTER (WHERE reason = 'not_image') AS BIGINT) AS n_not_image,
  CAST(count(*) FILTER (WHERE reason IN ('declared_too_large', 'body_too_large')) AS BIGINT) AS n_too_large,
  CAST(round((count(*) - count(*) FILTER (WHERE reason = 'ok')) / count(*), 4) AS DECIMAL(6, 4)) AS failure_rate
FROM (SELECT DISTINCT response_id, host, {DOWNLOAD_REASON} AS reason FROM asset_responses)
GROUP BY 1"""

LOOKUP_RETRY_LIST_SQL = """SELECT url, r.request_id AS latest_request_id, r.requested_at AS latest_requested_at,
  r.status AS latest_status, n_requests
FROM (SELECT url, arg_max(struct_pack(request_id, requested_at, status), (requested_at, request_id)) AS r,
             CAST(count(*) AS BIGINT) AS n_requests
      FROM summary_responses GROUP BY url)
WHERE r.status IS NULL OR r.status IN (429, 500, 502, 503, 504)"""


# Features, sorts and reports over the processed pairs.

NON_WS = WS.replace("[", "[^", 1)


def WORDS(x: str) -> str:
    return f"CAST(len(regexp_extract_all(coalesce({x}, ''), '{NON_WS}+')) AS BIGINT)"


def CHARS(x: str) -> str:
    return f"CAST(length(coalesce({x}, '')) AS BIGINT)"


def COMPOUND(x: str) -> str:
    return f"coalesce(contains({x}, ' ') OR contains({x}, '-'), false)"


FEATURES = f"""{N('entity')} AS entity_normalized, {N('value')} AS value_normalized,
  {WORDS('entity')} AS entity_word_count, {WORDS('value')} AS value_word_count,
  {CHARS('entity')} AS entity_char_count, {CHARS('value')} AS value_char_count,
  {COMPOUND('entity')} AS is_compound_entity, {COMPOUND('value')} AS is_compound_value,
  false AS has_image, false AS image_download_successful"""

ENRICH_PAIRS_SQL = f"SELECT ord, {FEATURES} FROM term_pairs"

PROCESS_PAIRS_SQL = f"SELECT ord, entity, value, link, image_url, {FEATURES} FROM ({DEDUPED_PAIRS})"

LONGEST_TERMS_SQL = f"""SELECT side, CAST(rank AS INTEGER) AS rank, ord, term, CAST(length(term) AS BIGINT) AS length FROM (
  SELECT 'entity' AS side, row_number() OVER (ORDER BY length(entity) DESC, ord) AS rank, ord, entity AS term
  FROM ({DEDUPED_PAIRS})
  UNION ALL
  SELECT 'value', row_number() OVER (ORDER BY length(value) DESC, ord), ord, value FROM ({DEDUPED_PAIRS}))
WHERE rank <= 10"""

SORT_PAIRS_BY_ENTITY_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {PY_LOWER(N('entity'))}, ord) AS BIGINT) AS pos,
  ord, entity, value FROM ({DEDUPED_PAIRS})"""

SORT_PAIRS_BY_VALUE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {PY_LOWER(N('value'))}, ord) AS BIGINT) AS pos,
  ord, entity, value FROM ({DEDUPED_PAIRS})"""

SORT_PAIRS_IMAGES_FIRST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {PY_LOWER(N('entity'))}, ord) AS BIGINT) AS pos,
  ord, entity, false AS has_image FROM ({DEDUPED_PAIRS})"""

PREVIEW_PAIRS_SQL = f"SELECT * FROM ({SORT_PAIRS_BY_ENTITY_SQL}) WHERE pos <= 5"

PROFILES_FROM_PAIRS_SQL = f"SELECT entity, value_list, value_count, link, image_url, first_ord FROM ({PROFILES})"

SEARCH_PROFILES_SQL = f"""SELECT entity, value_count, CAST(count(*) OVER () AS BIGINT) AS n_matches FROM ({PROFILES})
WHERE contains({PY_LOWER('entity')}, 'kel') OR len(list_filter(value_list, lambda x: contains({PY_LOWER('x')}, 'kel'))) > 0"""

TEXT_REPORT_SQL = """WITH pairs AS (SELECT entity, value FROM term_pairs WHERE entity IS NOT NULL AND value IS NOT NULL),
per_entity AS (SELECT entity, array_to_string(list_sort(list(DISTINCT value)), ', ') AS vals FROM pairs GROUP BY entity),
totals AS (SELECT (SELECT count(*) FROM per_entity) AS n, (SELECT count(*) FROM pairs) AS m)
SELECT CAST(line_no AS BIGINT) AS line_no, line FROM (
  SELECT 1 AS line_no, 'Animal Adjectives Report' AS line
  UNION ALL SELECT 2, repeat('=', 50)
  UNION ALL SELECT 3, ''
  UNION ALL SELECT row_number() OVER (ORDER BY entity) + 3, entity || ': ' || vals FROM per_entity
  UNION ALL SELECT n + 4, '' FROM totals
  UNION ALL SELECT n + 5, 'Total unique animals: ' || n FROM totals
  UNION ALL SELECT n + 6, 'Total animal-adjective pairs: ' || m FROM totals)"""


ATTACH_DOWNLOAD_RESULTS_SQL = f"""SELECT a.ord, a.path,
  CASE WHEN m.outcome IN ('successful', 'skipped') THEN a.path END AS local_image_path,
  m.reason AS download_status,
  CASE WHEN m.outcome IS NULL THEN NULL ELSE m.outcome IN ('successful', 'skipped') END AS download_success,
  coalesce(m.outcome IN ('successful', 'skipped') AND a.path <> '', false) AS has_image
FROM ({ASSET_PATHS}) a LEFT JOIN ({MANIFEST}) m ON a.path = m.path"""



def ESCAPE(x: str) -> str:
    s = f"replace({x}, '&', '&amp;')"
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("''", "&#x27;")):
        s = f"replace({s}, '{a}', '{b}')"
    return s


PROFILE_CARDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {PY_LOWER('entity')}, first_ord, entity) AS BIGINT) AS pos,
  {ESCAPE('entity')} AS name, list_transform(value_list, lambda x: {ESCAPE('x')}) AS tags, value_count,
  value_count > 1 AS multi,
  CASE WHEN coalesce(image_url, '') <> '' THEN {ESCAPE('image_url')} END AS image,
  CASE WHEN coalesce(image_url, '') <> '' THEN 'remote' ELSE 'placeholder' END AS label
FROM ({PROFILES})"""


# With no stored manifest yet, the merged manifest is this run's manifest.
MERGE_ASSET_MANIFEST_SQL = f"SELECT * FROM ({MANIFEST})"


PENDING_PAGE_FETCHES_SQL = f"""WITH wanted AS (
  SELECT {STRIP('url')} AS url, list_sort(list(page_id)) AS page_ids FROM crawl_targets GROUP BY 1),
tried AS (SELECT {STRIP('url')} AS url, * EXCLUDE (url) FROM crawl_pages)
SELECT w.url, w.page_ids, CAST(count(t.page_id) AS BIGINT) AS n_attempts,
  (SELECT status FROM tried l WHERE l.url = w.url ORDER BY fetched_at DESC, page_id DESC LIMIT 1) AS last_status
FROM wanted w LEFT JOIN tried t ON t.url = w.url GROUP BY w.url, w.page_ids
HAVING count(*) FILTER (WHERE t.status BETWEEN 200 AND 399 AND t.html IS NOT NULL) = 0"""

ORPHANED_ASSETS_SQL = f"""SELECT path, n_bytes, modified_at FROM stored_objects
WHERE path NOT IN (SELECT path FROM ({ASSET_PATHS}) WHERE path IS NOT NULL)"""

IMAGE_GAPS_SQL = f"""SELECT {STRIP('p.entity')} AS entity, CAST(count(DISTINCT r.path) AS BIGINT) AS n_paths,
  CAST(count(DISTINCT r.path) FILTER (WHERE r.download_status IS NULL) AS BIGINT) AS n_untried,
  coalesce(list_sort(list(DISTINCT r.download_status) FILTER (WHERE r.download_status IS NOT NULL)), []) AS reasons
FROM ({ATTACH_DOWNLOAD_RESULTS_SQL}) r JOIN term_pairs p USING (ord) GROUP BY 1 HAVING NOT bool_or(r.has_image)"""


SEARCH_SUGGESTIONS_SQL = f"""WITH searched AS (
  SELECT entity, {PY_LOWER('entity')} AS name, list_transform(value_list, lambda x: {PY_LOWER('x')}) AS vals FROM ({PROFILES})),
words AS (SELECT term, count(*) AS n_names FROM (
  SELECT DISTINCT entity, unnest(regexp_extract_all(name, '{NON_WS}+')) AS term FROM searched) GROUP BY term)
SELECT term, CAST(count(*) AS BIGINT) AS n_matches, CAST(any_value(n_names) AS BIGINT) AS n_names
FROM words JOIN searched ON contains(name, term) OR len(list_filter(vals, lambda x: contains(x, term))) > 0
GROUP BY term"""


# What pages say: these also read the view `raw_pairs`, the extracted pairs of the stored pages.

PAGE_PAIRS = f"""SELECT page_id, link, {PY_LOWER(N('entity'))} AS entity, {PY_LOWER(N('value'))} AS value
  FROM raw_pairs WHERE ({REASON}) IS NULL"""

MERGED_CATALOG_SQL = f"""WITH RECURSIVE facts AS (
  SELECT DISTINCT entity AS name, nullif(link, '') AS link, value FROM ({PAGE_PAIRS}) WHERE entity <> ''),
linked AS (SELECT DISTINCT name, link FROM facts WHERE link IS NOT NULL),
reached AS (
  SELECT DISTINCT name, name AS other FROM facts
  UNION
  SELECT r.name, b.name FROM reached r JOIN linked a ON a.name = r.other JOIN linked b ON b.link = a.link),
groups AS (SELECT name, min(other) AS entity FROM reached GROUP BY name)
SELECT entity, list_sort(list(DISTINCT name)) AS names,
  coalesce(list_sort(list(DISTINCT link) FILTER (WHERE link IS NOT NULL)), []) AS links,
  coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value <> '')), []) AS value_list
FROM facts JOIN groups USING (name) GROUP BY entity"""

PAIR_EVIDENCE_SQL = f"""SELECT entity, value, CAST(count(DISTINCT url) AS BIGINT) AS n_urls,
  CAST(count(DISTINCT {HOST}) FILTER (WHERE contains(url, '://')) AS BIGINT) AS n_hosts,
  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ({PAGE_PAIRS}) JOIN crawl_pages USING (page_id) GROUP BY entity, value"""

RECRAWL_CHANGES_SQL = f"""WITH steps AS (
  SELECT url, page_id, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id
  FROM crawl_pages WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL),
stated AS (SELECT DISTINCT page_id, entity, value FROM ({PAGE_PAIRS})),
later AS (SELECT s.*, entity, value FROM steps s JOIN stated p ON p.page_id = s.page_id WHERE previous_page_id IS NOT NULL),
earlier AS (SELECT s.*, entity, value FROM steps s JOIN stated p ON p.page_id = s.previous_page_id)
SELECT url, previous_page_id, page_id, entity, value, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT url, previous_page_id, page_id, entity, value, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

COMPARE_PAIRS_WITH_PAGES_SQL = f"""WITH a AS (
  SELECT DISTINCT {PY_LOWER(N('entity'))} AS entity, {PY_LOWER(N('value'))} AS value FROM ({DEDUPED_PAIRS})),
b AS (SELECT DISTINCT entity, value FROM ({PAGE_PAIRS}))
SELECT entity, value, (entity, value) IN (FROM a) AS in_pairs, (entity, value) IN (FROM b) AS in_pages,
  entity IN (SELECT entity FROM a) AND entity IN (SELECT entity FROM b) AS entity_in_both
FROM (FROM a UNION FROM b)"""

# Job name -> the statement stating its result, given the view `raw_pairs`.
PAGE_PAIR_SQL: dict[str, str] = {
    "merged_catalog": MERGED_CATALOG_SQL,
    "pair_evidence": PAIR_EVIDENCE_SQL,
    "recrawl_changes": RECRAWL_CHANGES_SQL,
    "compare_pairs_with_pages": COMPARE_PAIRS_WITH_PAGES_SQL,
}


# Job name -> the statement stating its result.
ORACLE_SQL: dict[str, str] = {
    "normalize_columns": NORMALIZE_COLUMNS_SQL,
    "filter_entity_names": FILTER_ENTITY_NAMES_SQL,
    "validate_pairs": VALIDATE_PAIRS_SQL,
    "rejected_pairs": REJECTED_PAIRS_SQL,
    "dedupe_pairs": DEDUPE_PAIRS_SQL,
    "processing_stats": PROCESSING_STATS_SQL,
    "values_per_entity_histogram": VALUES_PER_ENTITY_HISTOGRAM_SQL,
    "entities_per_value_histogram": ENTITIES_PER_VALUE_HISTOGRAM_SQL,
    "multi_valued_entities": MULTI_VALUED_ENTITIES_SQL,
    "suffix_frequencies": SUFFIX_FREQUENCIES_SQL,
    "compound_terms": COMPOUND_TERMS_SQL,
    "entity_profiles": ENTITY_PROFILES_SQL,
    "report_stats": REPORT_STATS_SQL,
    "choose_display_image": CHOOSE_DISPLAY_IMAGE_SQL,
    "build_lookup_requests": BUILD_LOOKUP_REQUESTS_SQL,
    "extract_thumbnails": EXTRACT_THUMBNAILS_SQL,
    "lookup_table": LOOKUP_TABLE_SQL,
    "lookup_image_urls": LOOKUP_IMAGE_URLS_SQL,
    "attach_thumbnails": ATTACH_THUMBNAILS_SQL,
    "resolve_asset_urls": RESOLVE_ASSET_URLS_SQL,
    "plan_asset_paths": PLAN_ASSET_PATHS_SQL,
    "plan_asset_downloads": PLAN_ASSET_DOWNLOADS_SQL,
    "skip_existing_assets": SKIP_EXISTING_ASSETS_SQL,
    "classify_downloads": CLASSIFY_DOWNLOADS_SQL,
    "download_manifest": DOWNLOAD_MANIFEST_SQL,
    "download_stats": DOWNLOAD_STATS_SQL,
    "find_empty_assets": FIND_EMPTY_ASSETS_SQL,
    "usable_pages": USABLE_PAGES_SQL,
    "plan_page_fetches": PLAN_PAGE_FETCHES_SQL,
    "host_fetch_plan": HOST_FETCH_PLAN_SQL,
    "entity_profiles_stream": ENTITY_PROFILES_STREAM_SQL,
    "thumbnail_lookup_stream": THUMBNAIL_LOOKUP_STREAM_SQL,
    "download_stats_stream": DOWNLOAD_STATS_STREAM_SQL,
    "rejection_summary": REJECTION_SUMMARY_SQL,
    "host_download_health": HOST_DOWNLOAD_HEALTH_SQL,
    "lookup_retry_list": LOOKUP_RETRY_LIST_SQL,
    "enrich_pairs": ENRICH_PAIRS_SQL,
    "process_pairs": PROCESS_PAIRS_SQL,
    "longest_terms": LONGEST_TERMS_SQL,
    "sort_pairs_by_entity": SORT_PAIRS_BY_ENTITY_SQL,
    "sort_pairs_by_value": SORT_PAIRS_BY_VALUE_SQL,
    "sort_pairs_images_first": SORT_PAIRS_IMAGES_FIRST_SQL,
    "preview_pairs": PREVIEW_PAIRS_SQL,
    "profiles_from_pairs": PROFILES_FROM_PAIRS_SQL,
    "search_profiles": SEARCH_PROFILES_SQL,
    "text_report": TEXT_REPORT_SQL,
    "attach_download_results": ATTACH_DOWNLOAD_RESULTS_SQL,
    "profile_cards": PROFILE_CARDS_SQL,
    "merge_asset_manifest": MERGE_ASSET_MANIFEST_SQL,
    "search_suggestions": SEARCH_SUGGESTIONS_SQL,
    "pending_page_fetches": PENDING_PAGE_FETCHES_SQL,
    "orphaned_assets": ORPHANED_ASSETS_SQL,
    "image_gaps": IMAGE_GAPS_SQL,
}
