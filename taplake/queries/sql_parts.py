"""DuckDB SQL fragments shared across queries."""

from taplake.catalog import LOCATION
from taplake.functions.places import ACCENTED_LETTERS, BASE_LETTERS

LOCATION_COLUMNS = "country, state, city"


def normalized(text: str, separators: str = "[^a-z0-9]+") -> str:
    """Build SQL that trims and lowercases text and replaces each run of separators with '_'.

    U+0130 (capital I with dot above) is handled explicitly because DuckDB would otherwise drop the dot.
    """
    lowered = f"lower(replace(trim({text}, ' '), 'İ', 'i' || chr(775)))"
    return f"regexp_replace({lowered}, '{separators}', '_', 'g')"


def key(text: str) -> str:
    return f"nullif({normalized(text)}, '')"


def _fold_accents_sql(text: str) -> str:
    unaccented = f"translate({text}, '{ACCENTED_LETTERS}', '{BASE_LETTERS}')"
    return rf"regexp_replace({unaccented}, '[\x{{300}}-\x{{36F}}]', '', 'g')"


def folded_key(text: str) -> str:
    return key(_fold_accents_sql(text))


def folded_any_script_key(text: str) -> str:
    separators = r"[^\pL\pM\p{Nd}]+"
    return f"nullif({normalized(_fold_accents_sql(text), separators)}, '')"


def one_edit_apart_sql(first: str, second: str) -> str:
    """Build a predicate for whether two distinct names have an edit distance of one.

    DuckDB's built-in ``levenshtein`` is unsuitable because it counts bytes rather than characters.
    """

    def build_edit_patterns(name: str) -> str:
        pattern = (
            f"left({name}, edit // 2) || '*' || substr({name}, (edit + 1) // 2 + 1)"
        )
        return f"[{pattern} FOR edit IN range(2 * length({name}) + 1)]"

    return f"list_has_any({build_edit_patterns(first)}, {build_edit_patterns(second)})"


def normalized_table_sql(table: str, key_fn=key) -> str:
    """Build a subquery that normalizes the table's location columns."""
    key_exprs = ", ".join(f"{key_fn(name)} AS {name}" for name in LOCATION)
    return f"(SELECT * REPLACE ({key_exprs}) FROM {table})"


def extract_fields_sql(relation: str) -> str:
    """Build a subquery that adds the string fields of each JSON ``record`` and normalizes the location."""
    fields = ", ".join(
        f"record ->> '$.{name}' AS {name}"
        for name in ("id", "name", "brewery_type", *LOCATION)
    )
    return normalized_table_sql(f"(SELECT *, {fields} FROM {relation})")


def counts_by_grain_sql(relation: str) -> str:
    """Build a query that counts cleaned rows by location, by type and by both."""
    return f"""
    WITH counted AS (SELECT brewery_type, {LOCATION_COLUMNS} FROM {relation})
    SELECT 'type_location' AS grain, brewery_type, {LOCATION_COLUMNS}, count(*) AS brewery_count FROM counted GROUP BY ALL
    UNION ALL BY NAME SELECT 'location' AS grain, {LOCATION_COLUMNS}, count(*) AS brewery_count FROM counted GROUP BY ALL
    UNION ALL BY NAME SELECT 'type' AS grain, brewery_type, count(*) AS brewery_count FROM counted GROUP BY ALL
    """


BREWERIES = normalized_table_sql("breweries")
PULLS = normalized_table_sql("brewery_pulls")

# One row per bronze file with its ``records`` list, which is null if the file is malformed.
FILES = r"""(
    SELECT file_id, content,
           CASE WHEN regexp_full_match(content, '\s*') THEN []
                WHEN json_type(document) = 'OBJECT' THEN [document]
                WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                THEN json_extract(document, '$[*]') END AS records
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM bronze_files)
)"""

# One row per record in a bronze file. A malformed file yields a single row with a null record.
FILE_RECORDS = f"""(
    SELECT file_id, CASE WHEN records IS NULL THEN content END AS _corrupt_record,
           unnest(coalesce(records, [NULL])) AS record, generate_subscripts(records, 1) AS record_no
    FROM {FILES}
)"""

# One row per non-blank bronze line, with a null record if the line is malformed.
LINE_RECORDS = r"""(
    SELECT line_id, landed_at,
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS record,
           CASE WHEN record IS NULL THEN payload END AS _corrupt_record
    FROM bronze_lines WHERE NOT regexp_full_match(payload, '\s*')
)"""

# Deduplicated API pages, each with its ``records`` list if the body is an array.
PAGES = """(
    SELECT *, coalesce(status = 200 AND len(records) > 0, false) AS has_records
    FROM (SELECT *, coalesce(json_valid(body), false) AS is_json,
                 CASE WHEN NOT is_json THEN NULL
                      WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS records
          FROM (SELECT DISTINCT * FROM api_pages))
)"""

# One row per attempt, replaying pagination from page 1 until a page is missing or has no records.
ATTEMPTS = f"""(
    WITH RECURSIVE logged AS {PAGES},
    walk AS (
        SELECT DISTINCT feed_id, pull_date, attempt, 1 AS page, 0::BIGINT AS collected FROM logged
        UNION ALL
        SELECT feed_id, pull_date, attempt, page + 1, collected + len(records)
        FROM walk JOIN logged USING (feed_id, pull_date, attempt, page) WHERE has_records
    ),
    stops AS (
        SELECT feed_id, pull_date, attempt, max(page) AS page, max(collected) AS collected FROM walk GROUP BY ALL
    ),
    ends AS (SELECT feed_id, pull_date, attempt, max(page) FILTER (has_records) AS last_page FROM logged GROUP BY ALL)
    SELECT feed_id, pull_date, attempt, page AS stop_page, status AS stop_status, collected, last_page,
           CASE WHEN is_json IS NULL OR (status = 200 AND len(records) = 0) THEN 'complete'
                WHEN is_json THEN 'truncated' ELSE 'failed' END AS outcome
    FROM stops LEFT JOIN logged USING (feed_id, pull_date, attempt, page)
    JOIN ends USING (feed_id, pull_date, attempt)
)"""

# One row per record from each feed's first non-failed attempt on the latest date that has one.
PULLED_RECORDS = f"""(
    SELECT feed_id, pull_date, page, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM {PAGES} JOIN (
        SELECT * FROM {ATTEMPTS} WHERE outcome <> 'failed' AND attempt BETWEEN 1 AND 4
        QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY pull_date DESC, attempt) = 1
    ) USING (feed_id, pull_date, attempt)
    WHERE page BETWEEN 1 AND stop_page - 1
)"""
