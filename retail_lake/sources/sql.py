"""DuckDB SQL equivalents of the landing CSV parsing logic."""

from retail_lake.functions.csv_text import NULL_TOKENS
from retail_lake.functions.sql import union, with_ctes
from retail_lake.schemas import SOURCE_COLUMNS

NULL_TEXTS = repr(("", *NULL_TOKENS))

SOURCE_COLUMN_NAMES = union(
    f"SELECT '{source}' AS dataset, unnest({list(names)}) AS column_name"
    for source, names in SOURCE_COLUMNS.items()
)

QUOTED = '"(?:[^"]|"")*"'
FIELD = rf'(?:{QUOTED})?(?:[^",\n][^,\n]*)?'
FILE_TEXT = r"regexp_replace(content, '^\x{feff}', '') || chr(10)"

# Split each record into a list of fields. The header is record 0.
SPLIT_RECORDS = with_ctes(
    f"""
    SELECT dataset, file_id, record_no,
           [replace(regexp_extract(f, '^{QUOTED}')[2:-2], '""', '"') || regexp_replace(f, '^{QUOTED}', '')
            FOR f IN regexp_extract_all(text || ',', '({FIELD}),', 1)] AS fields
    FROM (SELECT dataset, file_id, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS text FROM lines)""",
    lines=rf"""
        SELECT dataset, file_id,
               [regexp_replace(l, '\r$', '') FOR l IN regexp_extract_all({FILE_TEXT}, '({FIELD}(?:,{FIELD})*)\n', 1)
                IF l NOT IN ('', chr(13))] AS texts
        FROM landing_files""",
)

LOADABLE_FILES = with_ctes(
    rf"""
    FROM landing_files WHERE regexp_full_match({FILE_TEXT}, '(?:{FIELD}[,\n])*')
    AND file_id IN (SELECT file_id FROM headers JOIN ({SOURCE_COLUMN_NAMES}) USING (dataset)
                    WHERE column_name IN fields)
    AND file_id NOT IN (SELECT file_id FROM records r JOIN headers h USING (file_id)
                        WHERE len(r.fields) > len(h.fields))""",
    records=SPLIT_RECORDS,
    headers="FROM records WHERE record_no = 0",
)
LOADABLE_PARTNER_FILES = with_ctes(LOADABLE_FILES, landing_files="FROM partner_files")
LOADABLE_DELIVERIES = f"""
    SELECT row_number() OVER (ORDER BY feed, id) AS file_id, dataset, content
    FROM (SELECT 0, * FROM ({LOADABLE_FILES}) UNION ALL SELECT 1, * FROM ({LOADABLE_PARTNER_FILES})) t(feed, id)"""

# Names and values of each record's non-null fields outside the source schema. Records with none are omitted.
EXTRA_FIELDS = with_ctes(
    f"""
    SELECT file_id, record_no, list_sort(list({{column_name: column_name, value: fields[place]}})) AS extra
    FROM records JOIN (SELECT DISTINCT file_id, column_name, list_position(fields, column_name) AS place
                       FROM names ANTI JOIN ({SOURCE_COLUMN_NAMES}) USING (dataset, column_name)) USING (file_id)
    WHERE record_no > 0 AND column_name <> '' AND fields[place] NOT IN {NULL_TEXTS} GROUP BY ALL""",
    records=SPLIT_RECORDS,
    names="SELECT *, unnest(fields) AS column_name FROM records WHERE record_no = 0",
)

DELIVERED_FIELDS = with_ctes(
    f"""
    SELECT dataset, file_id, record_no, column_name,
           coalesce(r.fields[list_position(h.fields, column_name)], '') AS text,
           CASE WHEN text NOT IN {NULL_TEXTS} THEN text END AS value
    FROM (FROM records WHERE record_no > 0) r
    JOIN (SELECT file_id, fields FROM records WHERE record_no = 0) h USING (file_id)
    JOIN ({SOURCE_COLUMN_NAMES}) USING (dataset)""",
    records=SPLIT_RECORDS,
)

# Queries for the parsed landing records, keyed by source.
DELIVERED_RECORDS = {
    source: f"""
        SELECT file_id, record_no,
               {", ".join(f"max(value) FILTER (column_name = '{name}') AS {name}" for name in names)}
        FROM ({DELIVERED_FIELDS}) WHERE dataset = '{source}' GROUP BY ALL"""
    for source, names in SOURCE_COLUMNS.items()
}
DELIVERED_REVIEWS = DELIVERED_RECORDS["reviews"]
