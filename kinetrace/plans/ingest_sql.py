"""DuckDB SQL reference queries for the ingestion jobs."""

from kinetrace.functions.statistics import STATISTICS
from kinetrace.plans.catalog_sql import PATH_FIELDS
from kinetrace.plans.features_sql import (
    bucketed_sql,
    categories_sql,
    channel_statistics_sql,
    counts_sql,
    modes_sql,
    statistics_sql,
)
from kinetrace.study import MODALITIES, MOVEMENT, TRAFFIC, Modality

_KNOWN_COLUMNS = ", ".join(
    f"('{modality.name}', '{name}', '{data_type}')"
    for modality in MODALITIES
    for name, data_type in modality.columns.items()
)


def _samples(modality: Modality) -> str:
    columns = ", ".join(
        f"(max(cell) FILTER (column_name = '{name}'))::{data_type} AS {name}"
        for name, data_type in modality.columns.items()
    )
    return f"""
    SELECT file_path, seq, {columns}
    FROM cells SEMI JOIN (FROM verdicts WHERE reason IS NULL) USING (file_path, seq)
    WHERE modality = '{modality.name}' GROUP BY file_path, seq"""


# CTEs that parse the latest upload of each path into files, lines and cells.
PARSED_UPLOADS = rf"""
newest AS (
    SELECT *, {PATH_FIELDS}, count(*) OVER (PARTITION BY file_path) AS versions,
        regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r\n|\n|\r') AS raw_lines
    FROM uploads WHERE contains(file_path, '_movement.csv') OR contains(file_path, '_traffic.csv')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
), files AS (
    SELECT *,
        CASE WHEN modality IS NULL OR game IS NULL THEN 'bad_path'
             WHEN coalesce(csv_text, '') = '' THEN 'empty_file'
             WHEN len(list_distinct(header)) < len(header) OR NOT list_has_all(header,
                 CASE modality WHEN 'movement' THEN {list(MOVEMENT.required)}
                 ELSE {list(TRAFFIC.required)} END) THEN 'bad_header' END AS file_reason
    FROM (SELECT *, [trim(name, ' ') FOR name IN string_split(raw_lines[1], ',')] AS header FROM newest)
), lines AS (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(raw_line, ',')] AS line_cells
    FROM (
        SELECT file_path, upload_id, modality, header,
            unnest(range(len(raw_lines))) AS seq, unnest(raw_lines) AS raw_line
        FROM files WHERE file_reason IS NULL
    ) WHERE seq > 0 AND raw_line <> ''
), cells AS (
    SELECT *,
        regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) AS is_decimal,
        cell IN ('True', 'False') AS is_boolean
    FROM (
        SELECT file_path, modality, seq, line_cells = header AS repeats_header,
            unnest(header) AS column_name,
            unnest([nullif(nullif(cell, ''), 'NaN') FOR cell IN line_cells]) AS cell
        FROM lines WHERE len(line_cells) = len(header)
    ) LEFT JOIN (VALUES {_KNOWN_COLUMNS}) known(modality, column_name, kind) USING (modality, column_name)
), verdicts AS (
    SELECT file_path, upload_id, seq, raw_line,
        CASE WHEN len(line_cells) <> len(header) THEN 'cell_count'
             WHEN misfits > 0 THEN 'bad_value'
             WHEN time_text IS NULL THEN 'no_time' END AS reason,
        try_cast(time_text AS DOUBLE) AS time_s
    FROM lines LEFT JOIN (
        SELECT file_path, seq, max(cell) FILTER (column_name = 'time_s') AS time_text,
            count(cell) FILTER (NOT CASE kind WHEN 'double' THEN is_decimal
                WHEN 'bigint' THEN is_integer WHEN 'boolean' THEN is_boolean END) AS misfits
        FROM cells GROUP BY file_path, seq
    ) USING (file_path, seq)
), movement_rows AS ({_samples(MOVEMENT)}
), traffic_rows AS ({_samples(TRAFFIC)}
), schemas AS (
    SELECT file_path, column_name, column_no::INT AS column_no,
        CASE count(cell) WHEN 0 THEN 'empty'
             WHEN count(cell) FILTER (is_integer) THEN 'integer'
             WHEN count(cell) FILTER (is_decimal) THEN 'decimal'
             WHEN count(cell) FILTER (is_boolean) THEN 'boolean' ELSE 'text' END AS inferred_type,
        count(cell) AS filled, count(seq) - count(cell) AS missing
    FROM (
        SELECT file_path, unnest(header) AS column_name, unnest(range(len(header))) AS column_no
        FROM files WHERE file_reason IS NULL
    ) LEFT JOIN (FROM cells WHERE NOT repeats_header) USING (file_path, column_name)
    GROUP BY file_path, column_name, column_no
), channel_statistics AS (
    ({channel_statistics_sql(MOVEMENT, "movement_rows", "file_path")})
    UNION ALL ({channel_statistics_sql(TRAFFIC, "traffic_rows", "file_path")})
)"""

_DERIVED_NAMES = ("file_path", "seq", "gap_s", *MOVEMENT.signals, *TRAFFIC.signals)

_EXTRA_CELLS = bucketed_sql(f"""
    SELECT file_path, time_s, column_name, cell, inferred_type IN ('integer', 'decimal') AS is_numeric
    FROM cells JOIN verdicts USING (file_path, seq) JOIN schemas USING (file_path, column_name)
    WHERE reason IS NULL AND kind IS NULL AND column_name NOT IN {_DERIVED_NAMES}""")

_EXTRA_STATISTICS = statistics_sql(
    f"""SELECT file_path, bucket_no, column_name AS channel, try_cast(cell AS DOUBLE) AS value
        FROM ({_EXTRA_CELLS}) WHERE is_numeric""",
    "file_path, bucket_no, channel",
)

_EXTRA_CATEGORIES = f"""
    SELECT file_path, bucket_no, column_name, cell AS category FROM ({_EXTRA_CELLS}) WHERE NOT is_numeric"""


def _features_sql(statistics_query: str, categories_query: str) -> str:
    return f"""
    FROM (
        SELECT file_path, bucket_no, channel || '_' || unnest({list(STATISTICS)}) AS feature,
            unnest([{", ".join(STATISTICS)}]) AS num_value, NULL::VARCHAR AS text_value
        FROM ({statistics_query})
        UNION ALL
        SELECT file_path, bucket_no, column_name || '_count_' || slug, occurrences, NULL
        FROM ({counts_sql(categories_query, "file_path, bucket_no")})
        UNION ALL
        SELECT file_path, bucket_no, column_name || '_mode', NULL, mode_value
        FROM ({modes_sql(categories_query, "file_path, bucket_no")})
    ) WHERE num_value IS NOT NULL OR text_value IS NOT NULL"""


INGESTED_MOVEMENT_SQL = f"WITH {PARSED_UPLOADS} SELECT * FROM movement_rows"

INGESTED_TRAFFIC_SQL = f"WITH {PARSED_UPLOADS} SELECT * FROM traffic_rows"

REJECTED_UPLOADS_SQL = f"""
WITH {PARSED_UPLOADS}
SELECT file_path, upload_id, seq, reason, raw_line FROM verdicts WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, upload_id, 0, file_reason, NULL FROM files WHERE file_reason IS NOT NULL
"""

UPLOAD_SCHEMAS_SQL = f"WITH {PARSED_UPLOADS} SELECT * FROM schemas"

EXTRA_FEATURES_SQL = f"WITH {PARSED_UPLOADS} SELECT * {_features_sql(_EXTRA_STATISTICS, _EXTRA_CATEGORIES)}"

_ALL_CATEGORIES = " UNION ALL BY NAME ".join(
    [
        _EXTRA_CATEGORIES,
        *(
            categories_sql(modality, f"{modality.name}_rows", "file_path")
            for modality in MODALITIES
        ),
    ]
)

CORPUS_FEATURES_SQL = f"""
WITH {PARSED_UPLOADS}
SELECT file_path, {PATH_FIELDS}, bucket_no, bucket_no // 6 + 1 AS minute_no,
    feature, num_value, text_value
{_features_sql(f"FROM channel_statistics UNION ALL ({_EXTRA_STATISTICS})", _ALL_CATEGORIES)}
"""
