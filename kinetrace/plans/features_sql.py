"""DuckDB reference queries for the feature jobs."""

from kinetrace.functions.statistics import STATISTICS
from kinetrace.plans.catalog_sql import ACCEPTED_FILES_SQL
from kinetrace.study import (
    AXES,
    DEVICE_PAIRS,
    DEVICES,
    MODALITIES,
    MOVEMENT,
    POSE_COLUMNS,
    TRAFFIC,
    Modality,
)

# The nine summary statistics of ``value``, for use in the select list of a grouped query.
STATISTIC_AGGREGATES = """
    avg(value) AS mean,
    CASE WHEN count(value) < 2 THEN NULL WHEN min(value) = max(value) THEN 0
         ELSE stddev_samp(value) END AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max,
    CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0
         ELSE skewness(scaled) END AS skew,
    CASE WHEN count(value) < 4 THEN NULL WHEN min(value) = max(value) THEN 0
         ELSE kurtosis(scaled) END AS kurtosis
"""


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def signals_sql(modality: Modality, sample_table: str, key: str) -> str:
    """Build SQL that deduplicates timestamped samples and derives the signals of ``modality``."""
    deduplicated_sql = (
        f"SELECT DISTINCT ON ({key}, seq) * FROM {sample_table} WHERE isfinite(time_s)"
    )
    window = f"WINDOW w AS (PARTITION BY {key} ORDER BY time_s, seq)"
    if modality == TRAFFIC:
        return f"""
        SELECT *, size / nullif(gap_s, 0) AS size_rate FROM (
            SELECT *, coalesce(time_s - lag(time_s) OVER w, 0) AS gap_s,
                CASE WHEN direction IS NOT NULL AND size IS NOT NULL
                     THEN (sum(size) OVER way)::BIGINT END AS size_cumsum,
                CASE WHEN direction IS NOT NULL THEN row_number() OVER way END AS packet_count
            FROM ({deduplicated_sql}) {window}, way AS (PARTITION BY {key}, direction ORDER BY time_s, seq)
        )"""
    speeds = expand_template(
        "sqrt(@_pos_x_vel ** 2 + @_pos_y_vel ** 2 + @_pos_z_vel ** 2) AS @_speed",
        DEVICES,
    )
    distances = ", ".join(
        f"sqrt({expand_template(f'({device_a}_pos_@ - {device_b}_pos_@) ** 2', AXES, ' + ')}) AS dist_{device_a}_{device_b}"
        for device_a, device_b in DEVICE_PAIRS
    )
    return f"""
    WITH stepped AS (
        SELECT * REPLACE ({expand_template("CASE WHEN isfinite(@) THEN @ END AS @", POSE_COLUMNS)}),
            nullif(coalesce(lead(time_s) OVER w - time_s, time_s - lag(time_s) OVER w), 0) AS step
        FROM ({deduplicated_sql}) {window}
    ), moving AS (
        SELECT *, {expand_template("(@ - lag(@) OVER w) / step AS @_vel", POSE_COLUMNS)} FROM stepped {window}
    )
    SELECT *, {expand_template("(@_vel - lag(@_vel) OVER w) / step AS @_acc", POSE_COLUMNS)}, {speeds}, {distances}
    FROM moving {window}"""


def bucketed_sql(source_sql: str) -> str:
    """Build SQL that filters ``source_sql`` to the time horizon and adds ``bucket_no``."""
    return f"""
    SELECT *, trunc(time_s / 10)::INT AS bucket_no FROM ({source_sql})
    WHERE isfinite(time_s) AND trunc(time_s / 10) BETWEEN 0 AND 59"""


def statistics_sql(source_sql: str, keys: str) -> str:
    """Build SQL for the nine statistics of ``value`` per ``keys``. Skewness and kurtosis use min-max scaled values."""
    return f"""
    SELECT {keys}, {STATISTIC_AGGREGATES}
    FROM (
        SELECT *, (value - min(value) OVER g) / nullif(max(value) OVER g - min(value) OVER g, 0) AS scaled
        FROM ({source_sql}) WINDOW g AS (PARTITION BY {keys})
    ) GROUP BY {keys}"""


def channel_statistics_sql(modality: Modality, sample_table: str, key: str) -> str:
    """Build SQL for the nine statistics per ``key``, bucket and channel."""
    values_sql = f"""
    SELECT {key}, bucket_no, unnest({modality.channels}) AS channel,
        unnest([{expand_template("CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END", modality.channels)}]) AS value
    FROM ({bucketed_sql(signals_sql(modality, sample_table, key))})"""
    return statistics_sql(values_sql, f"{key}, bucket_no, channel")


def categories_sql(modality: Modality, sample_table: str, key: str) -> str:
    """Build SQL that unpivots the categorical columns of deduplicated samples within the time horizon."""
    category_exprs = [
        (
            f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END"
            if dtype == "boolean"
            else name
        )
        for name, dtype in modality.columns.items()
        if name in modality.categories
    ]
    return f"""
    SELECT '{modality.name}' AS modality, {key}, bucket_no,
        unnest({modality.categories}) AS column_name, unnest([{", ".join(category_exprs)}]) AS category
    FROM ({bucketed_sql(f"SELECT DISTINCT ON ({key}, seq) * FROM {sample_table}")})"""


def modes_sql(source_sql: str, keys: str) -> str:
    """Build SQL for the mode of ``category`` per ``keys`` and column."""
    return f"""
    SELECT {keys}, column_name, category AS mode_value, count(category) AS mode_count
    FROM ({source_sql}) GROUP BY {keys}, column_name, category
    QUALIFY row_number() OVER (PARTITION BY {keys}, column_name ORDER BY mode_count DESC, category) = 1"""


def counts_sql(source_sql: str, keys: str) -> str:
    """Build SQL that counts the occurrences of each slug per ``keys`` and column."""
    return f"""
    SELECT {keys}, column_name, lower(translate(category, ' /', '__')) AS slug, count(*) AS occurrences
    FROM ({source_sql}) WHERE category IS NOT NULL GROUP BY ALL"""


MOVEMENT_SIGNALS_SQL = f"""
SELECT recording_id, seq, time_s, {", ".join(MOVEMENT.signals)}
FROM ({signals_sql(MOVEMENT, "movement_samples", "recording_id")})
"""

TRAFFIC_SIGNALS_SQL = f"""
SELECT recording_id, seq, time_s, size, direction, gap_s, size_rate, size_cumsum, packet_count
FROM ({signals_sql(TRAFFIC, "traffic_packets", "recording_id")})
"""

_CATEGORIES = " UNION ALL ".join(
    categories_sql(modality, modality.sample_table, "recording_id")
    for modality in MODALITIES
)

CATEGORY_MODES_SQL = modes_sql(_CATEGORIES, "modality, recording_id, bucket_no")

CATEGORY_COUNTS_SQL = counts_sql(_CATEGORIES, "modality, recording_id, bucket_no")

MOVEMENT_FEATURES_SQL = f"""
SELECT recording_id, bucket_no, bucket_no // 6 + 1 AS minute_no, game, subject, channel,
    {", ".join(STATISTICS)}
FROM ({channel_statistics_sql(MOVEMENT, "movement_samples", "recording_id")})
JOIN ({ACCEPTED_FILES_SQL}) USING (recording_id) WHERE modality = 'movement'
"""

_TRAFFIC_COLUMNS = ", ".join(
    expand_template(f"max(@) FILTER (channel = '{channel}') AS {channel}_@", STATISTICS)
    for channel in TRAFFIC.channels
)

TRAFFIC_FEATURES_SQL = f"""
WITH numbers AS (
    SELECT recording_id, bucket_no, {_TRAFFIC_COLUMNS}
    FROM ({channel_statistics_sql(TRAFFIC, "traffic_packets", "recording_id")}) GROUP BY ALL
), categories AS ({categories_sql(TRAFFIC, "traffic_packets", "recording_id")}
), modes AS (
    SELECT recording_id, bucket_no,
        {expand_template("max(mode_value) FILTER (column_name = '@') AS @_mode", TRAFFIC.categories)}
    FROM ({modes_sql("FROM categories", "recording_id, bucket_no")}) GROUP BY ALL
), counts AS (
    SELECT recording_id, bucket_no,
        {expand_template("count(*) FILTER (lower(category) = '@') AS direction_count_@", ["dl", "ul"])}
    FROM categories WHERE column_name = 'direction' GROUP BY ALL
)
SELECT recording_id, bucket_no, bucket_no // 6 + 1 AS minute_no, game, subject,
    numbers.* EXCLUDE (recording_id, bucket_no),
    direction_mode, protocol_mode, direction_count_dl, direction_count_ul
FROM numbers
JOIN modes USING (recording_id, bucket_no)
JOIN counts USING (recording_id, bucket_no)
JOIN ({ACCEPTED_FILES_SQL}) USING (recording_id) WHERE modality = 'traffic'
"""
