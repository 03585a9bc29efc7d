"""Common table expressions (CTEs) shared by multiple SQL queries."""

_PARSE_NUMBER_TEMPLATE = r"""CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"""

# Reads ``landed``. Defines ``typed`` (all rows with parsed values) and ``clean`` (valid rows only).
CLEAN_FROM_LANDED = rf"""
spelled AS (
    SELECT *, trim(dtg, ' ') AS stamp, file_month // 100 - 50 AS earliest_year,
        CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN stamp
            WHEN regexp_full_match(stamp, '\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN (earliest_year + (stamp[:2]::INT + 100 - earliest_year % 100) % 100) || stamp[3:]
            WHEN regexp_full_match(stamp, '\d{{14}}')
                THEN regexp_replace(stamp, '(....)(..)(..)(..)(..)(..)', '\1-\2-\3 \4:\5:\6')
        END AS iso
    FROM landed),
typed AS (
    SELECT *, CASE WHEN iso >= '0001' THEN try_strptime(iso, '%Y-%m-%d %H:%M:%S') END AS observed_at,
        {_PARSE_NUMBER_TEMPLATE.format("tx_dryb_10")} AS tx, {_PARSE_NUMBER_TEMPLATE.format("tn_dryb_10")} AS tn
    FROM spelled),
clean AS (
    SELECT * REPLACE (trim(station, ' ') AS station), observed_at::DATE AS obs_date
    FROM typed WHERE trim(typed.station, ' ') <> '' AND observed_at IS NOT NULL)"""

CLEAN_READINGS = f"landed AS (FROM readings), {CLEAN_FROM_LANDED}"

DAYS_FROM_CLEAN = """
days AS (
    SELECT station, obs_date, max(tx) AS daily_max, min(tn) AS daily_min, count(*) AS readings
    FROM clean GROUP BY ALL)"""

REPORTED_DAYS = """
days AS (
    SELECT station, obs_date, max(daily_max) FILTER (isfinite(daily_max)) AS daily_max,
        min(daily_min) FILTER (isfinite(daily_min)) AS daily_min
    FROM daily_reports WHERE obs_date IS NOT NULL GROUP BY ALL),
maxima AS (FROM days WHERE daily_max IS NOT NULL)"""

# Reads ``days``. Groups consecutive hot or cold days into ``spells`` and selects those that qualify as ``waves``.
WAVES_FROM_DAYS = """
spell_days AS (
    SELECT *, if(daily_max >= 25, 'heatwave', 'coldwave') AS wave_type,
        coalesce(if(daily_max >= 25, daily_max >= 30, daily_min < -10), false) AS is_special,
        obs_date - (row_number() OVER (PARTITION BY station, daily_max >= 25 ORDER BY obs_date))::INT AS run
    FROM days WHERE daily_max >= 25 OR daily_max < 0),
spells AS (
    SELECT station, wave_type, min(obs_date) AS from_date, max(obs_date) AS to_date, count(*) AS duration,
        count(*) FILTER (is_special) AS special_days,
        if(wave_type = 'heatwave', max(daily_max), min(daily_min)) AS extreme_temp
    FROM spell_days GROUP BY station, wave_type, run),
waves AS (FROM spells WHERE duration >= 5 AND special_days >= 3),
days_in_waves AS (
    FROM waves JOIN spell_days USING (station, wave_type) WHERE obs_date BETWEEN from_date AND to_date),
shown_waves AS (
    SELECT * REPLACE (
        strftime(from_date, '%-d %b %Y') AS from_date, strftime(to_date, '%-d %b %Y') AS to_date,
        special_days::INT AS special_days, round(extreme_temp::DECIMAL(38, 9), 1)::DOUBLE AS extreme_temp)
    FROM waves)"""

REPORTED_WAVES = f"{REPORTED_DAYS}, {WAVES_FROM_DAYS}"
WAVES_FROM_LANDED = f"{CLEAN_FROM_LANDED}, {DAYS_FROM_CLEAN}, {WAVES_FROM_DAYS}"

# Reads ``archive_lines``. Defines ``files`` (file name metadata), ``fields`` (header layout) and ``parsed`` (data rows).
PARSED_ARCHIVE = r"""
named AS (
    SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS network,
        trim(split_part(file_name, 'kis_tot_', -1), ' ') AS ending,
        CASE WHEN contains(file_name, 'kis_tot_') AND regexp_full_match(ending, '\d{4}(0[1-9]|1[0-2])')
            THEN ending::INT END AS file_month
    FROM archive_lines),
files AS (
    SELECT file_name, network, file_month,
        file_month IS NOT NULL AND file_name = min(file_name) OVER deliveries AS is_first,
        file_month IS NOT NULL AND file_name = max(file_name) OVER deliveries AS is_current
    FROM named WINDOW deliveries AS (PARTITION BY network, file_month)),
headers AS (
    SELECT file_name, line_no AS header_no, rtrim(line, e' \t\r') AS header
    FROM archive_lines WHERE starts_with(line, '# DTG')),
word_starts AS (
    FROM (SELECT *, unnest(range(2, length(header))) AS pos FROM headers)
    WHERE substr(header, pos, 1) = ' ' AND substr(header, pos + 1, 1) <> ' '),
fields AS (
    SELECT file_name, header_no, (row_number() OVER header_order)::INT AS field_no,
        split_part(substr(header, pos + 1), ' ', 1) AS field_name, if(pos = 2, 0, pos)::INT AS start_pos,
        (lead(pos) OVER header_order - start_pos)::INT AS field_width
    FROM word_starts WINDOW header_order AS (PARTITION BY file_name, header_no ORDER BY pos)),
first_fields AS (
    FROM fields QUALIFY field_no = min(field_no) OVER (PARTITION BY file_name, header_no, field_name)),
data_lines AS (
    SELECT l.file_name, line_no, line, header_no
    FROM archive_lines l ASOF JOIN headers h ON l.file_name = h.file_name AND line_no > header_no
    WHERE NOT starts_with(line, '#') AND trim(line, e' \t\r') <> ''),
cells AS (
    SELECT file_name, line_no, field_name,
        nullif(trim(substr(line, start_pos + 1, coalesce(field_width, length(line))), e' \t\r'), '') AS cell
    FROM data_lines JOIN first_fields USING (file_name, header_no)),
parsed AS (
    SELECT file_name, line_no, max(cell) FILTER (field_name = 'DTG') AS dtg,
        max(cell) FILTER (field_name = 'LOCATION') AS station,
        max(cell) FILTER (field_name = 'TX_DRYB_10') AS tx_dryb_10,
        max(cell) FILTER (field_name = 'TN_DRYB_10') AS tn_dryb_10
    FROM cells GROUP BY ALL),
counted_files AS (
    SELECT files.*, count(line_no) AS row_count, count(DISTINCT station) AS station_count,
        count(tx_dryb_10) AS tx_count
    FROM files LEFT JOIN parsed USING (file_name) GROUP BY ALL)"""

# Reads ``stations``. Defines ``nearby``: ordered pairs of distinct stations at most 30 km apart.
NEARBY_STATIONS = """
placed AS (
    SELECT station, radians(latitude) AS lat, radians(longitude) AS lon
    FROM stations WHERE isfinite(latitude) AND isfinite(longitude)),
nearby AS (
    SELECT a.station, b.station AS other, 2 * 6371 * asin(least(1, sqrt(abs(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)))) AS km
    FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE a.station <> b.station AND km <= 30)"""
