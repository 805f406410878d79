WITH in_topic AS (
    SELECT $weather_columns FROM $parsed_messages
    WHERE "timestamp" >= '2024-03-11 22:00:00' AND "timestamp" < '2024-03-12 02:00:00'
), in_table AS (
    SELECT $weather_columns FROM weather
    WHERE "timestamp" >= '2024-03-11 22:00:00' AND "timestamp" < '2024-03-12 02:00:00'
), sorted AS (
    SELECT $place, 'both' AS side FROM (FROM in_topic INTERSECT ALL FROM in_table)
    UNION ALL SELECT $place, 'topic' FROM (FROM in_topic EXCEPT ALL FROM in_table)
    UNION ALL SELECT $place, 'table' FROM (FROM in_table EXCEPT ALL FROM in_topic)
)
SELECT $place, count(*) FILTER (side = 'both') AS matched_rows, count(*) FILTER (side = 'topic') AS topic_only_rows,
       count(*) FILTER (side = 'table') AS table_only_rows
FROM sorted GROUP BY ALL
